"""Repairing tracks that the tolerant load lost or misread.

That load takes quotes as ordinary text and fields by position.  Here each
record is read a second time, with quoted fields honoured and bound by the
file's own header; both readings happen in one pass over the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.checks import conform_columns, positional_fields
from cadenza.functions.delimited import QUOTED_DIALECT, split_fields
from cadenza.operators.loads import KEY, conformed_sql, fields_by_header, header_bindings
from cadenza.sources.delivery import CHECK_FILE_HEADERS_SQL, RECORDS_SQL, as_records
from cadenza.specs import TRACK, TRACK_HEADER_NAMES


def repair_tracks(lines: DataFrame) -> DataFrame:
    """Track records that load when read properly but were ``rejected`` or ``misread`` before.

    Columns: file_name, line_no, was, and the nine values as now read.  Files
    whose header isn't an ordering of the expected names give no rows.
    """
    headers = header_bindings(lines).where("known_header").select("file_name", "header_fields")
    # Split before the join, so that the conditions on the values below don't split each record again and again.
    recs = (as_records(lines).where(F.col("kind") == TRACK.file_kind)
            .withColumn("quoted", split_fields(F.col("text"), QUOTED_DIALECT)).join(headers, "file_name"))
    dangling = F.coalesce(F.col("error") == "dangling_escape", F.lit(False))
    read = recs.select(
        *KEY, F.struct(*conform_columns(TRACK, positional_fields(TRACK, F.col("fields")), dangling)).alias("old"),
        F.struct(*conform_columns(TRACK, fields_by_header(F.col("quoted"), TRACK, TRACK_HEADER_NAMES), dangling)).alias("new"))
    values = {side: F.struct(*[F.col(f"{side}.{name}") for name in TRACK.column_names]) for side in ("old", "new")}
    was = F.when(F.col("old.reason").isNotNull(), "rejected").when(~values["old"].eqNullSafe(values["new"]), "misread")
    return (read.where(F.col("new.reason").isNull()).withColumn("was", was).where("was IS NOT NULL")
            .select(*KEY, "was", *[F.col(f"new.{name}") for name in TRACK.column_names]))


def apply_repairs(loaded: DataFrame, rejects: DataFrame, repairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The loaded tracks with ``repairs`` in place of misread rows and added for lost ones, and the rejects that remain."""
    rows = loaded.join(repairs, KEY, "left_anti").unionByName(repairs.select(*loaded.columns))
    return rows, rejects.join(repairs, KEY, "left_anti")


def _repair_tracks_sql() -> str:
    fields = r"""
SELECT r.* REPLACE (list_transform(
         regexp_extract_all(text || ',', '("(?:[^"]|"")*"|(?:[^,\\]|\\.)*),', 1, 's'),
         lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"', 's') THEN replace(substring(x, 2, length(x) - 2), '""', '"')
                        WHEN x = '\N' OR x = '' THEN NULL
                        ELSE regexp_replace(x, '\\(.)', '\1', 'gs') END) AS fields), h.header_fields
FROM (""" + RECORDS_SQL + f""") r
JOIN (SELECT file_name, string_split(header, ',') AS header_fields FROM ({CHECK_FILE_HEADERS_SQL})
      WHERE kind = 'Track' AND list_sort(string_split(header, ',')) = {sorted(TRACK_HEADER_NAMES)}) h ON h.file_name = r.file_name"""
    header = {column: name for name, column in TRACK_HEADER_NAMES.items()}
    new = conformed_sql(TRACK, fields, lambda i: f"fields[list_position(header_fields, '{header[TRACK.column_names[i]]}')]")
    different = " OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in TRACK.column_names)
    return f"""
SELECT n.file_name, n.line_no, CASE WHEN o.reason IS NOT NULL THEN 'rejected' ELSE 'misread' END AS was,
       {', '.join(f'n.{name}' for name in TRACK.column_names)}
FROM ({new}) n JOIN ({conformed_sql(TRACK, None)}) o ON o.file_name = n.file_name AND o.line_no = n.line_no
WHERE n.reason IS NULL AND (o.reason IS NOT NULL OR {different})"""


REPAIR_TRACKS_SQL = _repair_tracks_sql()
