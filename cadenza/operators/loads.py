"""Loading delivered records into typed tables.

Three policies:

* **strict** (six kinds): a record is bad when it has a dangling escape, the
  wrong number of fields, or a failing value; a file with any bad record
  loads nothing.  The per-file verdict is an aggregation with one row per
  file, joined back to the records, so a huge file never forms one group.
* **tolerant** (tracks): fields bind by position, missing trailing fields are
  NULL and extra ones ignored; a record loads unless it has a dangling escape
  or a failing value.  Rejected records go to quarantine with their reason.
* **by header**: each file's own header names say which field feeds which
  column, so files in any column order load correctly; tracks tolerantly,
  other kinds strictly.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.checks import NUMBER_PATTERN, conform_columns, positional_fields
from cadenza.functions.delimited import file_kind
from cadenza.sources.delivery import (CHECK_FILE_HEADERS_SQL, RECORDS_SQL,
                                      as_records, check_file_headers)
from cadenza.specs import ALBUM, ARTIST, SPEC_BY_KIND, STRICT_KINDS, TRACK, TRACK_HEADER_NAMES, TableSpec

KEY = ["file_name", "line_no"]


def conform_records(recs: DataFrame, spec: TableSpec, fields=None) -> DataFrame:
    """Type records for ``spec``; keeps file_name, line_no, kind, text, width and adds
    the typed columns, ``error_column`` and ``reason``."""
    bound = fields if fields is not None else positional_fields(spec, F.col("fields"))
    dangling = F.col("error") == "dangling_escape"
    dangling = F.coalesce(dangling, F.lit(False))
    return recs.select("file_name", "line_no", "kind", "text", "width",
                       *conform_columns(spec, bound, dangling))


def conform_track_types(lines: DataFrame) -> DataFrame:
    """Every Track record typed by position, with its first failing check."""
    recs = as_records(lines).where(F.col("kind") == TRACK.file_kind)
    return conform_records(recs, TRACK).select(*KEY, *TRACK.column_names,
                                               "error_column", "reason")


def strict_reason(spec: TableSpec) -> F.Column:
    """Why a record of a strict kind is bad (NULL when good)."""
    return (F.when(F.col("reason") == "dangling_escape", F.lit("dangling_escape"))
            .when(F.col("width") != spec.width, F.lit("wrong_width"))
            .otherwise(F.col("reason")))


def strict_checked(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Records of one strict kind with their typed values and ``bad_reason``."""
    recs = as_records(lines).where(F.col("kind") == spec.file_kind)
    return conform_records(recs, spec).withColumn("bad_reason", strict_reason(spec))


def failed_files(checked: DataFrame) -> DataFrame:
    """Files holding at least one bad record (one row per file)."""
    return (checked.where(F.col("bad_reason").isNotNull())
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("bad_records")))


def load_strict(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of the files of ``spec``'s kind that hold no bad record."""
    checked = strict_checked(lines, spec)
    good = checked.join(failed_files(checked), "file_name", "left_anti")
    return good.select(*KEY, *spec.column_names)


def load_tolerant(lines: DataFrame, spec: TableSpec = TRACK) -> DataFrame:
    """Typed rows of every record of the kind that passes its value checks."""
    recs = as_records(lines).where(F.col("kind") == spec.file_kind)
    return (conform_records(recs, spec).where(F.col("reason").isNull())
            .select(*KEY, *spec.column_names))


def tolerant_rejects(lines: DataFrame, spec: TableSpec = TRACK) -> DataFrame:
    """Records the tolerant load skips: raw line, failing column and reason."""
    recs = as_records(lines).where(F.col("kind") == spec.file_kind)
    return (conform_records(recs, spec).where(F.col("reason").isNotNull())
            .select(*KEY, F.col("text").alias("line"), "error_column", "reason"))


def header_bindings(lines: DataFrame, names: dict[str, str] = TRACK_HEADER_NAMES,
                    kind: str = "Track") -> DataFrame:
    """Per file of ``kind``: its header fields and whether they order exactly ``names``."""
    headers = check_file_headers(lines).where(F.col("kind") == kind)
    fields = F.split(F.col("header"), ",")
    expected = F.array(*[F.lit(n) for n in sorted(names)])
    return headers.select(
        "file_name", "layout", fields.alias("header_fields"),
        (F.array_sort(fields) == expected).alias("known_header"))


def fields_by_header(fields: Column, spec: TableSpec, names: dict[str, str]) -> list[Column]:
    """The field of each column of ``spec``, found by its name in ``header_fields``."""
    by_column = {column: header for header, column in names.items()}
    return [F.get(fields, F.array_position(F.col("header_fields"), F.lit(by_column[c])).cast("int") - 1)
            for c in spec.column_names]


def load_by_header(lines: DataFrame, spec: TableSpec = TRACK,
                   names: dict[str, str] = TRACK_HEADER_NAMES,
                   recs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Tolerant load binding fields by each file's header names.

    Returns (typed rows, conformed records with reasons).  Files whose header is
    not an ordering of exactly the expected names load nothing.  ``recs`` may
    supply the already split records of ``lines``.
    """
    bindings = header_bindings(lines, names, spec.file_kind).where(F.col("known_header"))
    recs = as_records(recs if recs is not None else lines).where(F.col("kind") == spec.file_kind)
    # One row per file on the right: small next to the records; AQE broadcasts it.
    bound = recs.join(bindings, "file_name")
    conformed = conform_records(bound, spec, fields_by_header(F.col("fields"), spec, names))
    loaded = conformed.where(F.col("reason").isNull()).select(*KEY, *spec.column_names)
    return loaded, conformed


def header_names(spec: TableSpec) -> dict[str, str]:
    """The column that each header name of the kind's files stands for."""
    return dict(zip(spec.header.split(","), spec.column_names))


def load_strict_by_header(lines: DataFrame, spec: TableSpec, recs: DataFrame | None = None
                          ) -> tuple[DataFrame, DataFrame]:
    """Strict load binding fields by each file's header names.

    Returns (typed rows, files that failed with their number of bad records).
    Files whose header is not an ordering of exactly the kind's names load
    nothing and are in neither.
    """
    names = header_names(spec)
    bindings = header_bindings(lines, names, spec.file_kind).where(F.col("known_header"))
    recs = as_records(recs if recs is not None else lines).where(F.col("kind") == spec.file_kind)
    bound = recs.join(bindings, "file_name")
    checked = (conform_records(bound, spec, fields_by_header(F.col("fields"), spec, names))
               .withColumn("bad_reason", strict_reason(spec)))
    failed = failed_files(checked)
    return checked.join(failed, "file_name", "left_anti").select(*KEY, *spec.column_names), failed


def unknown_header_files(lines: DataFrame, names: dict[str, str] = TRACK_HEADER_NAMES,
                         kind: str = "Track") -> DataFrame:
    """Files of ``kind`` whose header the by-header load cannot bind."""
    return header_bindings(lines, names, kind).where(~F.col("known_header")) \
        .select("file_name", "layout")


def suspect_shifted_tracks(lines: DataFrame) -> DataFrame:
    """Loaded track records with a width other than 9 or a file not in the current layout."""
    recs = as_records(lines).where(F.col("kind") == TRACK.file_kind)
    loaded = conform_records(recs, TRACK).where(F.col("reason").isNull())
    layouts = check_file_headers(lines).select("file_name", "layout")
    return (loaded.join(layouts, "file_name", "left")
            .where((F.col("width") != TRACK.width) | ~F.coalesce(
                F.col("layout") == "current", F.lit(False)))
            .select(*KEY, "track_id", "width", "layout"))


def _reason_for(spec: TableSpec) -> F.Column:
    """The bad reason of a record of ``spec``'s kind under that kind's policy."""
    dangling = F.coalesce(F.col("error") == "dangling_escape", F.lit(False))
    reason = conform_columns(spec, positional_fields(spec, F.col("fields")), dangling)[-1]
    if spec.file_kind == TRACK.file_kind:
        return reason
    return (F.when(dangling, F.lit("dangling_escape"))
            .when(F.col("width") != spec.width, F.lit("wrong_width"))
            .otherwise(reason))


def record_reasons(lines: DataFrame) -> DataFrame:
    """Every record with its kind and bad reason under its kind's policy (NULL if good).

    One pass over the records: the reason is chosen per record by its kind,
    so the lines are scanned and split once for all seven kinds.
    """
    reason = F.lit(None).cast("string")
    for kind in (*STRICT_KINDS, TRACK.file_kind):
        reason = F.when(F.col("kind") == kind, _reason_for(SPEC_BY_KIND[kind])).otherwise(reason)
    return as_records(lines).select(*KEY, "kind", reason.alias("reason"))


def reject_reason_summary(lines: DataFrame) -> DataFrame:
    """Bad records per file kind and reason, across all deliveries."""
    return (record_reasons(lines).where(F.col("reason").isNotNull())
            .groupBy("kind", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("records")))


def delivery_load_status(lines: DataFrame, recs: DataFrame | None = None) -> DataFrame:
    """Per file: kind, records, loaded, rejected and status ('loaded' or 'failed').

    ``recs`` may supply the already split records of ``lines``; the lines
    themselves still list every file, header-only files included.
    """
    per_file = (record_reasons(recs if recs is not None else lines).groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count("reason").alias("bad")))
    files = lines.select("file_name").distinct()
    kind = file_kind(F.col("file_name"))
    joined = files.join(per_file, "file_name", "left").select(
        "file_name", kind.alias("kind"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad"))
    strict = F.col("kind").isin(list(STRICT_KINDS))
    failed = (strict & (F.col("bad") > 0)) | ~F.col("kind").isin([*STRICT_KINDS, "Track"])
    loaded = F.when(failed, F.lit(0)).otherwise(F.col("records") - F.col("bad"))
    return joined.select(
        "file_name", "kind", "records", loaded.cast("bigint").alias("loaded"),
        (F.col("records") - loaded).cast("bigint").alias("rejected"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("loaded")).alias("status"))


def load_delimited(lines: DataFrame, spec: TableSpec, dialect) -> DataFrame:
    """Load one kind under ``dialect``: strictly when its width check is on, else tolerantly."""
    recs = as_records(lines, dialect)
    return load_strict(recs, spec) if dialect.width_check else load_tolerant(recs, spec)


def load_catalog_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Typed rows of all seven tables (with file_name and line_no) plus track rejects."""
    tables = {SPEC_BY_KIND[kind].name: load_strict(lines, SPEC_BY_KIND[kind])
              for kind in STRICT_KINDS}
    tables[TRACK.name] = load_tolerant(lines, TRACK)
    return tables


# --- The same results in SQL over the lines table ---------------------------

def _checks_sql(spec: TableSpec, field) -> tuple[list[str], str, str]:
    """SQL for the typed columns, the error column and the reason of ``spec``.

    ``field(i)`` gives the SQL of the text bound to column i (0-based).
    """
    pattern = NUMBER_PATTERN
    typed, reasons = [], []
    for i, column in enumerate(spec.columns):
        raw = field(i)
        missing = f"WHEN {raw} IS NULL THEN 'missing_required' " if column.required else ""
        if column.type == "string":
            typed.append(f"CASE WHEN length({raw}) <= {column.max_length} THEN {raw} END")
            reasons.append(f"CASE {missing}WHEN length({raw}) > {column.max_length} "
                           f"THEN 'too_long' END")
            continue
        if column.type == "bigint":
            value = f"TRY_CAST(TRY_CAST({raw} AS DECIMAL(38,0)) AS BIGINT)"
        else:
            value = f"TRY_CAST({raw} AS {column.type.upper()})"
        numeric = f"regexp_full_match({raw}, '{pattern}')"
        typed.append(f"CASE WHEN {numeric} THEN {value} END")
        reasons.append(f"CASE {missing}WHEN {raw} IS NOT NULL AND NOT {numeric} THEN 'not_a_number' "
                       f"WHEN {raw} IS NOT NULL AND {value} IS NULL THEN 'out_of_range' END")
    error_column = "CASE " + " ".join(
        f"WHEN ({r}) IS NOT NULL THEN '{c.name}'" for r, c in zip(reasons, spec.columns)) + " END"
    reason = "coalesce(" + ", ".join(reasons) + ")"
    return typed, error_column, reason


def conformed_sql(spec: TableSpec, source: str, field=None) -> str:
    """Records of ``source`` typed for ``spec`` with error_column and reason."""
    field = field or (lambda i: f"fields[{i + 1}]")
    typed, error_column, reason = _checks_sql(spec, field)
    cols = ",\n       ".join(
        f"CASE WHEN error IS NULL THEN CAST({t} AS {c.type.upper()}) END AS {c.name}"
        for t, c in zip(typed, spec.columns))
    return f"""
SELECT file_name, line_no, kind, text, width, error,
       {cols},
       CASE WHEN error IS NULL THEN {error_column} END AS error_column,
       CASE WHEN error IS NOT NULL THEN error ELSE {reason} END AS reason
FROM ({source or RECORDS_SQL}) WHERE kind = '{spec.file_kind}'"""


def _strict_sql(spec: TableSpec) -> str:
    return f"""
SELECT *, CASE WHEN error IS NOT NULL THEN error
               WHEN width <> {spec.width} THEN 'wrong_width' ELSE reason END AS bad_reason
FROM ({conformed_sql(spec, None)})"""


def load_strict_sql(spec: TableSpec) -> str:
    cols = ", ".join(spec.column_names)
    return f"""
WITH c AS ({_strict_sql(spec)})
SELECT file_name, line_no, {cols} FROM c
WHERE file_name NOT IN (SELECT file_name FROM c WHERE bad_reason IS NOT NULL)"""


_TRACK_COLS = ", ".join(TRACK.column_names)

CONFORM_TRACK_TYPES_SQL = f"""
SELECT file_name, line_no, {_TRACK_COLS}, error_column, reason
FROM ({conformed_sql(TRACK, None)})"""

LOAD_TRACK_TOLERANT_SQL = f"""
SELECT file_name, line_no, {_TRACK_COLS} FROM ({conformed_sql(TRACK, None)}) WHERE reason IS NULL"""

TRACK_LOAD_REJECTS_SQL = f"""
SELECT file_name, line_no, text AS line, error_column, reason
FROM ({conformed_sql(TRACK, None)}) WHERE reason IS NOT NULL"""

LOAD_STRICT_SQL = {kind: load_strict_sql(SPEC_BY_KIND[kind]) for kind in (*STRICT_KINDS, "Track")}

_RECORD_REASONS_SQL = "\nUNION ALL".join(
    [f"\nSELECT file_name, line_no, kind, bad_reason AS reason FROM ({_strict_sql(SPEC_BY_KIND[k])})"
     for k in STRICT_KINDS]
    + [f"\nSELECT file_name, line_no, kind, reason FROM ({conformed_sql(TRACK, None)})"])

REJECT_REASON_SUMMARY_SQL = f"""
SELECT kind, reason, CAST(count(*) AS BIGINT) AS records
FROM ({_RECORD_REASONS_SQL}) WHERE reason IS NOT NULL GROUP BY kind, reason"""

LOAD_CATALOG_DELIVERY_SQL = f"""
WITH r AS ({_RECORD_REASONS_SQL}),
f AS (SELECT file_name, regexp_extract(file_name, '([^/]+?)(?:_[0-9]+)?\\.csv$', 1) AS kind
      FROM delivery_lines GROUP BY file_name),
s AS (SELECT f.file_name, f.kind, CAST(count(r.line_no) AS BIGINT) AS records,
             CAST(count(r.reason) AS BIGINT) AS bad
      FROM f LEFT JOIN r ON r.file_name = f.file_name GROUP BY f.file_name, f.kind)
SELECT file_name, kind, records,
       CAST(CASE WHEN kind <> 'Track' AND bad > 0 THEN 0 ELSE records - bad END AS BIGINT) AS loaded,
       CAST(CASE WHEN kind <> 'Track' AND bad > 0 THEN records ELSE bad END AS BIGINT) AS rejected,
       CASE WHEN kind <> 'Track' AND bad > 0 THEN 'failed' ELSE 'loaded' END AS status
FROM s"""

SUSPECT_SHIFTED_TRACKS_SQL = f"""
WITH c AS ({conformed_sql(TRACK, None)}),
h AS ({CHECK_FILE_HEADERS_SQL})
SELECT c.file_name, c.line_no, c.track_id, c.width, h.layout
FROM c LEFT JOIN h ON h.file_name = c.file_name
WHERE c.reason IS NULL AND (c.width <> 9 OR h.layout IS DISTINCT FROM 'current')"""


def _bound_by_header_sql(spec: TableSpec) -> str:
    """Records of the kind in files whose header orders exactly its names."""
    names = ", ".join(f"'{n}'" for n in sorted(header_names(spec)))
    return f"""
SELECT r.*, h.header_fields FROM ({RECORDS_SQL}) r
JOIN (SELECT file_name, string_split(header, ',') AS header_fields
      FROM ({CHECK_FILE_HEADERS_SQL}) WHERE kind = '{spec.file_kind}'
        AND list_sort(string_split(header, ',')) = [{names}]) h
  ON h.file_name = r.file_name"""


def _conformed_by_header_sql(spec: TableSpec) -> str:
    names = list(header_names(spec))
    return conformed_sql(spec, _bound_by_header_sql(spec), lambda i: f"fields[list_position(header_fields, '{names[i]}')]")


LOAD_TRACK_BY_HEADER_SQL = f"""
SELECT file_name, line_no, {_TRACK_COLS}
FROM ({_conformed_by_header_sql(TRACK)}) WHERE reason IS NULL"""


def _load_strict_by_header_sql(spec: TableSpec) -> str:
    return f"""
SELECT * FROM ({_conformed_by_header_sql(spec)})
QUALIFY count(*) FILTER (WHERE reason IS NOT NULL OR width <> {spec.width}) OVER (PARTITION BY file_name) = 0"""


#: Albums and artists of partner files, whatever their column order.
LOAD_ALBUM_BY_HEADER_SQL = f"""
SELECT file_name, line_no, kind, album_id, title, production_year, cd_count, artist_id,
       CAST(NULL AS VARCHAR) AS name, CAST(NULL AS BIGINT) AS birth_year, CAST(NULL AS VARCHAR) AS country
FROM ({_load_strict_by_header_sql(ALBUM)})
UNION ALL
SELECT file_name, line_no, kind, NULL, NULL, NULL, NULL, artist_id, name, birth_year, country
FROM ({_load_strict_by_header_sql(ARTIST)})""".replace("delivery_lines", "partner_lines")
