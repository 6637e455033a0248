"""Why a delivery load left references dangling.

A reference dangles because its parent was in a file that failed as a whole, was
a rejected record, or was never delivered.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.checks import conform_columns, positional_fields
from cadenza.operators import loads, quality
from cadenza.sources.delivery import RECORDS_SQL, as_records
from cadenza.specs import CATALOG, LINKS, STRICT_KINDS, TRACK


def unloaded_keys(lines: DataFrame, status: DataFrame) -> DataFrame:
    """The first record that holds each key which didn't load: kind, key_value, file_name, line_no.

    ``status`` tells how each file's load went (``delivery_load_status``).  The
    key is a record's first field, if that is a whole number or rounds to one.
    """
    dangling = F.coalesce(F.col("error") == "dangling_escape", F.lit(False))
    track_id, *_, reason = conform_columns(TRACK, positional_fields(TRACK, F.col("fields")), dangling)
    # Only files that lost records are split; there is one row for each.
    partly = status.where("rejected > 0").select("file_name")
    records = as_records(lines.join(partly, "file_name", "left_semi")).select(
        "file_name", "line_no", "kind", track_id.alias("key_value"), reason)
    lost = records.where(F.col("key_value").isNotNull() & (F.col("kind").isin(*STRICT_KINDS) | F.col("reason").isNotNull()))
    first = F.min(F.struct("file_name", "line_no")).alias("first")
    return lost.groupBy("kind", "key_value").agg(first).select("kind", "key_value", "first.*")


def trace_dangling_references(tables: Mapping[str, DataFrame], lines: DataFrame, status: DataFrame) -> DataFrame:
    """Each dangling reference among the loaded ``tables``, with its cause and the record that it misses.

    Columns: link, key_value, child_rows, cause ('failed_file', 'rejected_record'
    or 'not_delivered'), file_name and line_no.
    """
    parent_kind = F.create_map(*[F.lit(text) for link in LINKS for text in (link.name, CATALOG[link.parent].file_kind)])
    dangling = quality.audit_foreign_keys(tables).withColumn("kind", parent_kind[F.col("link")])
    cause = (F.when(F.col("file_name").isNull(), "not_delivered")
             .when(F.col("kind") == TRACK.file_kind, "rejected_record").otherwise("failed_file"))
    return dangling.join(unloaded_keys(lines, status), ["kind", "key_value"], "left").select(
        "link", "key_value", "child_rows", cause.alias("cause"), "file_name", "line_no")


# --- The same result in SQL over the lines table -----------------------------

def _trace_sql() -> str:
    loaded = ",\n".join(f"{spec.name} AS ({loads.LOAD_TRACK_TOLERANT_SQL if spec is TRACK else loads.LOAD_STRICT_SQL[spec.file_kind]})"
                        for spec in CATALOG.values())
    kinds = " ".join(f"WHEN '{link.name}' THEN '{CATALOG[link.parent].file_kind}'" for link in LINKS)
    return f"""
WITH {loaded},
status AS ({loads.LOAD_CATALOG_DELIVERY_SQL}),
rejects AS ({loads.TRACK_LOAD_REJECTS_SQL}),
lost AS (
  SELECT kind, file_name, line_no, TRY_CAST(TRY_CAST(fields[1] AS DECIMAL(38,0)) AS BIGINT) AS key_value
  FROM ({RECORDS_SQL}) r
  WHERE regexp_full_match(fields[1], '{loads.NUMBER_PATTERN}')
    AND (file_name IN (SELECT file_name FROM status WHERE status = 'failed')
         OR (file_name, line_no) IN (SELECT (file_name, line_no) FROM rejects))),
firsts AS (SELECT * FROM lost QUALIFY row_number() OVER (PARTITION BY kind, key_value ORDER BY file_name, line_no) = 1),
dangling AS (SELECT *, CASE link {kinds} END AS kind FROM ({quality.AUDIT_FOREIGN_KEYS_SQL}))
SELECT d.link, d.key_value, d.child_rows,
       CASE WHEN f.file_name IS NULL THEN 'not_delivered' WHEN d.kind = 'Track' THEN 'rejected_record'
            ELSE 'failed_file' END AS cause, f.file_name, f.line_no
FROM dangling d LEFT JOIN firsts f ON f.kind = d.kind AND f.key_value = d.key_value"""


TRACE_DANGLING_REFERENCES_SQL = _trace_sql()
