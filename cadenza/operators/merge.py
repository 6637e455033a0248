"""Merging staged changes into a table.

The latest staged version of each key is picked with ``max_by`` over the
change time: an aggregate that combines map-side, so a key with very many
versions never forms one large group.  Rows of the target then take every
column of their key's latest version (NULL included); keys with no staged
version stay as they are.  The latest-version table has one row per key, so
the join cannot multiply target rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.tables import swap_in, write_new_table


#: One column, or several in turn.
Names = str | Sequence[str]


def _listed(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def latest_versions(staging: DataFrame, key: Names, order_col: Names,
                    columns: Sequence[str]) -> DataFrame:
    """One row per key: the values of the staging row with the greatest ``order_col``.

    Rows equal in key and ``order_col`` are identical, so ties are harmless.
    """
    keys, order = _listed(key), _listed(order_col)
    kept = [*[c for c in columns if c not in keys], *order]
    latest = staging.groupBy(*keys).agg(F.max_by(F.struct(*kept), F.struct(*order)).alias("__v"))
    return latest.select(*keys, *[F.col("__v").getField(c).alias(c) for c in kept])


def merge_latest(target: DataFrame, staging: DataFrame, key: Names, order_col: Names
                 ) -> tuple[DataFrame, DataFrame]:
    """(merged target, latest versions of staged keys absent from the target).

    The merged rows keep the target's columns and row count.  Their keys are the
    target's own, so whoever needs only keys needs no join.
    """
    columns, keys = target.columns, _listed(key)
    latest = latest_versions(staging, key, order_col, columns)
    renamed = latest.select(*[F.col(c).alias(f"__new_{c}") for c in latest.columns])
    joined = target.join(renamed, [target[k] == renamed[f"__new_{k}"] for k in keys], "left")
    matched = F.col(f"__new_{keys[0]}").isNotNull()
    merged = joined.select(*[
        F.col(c) if c in keys else F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) for c in columns])
    # The keys are nearly all different: making them distinct first would only hold them in memory once more.
    unmatched = latest.join(target.select(*keys), keys, "left_anti")
    return merged, unmatched


def upsert_latest(target: DataFrame, staging: DataFrame, key: Names, order_col: Names) -> DataFrame:
    """Merged target plus one row (latest version, without ``order_col``) per new key."""
    merged, unmatched = merge_latest(target, staging, key, order_col)
    return merged.unionByName(unmatched.select(*target.columns))


def apply_merge(target_path: str, staging_path: str, unmatched_path: str, work_path: str,
                key: str, order_col: str, spark) -> DataFrame:
    """Merge the stored staging table into the stored target and empty the staging table.

    The merged rows and the unmatched versions are written to new paths first;
    only then do they and an empty staging table take the old tables' places,
    so a failed merge changes neither table.
    The old ones are kept beside them (see ``swap_in``).  Returns the unmatched
    versions.
    """
    target = spark.read.parquet(target_path)
    staging = spark.read.parquet(staging_path)
    merged, unmatched = merge_latest(target, staging, key, order_col)
    write_new_table(merged, work_path)
    unmatched_copy = write_new_table(unmatched, unmatched_path)
    emptied = f"{work_path.rstrip('/')}-staging"
    write_new_table(spark.createDataFrame([], staging.schema), emptied)
    old_target = swap_in(spark, work_path, target_path)
    try:
        swap_in(spark, emptied, staging_path)
    except Exception:
        swap_in(spark, old_target, target_path)
        raise
    return unmatched_copy


# --- The same results in SQL over the source tables -------------------------

_TRACK_COLUMNS = ("track_id", "title", "album_id", "media_type_id", "genre_id", "composer",
                  "duration_ms", "size_bytes", "unit_price")

_LATEST_TRACK_SQL = """
SELECT * FROM track_staging
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC) = 1"""

MERGE_TRACK_STAGING_SQL = f"""
WITH latest AS ({_LATEST_TRACK_SQL})
SELECT {', '.join(f"CASE WHEN l.track_id IS NOT NULL THEN l.{c} ELSE t.{c} END AS {c}"
                  for c in _TRACK_COLUMNS)}
FROM track t LEFT JOIN latest l ON l.track_id = t.track_id"""

UPSERT_TRACK_CHANGES_SQL = f"""
WITH latest AS ({_LATEST_TRACK_SQL})
SELECT * FROM ({MERGE_TRACK_STAGING_SQL})
UNION ALL
SELECT {', '.join(_TRACK_COLUMNS)} FROM latest
WHERE track_id NOT IN (SELECT track_id FROM track WHERE track_id IS NOT NULL)"""
