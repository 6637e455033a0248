"""Keeping every version of a row with the time span in which it held.

A version ends when its key's next one begins.  The next version is looked for
among those of the same day first, then in the first of the following days, so a
key that changes all the time is spread over tasks by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(base: DataFrame, changes: DataFrame, key: str, changed_at: str) -> DataFrame:
    """The rows of ``base`` and all versions in ``changes``, with ``valid_from`` and ``valid_to``.

    Rows of ``base`` held from the beginning (valid_from NULL), repeats included.
    Each change holds from its ``changed_at``; rows equal in key and time are
    copies and count once.  The last version of a key has no valid_to.
    """
    columns = base.columns
    day = F.to_date(changed_at).alias("__day")
    versions = (changes.select(*columns, changed_at, day).repartition(key, "__day")
                .dropDuplicates([key, "__day", changed_at]))
    days = changes.groupBy(key, day).agg(F.min(changed_at).alias("__first"))
    following = days.select(key, "__day", F.lead("__first").over(
        Window.partitionBy(key).orderBy("__day")).alias("__next_day"))
    within_day = F.lead(changed_at).over(Window.partitionBy(key, "__day").orderBy(changed_at))
    changed = (versions.withColumn("__next", within_day).join(following, [key, "__day"], "left")
               .select(*columns, F.col(changed_at).alias("valid_from"),
                       F.coalesce("__next", "__next_day").alias("valid_to")))
    first_change = days.groupBy(key).agg(F.min("__first").alias("valid_to"))
    never = F.lit(None).cast(changes.schema[changed_at].dataType)
    original = base.join(first_change, key, "left").select(*columns, never.alias("valid_from"), "valid_to")
    return original.unionByName(changed)


# --- The same result in SQL over the source tables ---------------------------

TRACK_HISTORY_SQL = """
WITH versions AS (SELECT * FROM track_staging
                  QUALIFY row_number() OVER (PARTITION BY track_id, updated_at) = 1),
firsts AS (SELECT track_id, min(updated_at) AS first FROM track_staging GROUP BY track_id)
SELECT t.*, CAST(NULL AS TIMESTAMP) AS valid_from, f.first AS valid_to
FROM track t LEFT JOIN firsts f ON f.track_id = t.track_id
UNION ALL
SELECT * EXCLUDE (updated_at), updated_at, lead(updated_at) OVER (PARTITION BY track_id ORDER BY updated_at)
FROM versions"""
