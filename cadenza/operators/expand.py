"""Repeating rows by a count without a hot task.

A row with a very large count would make one task emit all of its copies.  So
every count is cut into chunks, the chunks are spread over the cluster, and
each is expanded where it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def repeat_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK,
                number: str | None = None, spread: bool = True) -> DataFrame:
    """Each row of ``df`` repeated ``count_col`` times (rows with a count below 1 vanish).

    With ``number``, a column of that name counts the copies of a row from 0.
    Without ``spread``, the copies stay where the row is, so that nothing is
    moved and the order of the rows stays.
    """
    count, first = F.col(count_col).cast("bigint"), F.col("__chunk") * chunk
    copies = F.sequence(first, F.least(first + chunk, count) - 1)
    chunks = df.where(count >= 1).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((count - 1) / chunk))).alias("__chunk"))
    if spread:
        chunks = chunks.repartition(F.xxhash64(*df.columns, F.col("__chunk")))
    repeated = chunks.select(*df.columns, F.explode(copies).alias(number or "__copy"))
    return repeated if number else repeated.drop("__copy")
