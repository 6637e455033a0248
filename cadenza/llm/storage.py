"""Intermediate tables in the shared work folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cadenza.session import fresh_path, remove_own_folder


#: Whole texts are large rows, so that few of them make a batch for Python.
BATCH_ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Have this session hand texts to Python in batches of BATCH_ROWS rows at most."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that runs meanwhile as soon as it ends.

    Else they stay until the driver happens to collect its garbage, and those of
    a job's many steps fill the disks together.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


class Scratch:
    """Tables that one run writes under the work folder and may drop again."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}
        use_small_batches(spark)

    def store(self, table: DataFrame, name: str, **options: str) -> DataFrame:
        path = fresh_path(self.spark, name)
        with shuffle_files_removed(self.spark):
            table.write.options(**options).parquet(path)
        kept = self.spark.read.schema(table.schema).parquet(path)
        self.paths[id(kept)] = path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Remove stored tables that nothing reads any more."""
        for table in tables:
            if path := self.paths.pop(id(table), None):
                remove_own_folder(self.spark, path)
