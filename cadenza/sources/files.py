"""Listing the files of a storage location as a table.

Uses Spark's ``binaryFile`` source with only its metadata columns selected,
so no file content is read; listing is distributed over the location's
folders like any file scan.  As with every Spark file source, names starting
with ``_`` or ``.`` are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, location: str, glob: str | None = None) -> DataFrame:
    """Files under ``location`` (recursively): relative path, size in bytes, modification time."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    base = location.rstrip("/").split("://")[-1] + "/"
    listed = reader.load(location).select("path", "length", "modificationTime")
    start = F.locate(base, F.col("path")) + F.lit(len(base))
    return listed.select(F.substring(F.col("path"), start, F.lit(1 << 30)).alias("file"),
                         F.col("length").alias("bytes"),
                         F.col("modificationTime").alias("modified_at"))
