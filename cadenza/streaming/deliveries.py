"""Loading each delivery as a whole, once all its kinds of files have arrived.

A delivery is the files of one folder.  Each micro-batch stores the lines and the
list of its files, then loads every file of a complete delivery that isn't loaded
yet.  All that is kept between batches is in stored tables, so a query may stop at
any point: a replayed batch writes the same files again, and the log of finished
loads tells what is left to do.  Lines of loaded files are read no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.operators.loads import LOAD_CATALOG_DELIVERY_SQL
from cadenza.plans.ingest import LOG, file_versions, latest_loads, load_new_files, loaded_output
from cadenza.session import path_exists
from cadenza.sources.delivery import LIST_DELIVERY_FILES_SQL, list_delivery_files
from cadenza.specs import SPEC_BY_KIND
from cadenza.streaming.incremental import start_batches, write_batch

LINES, FILES = "arrived_lines", "arrived_files"
KINDS = sorted(SPEC_BY_KIND)


def arrived_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each file that has arrived: folder, kind, first arrival, and the version and batch that came last."""
    last = F.max_by(F.struct("version", "batch_id"), F.struct("arrived_at", "batch_id")).alias("last")
    return (spark.read.parquet(f"{out_dir}/{FILES}").groupBy("file_name", "folder", "kind")
            .agg(F.min("arrived_at").alias("arrived_at"), last)
            .select("file_name", "folder", "kind", "arrived_at", "last.*"))


def load_complete_deliveries(spark: SparkSession, out_dir: str) -> None:
    """Load what has arrived of complete deliveries and isn't loaded yet."""
    files = arrived_files(spark, out_dir)
    complete = (files.where(F.col("kind").isin(KINDS)).groupBy("folder")
                .agg(F.count_distinct("kind").alias("kinds")).where(F.col("kinds") == len(KINDS)))
    ready = files.join(complete, "folder", "left_semi")
    if path_exists(spark, f"{out_dir}/{LOG}"):
        ready = ready.join(latest_loads(spark, out_dir), ["file_name", "version"], "left_anti")
    if not ready.isEmpty():
        lines = spark.read.parquet(f"{out_dir}/{LINES}").join(ready, ["file_name", "batch_id"], "left_semi")
        load_new_files(lines.drop("batch_id"), out_dir)


def start_complete_load(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                        name: str | None = None) -> StreamingQuery:
    """Load a stream of delivered lines into the tables below ``out_dir``, delivery by delivery."""
    spark, out = lines.sparkSession, out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/{LINES}", batch_id)
        stored = spark.read.parquet(f"{out}/{LINES}/batch_id={batch_id}")
        files = list_delivery_files(stored).select("file_name", "folder", "kind", "arrived_at")
        write_batch(files.join(file_versions(stored), "file_name"), f"{out}/{FILES}", batch_id)
        load_complete_deliveries(spark, out)

    return start_batches(lines, handle, checkpoint, available_now, name)


def delivery_progress(spark: SparkSession, out_dir: str, present: DataFrame | None = None) -> DataFrame:
    """How far each delivery has come: folder, files, missing, complete_at, loaded and rejected.

    ``missing`` lists the kinds without a file.  With ``present``, only files of
    this table of lines count.
    """
    out = out_dir.rstrip("/")
    files = arrived_files(spark, out)
    if present is not None:
        files = files.join(present.select("file_name").distinct(), "file_name", "left_semi")
    if path_exists(spark, f"{out}/{LOG}"):
        files = files.join(loaded_output(spark, out, "load_status").select("file_name", "loaded", "rejected"), "file_name", "left")
    else:
        files = files.withColumns({"loaded": F.lit(0), "rejected": F.lit(0)})
    kinds = files.groupBy("folder", "kind").agg(
        F.count("*").alias("files"), F.min("arrived_at").alias("first"), F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected"))
    missing = F.array_except(F.array(*map(F.lit, KINDS)), F.collect_set("kind"))
    completed = F.max(F.when(F.col("kind").isin(KINDS), F.col("first")))
    return kinds.groupBy("folder").agg(
        F.sum("files").alias("files"), missing.alias("missing"), F.when(F.size(missing) == 0, completed).alias("complete_at"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in ("loaded", "rejected")])


# --- The same result in SQL over the lines table -----------------------------

DELIVERY_PROGRESS_SQL = f"""
WITH kinds AS (
  SELECT f.folder, f.kind, count(*) AS files, min(f.arrived_at) AS first, sum(s.loaded) AS loaded, sum(s.rejected) AS rejected
  FROM ({LIST_DELIVERY_FILES_SQL}) f JOIN ({LOAD_CATALOG_DELIVERY_SQL}) s ON s.file_name = f.file_name
  GROUP BY f.folder, f.kind),
folders AS (
  SELECT folder, CAST(sum(files) AS BIGINT) AS files, list_filter({KINDS}, lambda k: NOT list_contains(list(kind), k)) AS missing,
         max(first) FILTER (WHERE list_contains({KINDS}, kind)) AS completed, sum(loaded) AS loaded, sum(rejected) AS rejected
  FROM kinds GROUP BY folder)
SELECT folder, files, missing, CASE WHEN len(missing) = 0 THEN completed END AS complete_at,
       CAST(CASE WHEN len(missing) = 0 THEN loaded ELSE 0 END AS BIGINT) AS loaded,
       CAST(CASE WHEN len(missing) = 0 THEN rejected ELSE 0 END AS BIGINT) AS rejected
FROM folders"""
