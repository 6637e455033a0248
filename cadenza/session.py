"""Session construction and the shared work folder.

Jobs that store intermediate tables (the wide table, the answer file, load
logs) write them under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage; only a local-mode session
without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package relies on.  AQE re-plans joins from runtime
# sizes (broadcasting a side only when its measured size is small) and splits
# skewed shuffle partitions; UTC keeps timestamps comparable across machines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "cadenza", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for stored intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set and the session runs in local mode is a fresh local
    folder created and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; stored tables and "
            "checkpoints must survive the loss of any executor")
    folder = tempfile.mkdtemp(prefix="cadenza-work-")
    # The setting itself is fixed once the context runs; the context's
    # checkpoint folder can still be registered, and is read back above.
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def standing_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the work folder that all runs of a job over the table at ``source`` share.

    A table that is a folder may grow and keeps its place.  A table of one file
    can't, so another size or time of the file means other data, kept elsewhere.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    identity = status.getPath().toString()
    if status.isFile():
        identity += f" {status.getLen()} {status.getModificationTime()}"
    return f"{work_dir(spark)}/{name}-{hashlib.sha256(identity.encode()).hexdigest()[:12]}"


def in_parallel(steps: Mapping[str, Callable[[], DataFrame | None]]) -> dict[str, DataFrame | None]:
    """Run independent Spark jobs concurrently, one driver thread each.

    Each step writes its own output; running them side by side keeps the
    executors busy instead of waiting for one small job after another.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: future.result() for name, future in futures.items()}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job wrote itself earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
