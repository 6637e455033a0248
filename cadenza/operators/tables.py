"""Table maintenance: full refresh, append, rename, migrate, audit stamps.

Tables are Parquet datasets addressed by path.  A full refresh overwrites
the dataset with Spark's own overwrite mode, so a rerun gives the same rows
instead of adding to them; readers get the stored rows back, which also cuts
the lineage of long plans.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Parquet settings for tables whose rows mostly repeat the row before.
REPEATED_ROWS = {"compression": "zstd"}
#: The same with running numbers, which are stored as differences.
NUMBERED_ROWS = {**REPEATED_ROWS, "parquet.writer.version": "v2"}


def replace_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Store ``df`` at ``path`` as a full refresh and return the stored table.

    ``options`` are Parquet settings; any Parquet reader understands the result.
    """
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def swap_in(spark: SparkSession, new_path: str, path: str) -> str:
    """Put the finished table at ``new_path`` in the place of the one at ``path``.

    Both are renamed, so readers see either table whole, and a failure leaves
    the old one where it was.  Returns the path to which the old table moved;
    it is the caller's to delete.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    old_path = f"{path.rstrip('/')}-before-{uuid.uuid4().hex[:12]}"
    new, current, old = (jvm.org.apache.hadoop.fs.Path(p) for p in (new_path, path, old_path))
    files = current.getFileSystem(conf)
    if not files.rename(current, old):
        raise OSError(f"can't move {path} aside")
    if not files.rename(new, current):
        files.rename(old, current)
        raise OSError(f"can't move {new_path} to {path}")
    spark.catalog.refreshByPath(path)
    return old_path


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path`` (created on first use)."""
    df.write.mode("append").parquet(path)


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at a path that must not exist yet and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping data and column order."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def migrate_by_name(df: DataFrame, target_columns: Sequence[str],
                    renames: Mapping[str, str] | None = None) -> DataFrame:
    """Copy rows into another column layout, matching columns by name.

    ``renames`` maps old names to new ones (e.g. ``name`` -> ``title``);
    every target column must be found, so values can never trade places the
    way a positional copy lets them.
    """
    renames = dict(renames or {})
    by_new_name = {renames.get(old, old): old for old in df.columns}
    missing = [c for c in target_columns if c not in by_new_name]
    if missing:
        raise ValueError(f"target columns without a source: {missing}")
    return df.select(*[F.col(by_new_name[c]).alias(c) for c in target_columns])


def insert_rows(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Append ``df`` to the stored table at ``path``, its columns going to the listed ones in turn.

    ``columns`` are names of the table in any order (by default those of ``df``);
    columns of the table that aren't listed become NULL.  Values are cast to the
    table's types.  The table's own column order stays.
    """
    table = df.sparkSession.read.parquet(path)
    columns = list(columns or df.columns)
    unknown = [name for name in columns if name not in table.columns]
    if unknown or len(set(columns)) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns can't go to {columns} of {table.columns}")
    renamed = df.toDF(*columns)
    append_table(renamed.select(*((F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                  for f in table.schema)), path)


def stamp_audit_columns(df: DataFrame, now=None) -> DataFrame:
    """Add ``inserted_at`` and ``updated_at``, both the job's time (or ``now``)."""
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumns({"inserted_at": stamp, "updated_at": stamp})


# The album table with its disc count under the new name, in plain SQL.
RENAME_ALBUM_COLUMNS_SQL = (
    "SELECT album_id, title, artist_id, production_year, cd_count AS cd_number FROM album")
