"""Writing loads into stored tables.

The loaders in ``cadenza.operators.loads`` compute typed rows;
``load_new_files`` appends them to stored tables (Parquet datasets in one
folder) together with quarantined rejects and reports on the files.  What is
loaded, and how strictly, is up to the ``Load`` it gets: ``strict_load``,
``tolerant_load``, ``by_header_load``, ``strict_by_header_load`` or
``catalog_load``.

Files that an earlier run loaded are skipped, unless they have changed.  A run
writes its rows under ``batch=<id>`` and the list of loaded files last, so a run
that stops half-way is simply redone: readers pass over a batch that the list
doesn't name.

``migrate_stored_table`` copies a stored table into a new column layout by name
and swaps it in.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.delimited import EXPORT_DIALECT, Dialect
from cadenza.operators import loads
from cadenza.operators.tables import append_table, insert_rows, migrate_by_name, replace_table, swap_in
from cadenza.session import fresh_path, in_parallel, path_exists, remove_own_folder
from cadenza.sources.delivery import read_delivery_lines, read_quoted_fields, store_records
from cadenza.specs import CATALOG, TRACK, TableSpec

#: Lists the files whose load is finished, with their version and batch.
LOG = "file_loads"


#: Turns the new lines and their records into named outputs, each with a file_name column.
Load = Callable[[DataFrame, DataFrame], Mapping[str, DataFrame]]


def strict_load(spec: TableSpec) -> Load:
    """One kind, whole file or nothing: its table and ``failed_files``."""
    def load(lines: DataFrame, recs: DataFrame) -> dict[str, DataFrame]:
        return {spec.name: loads.load_strict(recs, spec),
                "failed_files": loads.failed_files(loads.strict_checked(recs, spec))}
    return load


def _with_counts(track: DataFrame, rejects: DataFrame) -> dict[str, DataFrame]:
    return {TRACK.name: track, "quarantine": rejects,
            "reject_counts": rejects.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejects"))}


def tolerant_load(lines: DataFrame, recs: DataFrame) -> dict[str, DataFrame]:
    """Tracks record by record: ``track``, ``quarantine`` and ``reject_counts`` per file."""
    return _with_counts(loads.load_tolerant(recs), loads.tolerant_rejects(recs))


def by_header_load(lines: DataFrame, recs: DataFrame) -> dict[str, DataFrame]:
    """As ``tolerant_load`` with fields bound by header, and ``unknown_headers``: files not loaded."""
    loaded, conformed = loads.load_by_header(lines, recs=recs)
    rejects = conformed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("text").alias("line"), "error_column", "reason")
    return {**_with_counts(loaded, rejects), "unknown_headers": loads.unknown_header_files(lines)}


def strict_by_header_load(*specs: TableSpec) -> Load:
    """Some kinds, whole file or nothing, fields bound by header: their tables, ``failed_files`` and ``unknown_headers``."""
    def load(lines: DataFrame, recs: DataFrame) -> dict[str, DataFrame]:
        loaded = {spec: loads.load_strict_by_header(lines, spec, recs) for spec in specs}
        unknown = [loads.unknown_header_files(lines, loads.header_names(spec), spec.file_kind) for spec in specs]
        return {**{spec.name: rows for spec, (rows, _) in loaded.items()},
                "failed_files": reduce(DataFrame.unionByName, [failed for _, failed in loaded.values()]),
                "unknown_headers": reduce(DataFrame.unionByName, unknown)}
    return load


def catalog_load(lines: DataFrame, recs: DataFrame) -> dict[str, DataFrame]:
    """Every kind under its own policy: the seven tables, ``quarantine`` and ``load_status``."""
    return {**loads.load_catalog_tables(recs), "quarantine": loads.tolerant_rejects(recs),
            "load_status": loads.delivery_load_status(lines, recs)}


def file_versions(lines: DataFrame) -> DataFrame:
    """Each file of ``lines`` with a number that changes with its arrival time or any of its lines."""
    return lines.groupBy("file_name").agg(F.xxhash64(
        F.max("arrived_at"), F.count("*"), F.bit_xor(F.xxhash64("line_no", "line"))).alias("version"))


def latest_loads(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last finished load of each file below ``out_dir``: file_name, version and batch."""
    log = spark.read.parquet(f"{out_dir.rstrip('/')}/{LOG}")
    # Of two runs that loaded a file at the same time one counts.
    last = F.max_by(F.struct("version", "batch"), F.struct("loaded_at", "batch")).alias("last")
    return log.groupBy("file_name").agg(last).select("file_name", "last.version", "last.batch")


def load_new_files(lines: DataFrame, out_dir: str, load: Load = catalog_load) -> DataFrame:
    """Append what ``load`` makes of the files of ``lines`` that ``out_dir`` doesn't hold yet.

    A file whose lines or arrival time have changed since is loaded again, and
    its new rows take the place of the old ones.  Returns the files that this
    run loaded (file_name, version, batch, loaded_at).
    """
    spark = lines.sparkSession
    out = out_dir.rstrip("/")
    batch = "b" + uuid.uuid4().hex[:12]
    log_path = f"{out}/{LOG}"
    files = replace_table(file_versions(lines), f"{out}/_files-{batch}")
    try:
        if path_exists(spark, log_path):
            new = files.join(latest_loads(spark, out), ["file_name", "version"], "left_anti")
            if new.isEmpty():
                return spark.read.parquet(log_path).limit(0)
            lines, files = lines.join(new, "file_name", "left_semi"), new
        # Split each line once for all outputs; each kind's loader reads its own part.
        recs = store_records(lines, f"{out}/_records-{batch}")
        in_parallel({name: (lambda rows=rows, name=name: rows.write.parquet(f"{out}/{name}/batch={batch}"))
                     for name, rows in load(lines, recs).items()})
        append_table(files.select("file_name", "version", F.lit(batch).alias("batch"), F.current_timestamp().alias("loaded_at")), log_path)
    finally:
        remove_own_folder(spark, f"{out}/_files-{batch}")
        remove_own_folder(spark, f"{out}/_records-{batch}")
    return spark.read.parquet(log_path).where(F.col("batch") == batch)


def loaded_output(spark: SparkSession, out_dir: str, name: str, lines: DataFrame | None = None) -> DataFrame:
    """What the last load of each file wrote as output ``name``.

    With ``lines``, only files that this table holds count.  A run that stopped
    before its log was written left a batch that doesn't count.
    """
    done = latest_loads(spark, out_dir)
    if lines is not None:
        done = done.join(lines.select("file_name").distinct(), "file_name", "left_semi")
    return (spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
            .join(done, ["file_name", "batch"], "left_semi").drop("batch"))


def loaded_table(out_dir: str, name: str, spark: SparkSession, lines: DataFrame | None = None) -> DataFrame:
    """The table ``name`` that ``load_new_files`` keeps, in its own columns."""
    if not path_exists(spark, f"{out_dir.rstrip('/')}/{LOG}"):
        return spark.createDataFrame([], CATALOG[name].schema)
    return loaded_output(spark, out_dir, name, lines).select(*CATALOG[name].column_names)


def load_folder(spark: SparkSession, location: str, out_dir: str) -> DataFrame:
    """Load all delivered files below ``location``, compressed or not, into the tables below ``out_dir``.

    Returns a row for each file there: file_name (its path below the location),
    compressed, kind, records, loaded, rejected and status.
    """
    lines = read_delivery_lines(spark, location)
    load_new_files(lines, out_dir)
    status = loaded_output(spark, out_dir, "load_status", lines)
    return status.select("file_name", (~F.col("file_name").endswith(".csv")).alias("compressed"),
                         "kind", "records", "loaded", "rejected", "status")


def import_quoted_files(spark: SparkSession, location: str, table_path: str, columns: Sequence[str],
                        dialect: Dialect = EXPORT_DIALECT) -> DataFrame:
    """Insert the records of quoted text files at ``location`` into the stored table, and return it.

    ``columns`` name the table's columns in the order of the files' fields.  A
    field that doesn't fit its column's type ends the import before it adds rows.
    """
    insert_rows(read_quoted_fields(spark, location, columns, dialect), table_path)
    return spark.read.parquet(table_path)


def migrate_stored_table(spark, table_path: str, target_columns, renames,
                         staging_path: str) -> str:
    """Copy the table at ``table_path`` into ``target_columns`` by name and swap it in.

    The copy is written to ``staging_path`` (a new path) first, so the old
    table stays intact until the copy is complete; the two then change places.
    Returns the path to which the old table moved; it is the caller's to drop.
    """
    old = spark.read.parquet(table_path)
    copy = migrate_by_name(old, target_columns, renames)
    copy.write.mode("errorifexists").parquet(staging_path)
    return swap_in(spark, staging_path, table_path)


def migrate_rows(old: DataFrame, target_columns, renames) -> DataFrame:
    """Store ``old`` under the work folder, migrate that table and drop its old version."""
    spark = old.sparkSession
    folder = fresh_path(spark, "migration")
    old.write.parquet(f"{folder}/table")
    replaced = migrate_stored_table(spark, f"{folder}/table", target_columns, renames, f"{folder}/new")
    remove_own_folder(spark, replaced)
    return spark.read.parquet(f"{folder}/table")
