"""Keeping a stored catalogue up to date with deliveries and staged track changes.

A catalogue is a folder with the seven tables, ``track_staging``, the stored
wide table and a list of the delivered files merged so far.  A refresh writes a
complete new folder, which then takes the place of the old one, so readers never
see half a refresh, and a run that stops half-way changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import loads
from cadenza.operators.merge import latest_versions, merge_latest, upsert_latest
from cadenza.operators.tables import append_table, insert_rows, replace_table, swap_in
from cadenza.plans.ingest import file_versions
from cadenza.plans.wide import TRACK_WIDE_SQL, WIDE_COLUMNS, build_track_wide
from cadenza.session import in_parallel, path_exists, remove_own_folder
from cadenza.sources.delivery import store_records
from cadenza.specs import CATALOG, TRACK, TableSpec

#: The delivered files that a catalogue has taken in, with their version.
MERGED_FILES = "merged_files"
#: The last of several delivered rows with one key wins.
DELIVERY_ORDER = ("arrived_at", "file_name", "line_no")


def refresh_catalog(tables: Mapping[str, DataFrame], lines: DataFrame, folder: str) -> DataFrame:
    """Write the catalogue that ``tables`` become with all new deliveries and staged changes to ``folder``.

    Delivered rows come first: the last one of each key replaces all stored rows
    with that key, or is inserted.  A file in ``merged_files`` has no effect
    again.  Then the latest staged version of each track is applied.  Returns the
    stored wide table: tracks known before are flattened anew, since any lookup
    may have changed, and those of new tracks are inserted.
    """
    folder = folder.rstrip("/")
    spark = lines.sparkSession
    recs = store_records(lines, f"{folder}/records")
    files = replace_table(file_versions(lines), f"{folder}/{MERGED_FILES}")
    arrivals = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    delivered = loads.load_catalog_tables(recs)

    def latest(spec: TableSpec) -> DataFrame:
        rows = latest_versions(delivered[spec.name].join(arrivals, "file_name"), spec.key, DELIVERY_ORDER, spec.column_names)
        if MERGED_FILES in tables:  # an older row that comes late doesn't win over one merged before
            rows = rows.join(files.join(tables[MERGED_FILES], ["file_name", "version"], "left_anti"), "file_name", "left_semi")
        return rows

    def updated(spec: TableSpec) -> DataFrame:
        table = upsert_latest(tables[spec.name].select(*spec.column_names), latest(spec), spec.key, DELIVERY_ORDER)
        return replace_table(table, f"{folder}/{spec.name}")

    # Known and new tracks stay apart until both are flattened, so that no join has to tell them apart again.
    merged, added = merge_latest(tables[TRACK.name].select(*TRACK.column_names), latest(TRACK), TRACK.key, DELIVERY_ORDER)
    known, unknown = merge_latest(merged, tables["track_staging"], "track_id", "updated_at")
    stored = in_parallel({
        **{name: (lambda spec=spec: updated(spec)) for name, spec in CATALOG.items() if spec is not TRACK},
        TRACK.name: lambda: replace_table(known, f"{folder}/{TRACK.name}"),
        "new_tracks": lambda: replace_table(
            upsert_latest(added.select(*TRACK.column_names), unknown, "track_id", "updated_at"), f"{folder}/new_tracks"),
        "quarantine": lambda: replace_table(loads.tolerant_rejects(recs), f"{folder}/quarantine"),
        "track_staging": lambda: replace_table(spark.createDataFrame([], tables["track_staging"].schema), f"{folder}/track_staging"),
    })
    replace_table(build_track_wide(stored), f"{folder}/track_wide")
    # New tracks are few, so only their own memberships are flattened with them, not all once more.
    new = stored["new_tracks"]
    listed = stored["playlist_track"].join(new.select("track_id").distinct(), "track_id", "left_semi")
    insert_rows(build_track_wide({**stored, "track": new, "playlist_track": listed}), f"{folder}/track_wide", WIDE_COLUMNS)
    append_table(new, f"{folder}/{TRACK.name}")
    remove_own_folder(spark, f"{folder}/new_tracks")
    remove_own_folder(spark, f"{folder}/records")
    return spark.read.parquet(f"{folder}/track_wide")


def refresh_stored_catalog(spark: SparkSession, folder: str, lines: DataFrame) -> DataFrame:
    """Refresh the catalogue stored at ``folder`` in place and return its wide table.

    Without new files and staged changes nothing is written.  The old version
    stays beside the new one (see ``swap_in``).
    """
    folder = folder.rstrip("/")
    names = [*CATALOG, "track_staging", *([MERGED_FILES] if path_exists(spark, f"{folder}/{MERGED_FILES}") else [])]
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in names}
    if MERGED_FILES in tables and tables["track_staging"].isEmpty() and file_versions(lines).join(
            tables[MERGED_FILES], ["file_name", "version"], "left_anti").isEmpty():
        return spark.read.parquet(f"{folder}/track_wide")
    following = f"{folder}-next-{uuid.uuid4().hex[:12]}"
    refresh_catalog(tables, lines, following)
    swap_in(spark, following, folder)
    return spark.read.parquet(f"{folder}/track_wide")


# --- The same result in SQL over the source tables ---------------------------

def _refreshed_sql(spec: TableSpec) -> str:
    source = loads.LOAD_TRACK_TOLERANT_SQL if spec is TRACK else loads.LOAD_STRICT_SQL[spec.file_kind]
    return f"""
d_{spec.name} AS (
  SELECT d.* FROM ({source}) d JOIN (SELECT file_name, max(arrived_at) AS arrived_at FROM delivery_lines GROUP BY file_name) a
    ON a.file_name = d.file_name
  QUALIFY row_number() OVER (PARTITION BY {', '.join(f'd.{k}' for k in spec.key)}
                             ORDER BY a.arrived_at DESC, d.file_name DESC, d.line_no DESC) = 1),
{_upserted_sql(spec, f'm_{spec.name}', spec.name, f'd_{spec.name}')}"""


def _upserted_sql(spec: TableSpec, name: str, target: str, source: str) -> str:
    same = " AND ".join(f"s.{k} = t.{k}" for k in spec.key)
    return f"""{name} AS (
  SELECT {', '.join(f't.{c}' for c in spec.column_names)} FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM {source} s WHERE {same})
  UNION ALL SELECT {', '.join(f's.{c}' for c in spec.column_names)} FROM {source} s JOIN {target} t ON {same}
  UNION ALL SELECT {', '.join(f's.{c}' for c in spec.column_names)} FROM {source} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {same}))"""


def _refresh_catalog_sql() -> str:
    wide = TRACK_WIDE_SQL.replace("FROM track ", "FROM changed_track ")
    for name in CATALOG:
        wide = wide.replace(f"JOIN {name} ", f"JOIN m_{name} ")
    staged = "staged AS (SELECT * FROM track_staging QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC) = 1)"
    parts = [*map(_refreshed_sql, CATALOG.values()), staged, _upserted_sql(TRACK, "changed_track", "m_track", "staged")]
    return "WITH " + ",\n".join(parts) + wide


REFRESH_CATALOG_SQL = _refresh_catalog_sql()
