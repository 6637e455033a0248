"""Runnable jobs: each takes a session and the folder of stored tables.

Every job reads the tables it needs from ``root`` (one ``NAME.parquet``
dataset per table), composes the library's plans and returns a DataFrame.
Jobs that read an intermediate result many times store it first under the
session's work folder (``spark.checkpoint.dir``).  Jobs that keep progress or
replace their outputs use one folder there for each input table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.delimited import file_kind
from cadenza.operators import history, loads, merge, quality, repair
from cadenza.operators.tables import rename_columns, replace_table, stamp_audit_columns, write_new_table
from cadenza.plans import diagnostics, ingest, pipeline, references, refresh, star
from cadenza.plans import questions as Q
from cadenza.plans import report as R
from cadenza.plans.wide import (build_track_wide, memberships_of_all, named_memberships, store_track_wide,
                                track_dimensions, track_grain, weighted_tracks, weighted_versions)
from cadenza.session import fresh_path, standing_path
from cadenza.sources import delivery
from cadenza.streaming import deliveries
from cadenza.streaming import incremental as stream
from cadenza.sources.tables import read_catalog, read_table
from cadenza.specs import ALBUM, ARTIST, CATALOG, SPEC_BY_KIND


def wide_plan(spark: SparkSession, root: str) -> DataFrame:
    """The wide table as a plan over the stored source tables (not stored)."""
    return build_track_wide(read_catalog(spark, root))


def dimensions_plan(spark: SparkSession, root: str) -> DataFrame:
    """One row per track row with its dimensions: enough for questions that ignore
    repeats (distinct values), since the playlist fan-out only repeats rows."""
    return track_dimensions(read_catalog(spark, root))


def weighted_plan(spark: SparkSession, root: str) -> DataFrame:
    """Track rows weighted by the number of wide rows each stands for."""
    return weighted_tracks(read_catalog(spark, root))


def stored_wide(spark: SparkSession, root: str) -> DataFrame:
    """Build the wide table and store it under the work folder."""
    return store_track_wide(wide_plan(spark, root), fresh_path(spark, "track_wide"))


# --- the wide table --------------------------------------------------------

def build_track_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the seven tables and store the result as a full refresh."""
    return stored_wide(spark, root)


def track_grain_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct track rows: the fan-out only repeats them, so memberships are not read."""
    return track_grain(dimensions_plan(spark, root))


# --- the questions ----------------------------------------------------------

def multi_disc_album_titles_job(spark: SparkSession, root: str) -> DataFrame:
    """Titles of albums with more than one disc."""
    return Q.multi_disc_album_titles(dimensions_plan(spark, root))


def tracks_in_years_job(spark: SparkSession, root: str) -> DataFrame:
    """Tracks on albums produced in 2000 or 2002, once per playlist membership."""
    return Q.tracks_in_years(weighted_plan(spark, root))


def rock_jazz_composers_job(spark: SparkSession, root: str) -> DataFrame:
    """Name, composer and genre of Rock and Jazz tracks, once per membership."""
    return Q.rock_jazz_composers(weighted_plan(spark, root))


def longest_albums_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten album titles with the largest total duration (fan-out weighted)."""
    return Q.longest_albums(weighted_plan(spark, root))


def longest_albums_by_id_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten longest albums grouped by id, so same-titled albums stay apart."""
    return Q.longest_albums_by_id(weighted_plan(spark, root))


def longest_albums_track_grain_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten longest album titles, each track counted once."""
    return Q.longest_albums(track_grain(dimensions_plan(spark, root)))


def albums_per_artist_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct albums with tracks per artist name."""
    return Q.albums_per_artist(dimensions_plan(spark, root))


def tracks_per_artist_job(spark: SparkSession, root: str) -> DataFrame:
    """Track rows per artist name, counting playlist fan-out."""
    return Q.tracks_per_artist(weighted_plan(spark, root))


def tracks_per_artist_track_grain_job(spark: SparkSession, root: str) -> DataFrame:
    """Tracks per artist name, each track counted once."""
    return Q.tracks_per_artist(track_grain(dimensions_plan(spark, root)))


def top_genre_2000s_job(spark: SparkSession, root: str) -> DataFrame:
    """The genre with the most track rows on albums of 2000-2009."""
    return Q.top_genre_2000s(weighted_plan(spark, root))


def top_genre_2000s_track_grain_job(spark: SparkSession, root: str) -> DataFrame:
    """The genre with the most tracks on albums of 2000-2009, each once."""
    return Q.top_genre_2000s(track_grain(dimensions_plan(spark, root)))


def top_genre_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    """Per decade of production, the genre with the most track rows."""
    return Q.top_genre_by_decade(weighted_plan(spark, root))


def playlists_with_long_tracks_job(spark: SparkSession, root: str) -> DataFrame:
    """Playlist names holding a track longer than four minutes."""
    tables = read_catalog(spark, root)
    return Q.playlists_holding(track_dimensions(tables), named_memberships(tables),
                               F.col("duration_ms") > Q.LONG_TRACK_MS)


def french_rock_tracks_job(spark: SparkSession, root: str) -> DataFrame:
    """Rock tracks by artists based in France, once per membership."""
    return Q.french_rock_tracks(weighted_plan(spark, root))


def avg_track_size_per_genre_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean track size per genre name, fan-out weighted."""
    return Q.avg_track_size_per_genre(weighted_plan(spark, root))


def avg_track_size_per_genre_track_grain_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean track size per genre name, each track once."""
    return Q.avg_track_size_per_genre(track_grain(dimensions_plan(spark, root)))


def playlists_with_pre1990_artists_job(spark: SparkSession, root: str) -> DataFrame:
    """Playlist names holding tracks by artists born before 1990."""
    tables = read_catalog(spark, root)
    return Q.playlists_holding(track_dimensions(tables), named_memberships(tables),
                               F.col("birth_year") < Q.BORN_BEFORE)


def playlist_grain_questions_job(spark: SparkSession, root: str) -> DataFrame:
    """The two playlist questions with their numbers of tracks, each counted once per playlist."""
    tables = read_catalog(spark, root)
    return Q.playlist_track_counts(track_dimensions(tables), memberships_of_all(tables))


def build_star_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the catalogue as a star schema in the work folder and return its fact table."""
    return star.store_star_schema(read_catalog(spark, root), fresh_path(spark, "star"))


# --- the report -------------------------------------------------------------

def report_on(tables: Mapping[str, DataFrame], weighted: DataFrame | None = None) -> DataFrame:
    """The eleven answers over ``tables``, from a stored table of weighted tracks and the memberships.

    Without ``weighted``, that table is built and stored first.
    """
    if weighted is None:
        weighted = replace_table(weighted_tracks(tables), fresh_path(tables["track"].sparkSession, "weighted_tracks"))
    return R.build_answer_report(weighted, named_memberships(tables))


def answer_report(spark: SparkSession, root: str) -> DataFrame:
    """The eleven answers over the stored tables."""
    return report_on(read_catalog(spark, root))


def build_answer_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The eleven answers as numbered text results."""
    return answer_report(spark, root)


def answer_report_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Result rows and NULL results per question of the answer report."""
    return R.answer_report_counts(answer_report(spark, root))


def export_answer_file_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the answer file under the work folder and return its numbered lines."""
    return R.export_answer_file(answer_report(spark, root), fresh_path(spark, "answer") + ".txt")


def export_answer_parts_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the answer lines as parallel part files under the work folder; return each with its part and number."""
    return R.export_answer_parts(answer_report(spark, root), fresh_path(spark, "answer-parts"))


# --- audits and diagnostics -------------------------------------------------

def audit_primary_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Declared key values that repeat or are NULL, per table."""
    return quality.audit_primary_keys(read_catalog(spark, root))


def audit_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Child key values that point to no parent row, per declared link."""
    return quality.audit_foreign_keys(read_catalog(spark, root))


def catalog_quality_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, key repeats, duplicate rows and dangling references per table."""
    return quality.catalog_quality_summary(read_catalog(spark, root))


def shared_name_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Names held by several ids, which name-grouped answers merge."""
    return diagnostics.shared_name_groups(read_catalog(spark, root))


def case_variant_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Labels that differ only by case or outer spaces."""
    return diagnostics.case_variant_names(read_catalog(spark, root))


def invisible_catalog_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Albums and artists no track leads to."""
    return diagnostics.invisible_catalog_entries(read_catalog(spark, root))


def track_playlist_fanout_job(spark: SparkSession, root: str) -> DataFrame:
    """How many tracks sit in 0, 1, 2, ... playlists."""
    return diagnostics.track_playlist_fanout(read_catalog(spark, root))


def tracks_in_no_playlist_job(spark: SparkSession, root: str) -> DataFrame:
    """Tracks that belong to no playlist."""
    return diagnostics.tracks_in_no_playlist(read_catalog(spark, root))


def playlist_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    """Memberships and distinct tracks per playlist, flagging unknown playlists."""
    return diagnostics.playlist_sizes(read_catalog(spark, root))


def tracks_per_composer_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracks per single composer name (composer lists split)."""
    return diagnostics.tracks_per_composer(read_catalog(spark, root))


def approx_albums_per_artist_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based estimate of distinct albums per artist name."""
    return diagnostics.approx_albums_per_artist(dimensions_plan(spark, root))


def approx_catalog_distinct_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based estimates of distinct tracks, albums, artists, playlists, genres."""
    return Q.approx_distinct_counts(read_catalog(spark, root), diagnostics.distinct_estimate)


# --- delivered files ----------------------------------------------------------

def delivery_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw lines of delivered files, as stored under ``root``."""
    return read_table(spark, root, "delivery_lines")


def split_delivery_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered record split into fields, with its width and escape error."""
    return delivery.split_delivery_fields(delivery_lines(spark, root))


def list_delivery_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files with folder, kind, delivery date, arrival, lines and lateness."""
    return delivery.list_delivery_files(delivery_lines(spark, root))


def check_file_headers_job(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file's header against its kind's expected column order."""
    return delivery.check_file_headers(delivery_lines(spark, root))


def land_raw_track_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Land Track records as fourteen text columns and store them as a table."""
    raw = delivery.land_raw_fields(delivery_lines(spark, root), "Track")
    return replace_table(raw, fresh_path(spark, "track_raw"))


def triage_track_width_job(spark: SparkSession, root: str) -> DataFrame:
    """Track records that fit the nine declared columns or overflow them."""
    return delivery.triage_width(delivery_lines(spark, root))


def preview_album_file_job(spark: SparkSession, root: str) -> DataFrame:
    """Any five Album records as their first five raw fields."""
    return delivery.preview_records(delivery_lines(spark, root), "Album", 5)


def conform_track_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Track records typed by position with their first failing check."""
    return loads.conform_track_types(delivery_lines(spark, root))


def _load(spark: SparkSession, root: str, name: str, load: ingest.Load, output: str,
          kind: str | None = None) -> DataFrame:
    """Load delivered files (of one kind) that no earlier run of ``name`` did; return all of ``output``."""
    lines = delivery_lines(spark, root)
    if kind:
        lines = lines.where(file_kind(F.col("file_name")) == kind)
    out = standing_path(spark, name, f"{root}/delivery_lines.parquet")
    ingest.load_new_files(lines, out, load)
    return ingest.loaded_output(spark, out, output, lines)


def _strict_job(kind: str):
    """A job loading one kind's delivered files strictly."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        spec = SPEC_BY_KIND[kind]
        return _load(spark, root, f"{spec.name}_strict_load", ingest.strict_load(spec), spec.name, kind)
    job.__name__ = f"load_{SPEC_BY_KIND[kind].name}_file_job"
    job.__doc__ = f"Strict load of delivered {kind} files: a file with a bad record loads nothing."
    return job


load_artist_file_job = _strict_job("Artist")
load_album_file_job = _strict_job("Album")
load_genre_file_job = _strict_job("Genre")
load_media_type_file_job = _strict_job("MediaType")
load_playlist_file_job = _strict_job("Playlist")
load_playlist_track_file_job = _strict_job("PlaylistTrack")
load_track_file_strict_job = _strict_job("Track")


def load_track_tolerant_job(spark: SparkSession, root: str) -> DataFrame:
    """Track records loaded one by one, bad ones to quarantine."""
    return _load(spark, root, "track_load", ingest.tolerant_load, "track", "Track")


def track_load_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Track records the tolerant load skips, with column and reason."""
    return _load(spark, root, "track_load", ingest.tolerant_load, "quarantine", "Track")


def load_track_by_header_job(spark: SparkSession, root: str) -> DataFrame:
    """Track records bound by each file's own header names."""
    return _load(spark, root, "track_header_load", ingest.by_header_load, "track", "Track")


def load_album_by_header_job(spark: SparkSession, root: str) -> DataFrame:
    """Albums and artists of partner files, bound by each file's own header names.

    Columns that a record's kind lacks are NULL.
    """
    lines = read_table(spark, root, "partner_lines")
    out = standing_path(spark, "partner_load", f"{root}/partner_lines.parquet")
    ingest.load_new_files(lines, out, ingest.strict_by_header_load(ALBUM, ARTIST))
    album, artist = (ingest.loaded_output(spark, out, spec.name, lines).withColumn("kind", F.lit(spec.file_kind))
                     for spec in (ALBUM, ARTIST))
    return album.unionByName(artist, allowMissingColumns=True).select(
        "file_name", "line_no", "kind", "album_id", "title", "production_year", "cd_count",
        "artist_id", "name", "birth_year", "country")


def reject_reason_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Bad delivered records per file kind and reason."""
    return loads.reject_reason_summary(delivery_lines(spark, root))


def suspect_shifted_tracks_job(spark: SparkSession, root: str) -> DataFrame:
    """Loaded track records that are probably misaligned."""
    return loads.suspect_shifted_tracks(delivery_lines(spark, root))


def load_catalog_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    """All seven tables loaded; per delivered file: records, loaded, rejected and status."""
    return _load(spark, root, "catalog_load", ingest.catalog_load, "load_status")


def trace_dangling_references_job(spark: SparkSession, root: str) -> DataFrame:
    """References that the load of all deliveries left dangling, each with its cause."""
    lines, status = delivery_lines(spark, root), load_catalog_delivery_job(spark, root)
    out = standing_path(spark, "catalog_load", f"{root}/delivery_lines.parquet")
    tables = {name: ingest.loaded_table(out, name, spark, lines) for name in CATALOG}
    return references.trace_dangling_references(tables, lines, status)


# --- maintenance and the full run ----------------------------------------------

def merge_track_staging_job(spark: SparkSession, root: str) -> DataFrame:
    """Track rows with their latest staged version applied (unmatched ids not inserted).

    The tables below ``root`` stay as they are: the merge runs on copies in the
    work folder, where it also leaves the unmatched versions.
    """
    folder = fresh_path(spark, "track_merge")
    for name, table in read_catalog(spark, root, ("track", "track_staging")).items():
        write_new_table(table, f"{folder}/{name}")
    merge.apply_merge(f"{folder}/track", f"{folder}/track_staging", f"{folder}/unmatched",
                      f"{folder}/merged", "track_id", "updated_at", spark)
    return spark.read.parquet(f"{folder}/track")


def build_track_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every track with the time span in which it held, stored in the work folder."""
    tables = read_catalog(spark, root, ("track", "track_staging"))
    versions = history.version_history(tables["track"], tables["track_staging"], "track_id", "updated_at")
    return replace_table(versions, fresh_path(spark, "track_history"))


def merge_answer_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """How the staged track changes would alter the answers; nothing is merged."""
    tables, staging = read_catalog(spark, root), read_table(spark, root, "track_staging")
    weighted = replace_table(weighted_versions(tables, staging), fresh_path(spark, "weighted_tracks"))
    return R.report_changes(*[report_on(tables, weighted.where(state)) for state in ("before", "after")])


def refresh_catalog_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """The wide table after all deliveries and staged changes are merged into the stored tables.

    The tables below ``root`` stay as they are; the new ones are written to the work folder.
    """
    tables = read_catalog(spark, root, (*CATALOG, "track_staging"))
    return refresh.refresh_catalog(tables, delivery_lines(spark, root), fresh_path(spark, "catalog"))


def repair_track_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Track records that the tolerant load lost or misread, as they read properly.

    The repaired track table and the remaining rejects are stored in the work folder.
    """
    folder = fresh_path(spark, "track_repair")
    repairs = replace_table(repair.repair_tracks(delivery_lines(spark, root)), f"{folder}/repairs")
    track, rejects = repair.apply_repairs(load_track_tolerant_job(spark, root), track_load_rejects_job(spark, root), repairs)
    replace_table(track, f"{folder}/track")
    replace_table(rejects, f"{folder}/quarantine")
    return repairs


def rename_album_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Album stored under the renamed column cd_number, data and order unchanged."""
    renamed = rename_columns(read_table(spark, root, "album"), {"cd_count": "cd_number"})
    return replace_table(renamed, fresh_path(spark, "album"))


def stamp_audit_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """The wide table with inserted_at and updated_at set to the job's time."""
    return stamp_audit_columns(wide_plan(spark, root))


def catalog_answer_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines to answer file; returns the file's numbered lines."""
    outputs = pipeline.run_catalog_answer(delivery_lines(spark, root),
                                          standing_path(spark, "catalog_run", f"{root}/delivery_lines.parquet"))
    return outputs.answer_lines


# --- continuous loads -------------------------------------------------------------

def incremental_track_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the delivered lines table through the track load until caught up."""
    lines = stream.stream_table(spark, root, "delivery_lines", stream.LINES_SCHEMA)
    out = standing_path(spark, "track_stream", f"{root}/delivery_lines.parquet")
    stream.start_load(lines, out, out + "/_checkpoint", ingest.tolerant_load).awaitTermination()
    return ingest.loaded_output(spark, out, "track", delivery_lines(spark, root))


def incremental_delivery_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the delivered lines table through the catalogue load until caught up."""
    lines = stream.stream_table(spark, root, "delivery_lines", stream.LINES_SCHEMA)
    out = standing_path(spark, "delivery_stream", f"{root}/delivery_lines.parquet")
    stream.start_load(lines, out, out + "/_checkpoint").awaitTermination()
    return ingest.loaded_output(spark, out, "load_status", delivery_lines(spark, root))


def load_complete_deliveries_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream delivered lines into the tables, each delivery once all its kinds are there; returns their progress."""
    lines = stream.stream_table(spark, root, "delivery_lines", stream.LINES_SCHEMA)
    out = standing_path(spark, "complete_deliveries", f"{root}/delivery_lines.parquet")
    deliveries.start_complete_load(lines, out, out + "/_checkpoint").awaitTermination()
    return deliveries.delivery_progress(spark, out, delivery_lines(spark, root))


def catalog_answer_run_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream delivered lines to the answer file, refreshed after each batch; returns its numbered lines."""
    lines = stream.stream_table(spark, root, "delivery_lines", stream.LINES_SCHEMA)
    out = standing_path(spark, "answer_stream", f"{root}/delivery_lines.parquet")
    stream.start_answer_run(lines, out, out + "/_checkpoint", present=delivery_lines(spark, root)).awaitTermination()
    return spark.read.parquet(f"{out}/answers/answer_lines")


def upsert_track_changes_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream staged track changes into the track table until caught up."""
    changes = stream.stream_table(spark, root, "track_staging", stream.STAGING_SCHEMA)
    out = standing_path(spark, "track_upsert", f"{root}/track_staging.parquet")
    stream.start_track_upsert(changes, out, out + "/_checkpoint").awaitTermination()
    return stream.write_current_tracks(spark, read_table(spark, root, "track"), out, f"{out}/track")
