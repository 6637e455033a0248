"""Streaming restarts, plan shape, and the queries against SQL on the test tables."""
import datetime
import os

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators import loads
from cadenza.plans import diagnostics as DG
from cadenza.plans import questions as Q
from cadenza.plans import wide as W
from cadenza.sources import delivery as DL
from cadenza.sources.tables import read_catalog
from cadenza.specs import SPEC_BY_KIND
from conftest import DATA_DIR
from helpers import catalog_frames, rows_of

SF = os.path.join(DATA_DIR, "sf0.001")
ODD = os.path.join(DATA_DIR, "odd")


def _split_lines_by_file(spark, source_dir, landing):
    """Write each delivered file's lines as its own Parquet file, in arrival order."""
    lines = spark.read.parquet(os.path.join(source_dir, "delivery_lines.parquet"))
    names = [r["file_name"] for r in lines.groupBy("file_name")
             .agg(F.max("arrived_at").alias("t")).orderBy("t", "file_name").collect()]
    paths = []
    for i, name in enumerate(names):
        path = os.path.join(landing, f"part-{i:05d}")
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    tables = {n: spark.read.parquet(os.path.join(SF, f"{n}.parquet"))
              for n in ("track", "album", "artist", "genre", "media_type", "playlist_track",
                        "playlist")}
    wide = W.build_track_wide(tables)
    for df in (Q.longest_albums(wide), Q.french_rock_tracks(wide), DG.playlist_sizes(tables)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    top = Q.longest_albums(wide)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top


def test_filters_reach_the_parquet_scan(spark):
    wide = jobs.stored_wide(spark, SF)
    plan = Q.french_rock_tracks(wide)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(genre_name), IsNotNull(country), EqualTo(genre_name,Rock)" \
        in plan or ("EqualTo(genre_name,Rock)" in plan and "EqualTo(country,France)" in plan)
    assert "ReadSchema: struct<track_name:string,country:string,genre_name:string>" in plan


def test_approximate_counts_within_five_percent(spark):
    root = os.path.join(DATA_DIR, "sf0.01")
    wide = jobs.stored_wide(spark, root)
    exact = {r["artist_name"]: r["albums"] for r in Q.albums_per_artist(wide).collect()}
    approx = {r["artist_name"]: r["albums_estimate"]
              for r in DG.approx_albums_per_artist(wide).collect()}
    assert set(exact) == set(approx)
    for name, count in exact.items():
        assert abs(approx[name] - count) <= 0.05 * count
    estimate = jobs.approx_catalog_distinct_counts_job(spark, root).collect()[0]
    truth = wide.agg(*[F.count_distinct(c).alias(a) for c, a in
                       [("track_id", "tracks"), ("album_id", "albums"), ("artist_id", "artists"),
                        ("playlist_id", "playlists"), ("genre_name", "genres")]]).collect()[0]
    for column in ("tracks", "albums", "artists", "playlists", "genres"):
        assert abs(estimate[column] - truth[column]) <= 0.05 * truth[column]


def test_distinct_counts_deal_ids_to_tasks_by_number_of_rows(spark):
    tables = catalog_frames(spark, {
        "track": [(i % 90, f"t{i}", i % 7 if i % 5 else None, None, i % 4, None, None, None, None) for i in range(120)],
        "album": [(i, f"a{i}", i // 2, None, None) for i in range(1, 9)],
        "artist": [(i, "Same", None, None) for i in range(3)],
        "genre": [(0, "Rock"), (1, "Rock"), (2, "Jazz"), (9, "Unused")],
        "playlist": [(i, "p") for i in range(6)],
        "playlist_track": [(i % 8, i) for i in range(80, 100)],
    })
    counts = Q.approx_distinct_counts(tables, DG.distinct_estimate, task_rows=20)
    # Albums 1 to 6 have tracks; their artists are 0 to 3, of which 3 is missing.
    assert [round(x) for x in counts.collect()[0]] == [90, 6, 3, 6, 2]
    plan = counts._jdf.queryExecution().toString()
    assert "hashpartitioning(track_id" in plan and ", 8), REPARTITION_BY_NUM" in plan


def _odd_tables(spark):
    return {n: spark.read.parquet(os.path.join(ODD, f"{n}.parquet"))
            for n in ("track", "album", "artist", "genre", "media_type", "playlist_track",
                      "playlist")}


@pytest.mark.parametrize("question", [
    Q.tracks_in_years, Q.rock_jazz_composers, Q.longest_albums, Q.longest_albums_by_id,
    Q.tracks_per_artist, Q.top_genre_2000s, Q.top_genre_by_decade, Q.french_rock_tracks,
    Q.avg_track_size_per_genre, Q.multi_disc_album_titles, Q.albums_per_artist],
    ids=lambda f: f.__name__)
def test_weighted_tracks_answer_like_the_wide_table(spark, question):
    tables = _odd_tables(spark)
    assert rows_of(question(W.weighted_tracks(tables))) == \
        rows_of(question(W.build_track_wide(tables)))


def test_playlist_questions_without_the_wide_table(spark):
    tables = _odd_tables(spark)
    wide = W.build_track_wide(tables)
    dims, named = W.track_dimensions(tables), W.named_memberships(tables)
    assert rows_of(Q.playlists_holding(dims, named, F.col("duration_ms") > 240000)) == \
        rows_of(Q.playlists_with_long_tracks(wide))
    assert rows_of(Q.playlists_holding(dims, named, F.col("birth_year") < 1990)) == \
        rows_of(Q.playlists_with_pre1990_artists(wide))


def test_repeat_rows_spreads_large_counts(spark):
    from cadenza.operators.expand import repeat_rows
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 23)], "k string, n bigint")
    out = repeat_rows(df, "n", chunk=5)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"b": 1, "c": 7, "d": 23}


def test_report_from_weighted_tracks_equals_report_from_wide(spark):
    from cadenza.plans import report as R
    tables = _odd_tables(spark)
    literal = R.build_answer_report(W.build_track_wide(tables))
    weighted = R.build_answer_report(W.weighted_tracks(tables), W.named_memberships(tables))
    assert rows_of(weighted) == rows_of(literal)
    with pytest.raises(ValueError):
        R.build_answer_report(W.weighted_tracks(tables))


def test_partitioned_wide_table_prunes_years(spark, scratch):
    tables = _odd_tables(spark)
    wide = W.build_track_wide(tables)
    stored = W.store_track_wide(wide, f"{scratch}/wide", ("production_year",))
    assert stored.columns == list(W.WIDE_COLUMNS)
    assert rows_of(stored) == rows_of(wide)
    plan = Q.tracks_in_years(stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "production_year" in plan.split("PartitionFilters")[1]


def test_preview_rows_are_real_album_records(spark):
    lines = spark.read.parquet(os.path.join(DATA_DIR, "sf0.01", "delivery_lines.parquet"))
    preview = rows_of(DL.preview_records(lines, "Album", 5))
    every = set(rows_of(DL.land_raw_fields(lines, "Album", 5)))
    assert len(preview) == 5 and len(set(preview)) == 5
    assert set(preview) <= every
    assert rows_of(DL.preview_records(lines, "Album", 10**6)) == sorted(every, key=lambda r: tuple(
        (v is None, str(v)) for v in r))


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_every_file_of_a_table(spark, scratch, parts):
    for name in ("delivery_lines", "track_staging", "track"):
        spark.read.parquet(f"{SF}/{name}.parquet").repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.incremental_track_load_job, jobs.incremental_delivery_load_job, jobs.upsert_track_changes_stream_job):
        assert sorted(map(str, job(spark, scratch).collect())) == sorted(map(str, job(spark, SF).collect()))


def test_wide_table_joins_each_lookup_once(spark):
    plan = W.build_track_wide(read_catalog(spark, SF))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 7  # five lookups, the tracks in no playlist, and the memberships


def test_track_in_many_missing_playlists(spark):
    tables = read_catalog(spark, SF)
    track = tables["track"].first().track_id
    plain = W.track_dimensions(tables)
    rows = plain.where(F.col("track_id") == track).count()
    missing = spark.range(5000).select((-1 - F.col("id")).alias("playlist_id"), F.lit(track).alias("track_id"))
    wide = W.build_track_wide(tables | {"playlist_track": missing})
    assert wide.where(F.col("track_id") == track).count() == rows * 5000
    assert wide.count() == plain.count() + rows * 4999


def _replaced_table(spark, scratch, lines):
    """Put other lines in the place of the stored table, with the same file names."""
    lines.write.mode("overwrite").parquet(f"{scratch}/delivery_lines.parquet")


def test_loads_follow_a_replaced_table(spark, scratch):
    """Files that are gone give no rows, and changed ones give their new rows, in batch loads and streams."""
    lines = spark.read.parquet(f"{SF}/delivery_lines.parquet")
    track, artist = (lines.where(F.col("file_name").endswith(end)).agg(F.min("file_name")).first()[0] for end in ("Track_0.csv", "Artist.csv"))
    changed = lines.where(F.col("file_name").isin(track, artist)).where((F.col("line_no") < 4) | (F.col("file_name") != track))
    jobs_of = {jobs.load_track_tolerant_job: loads.load_tolerant, jobs.incremental_track_load_job: loads.load_tolerant,
               jobs.load_artist_file_job: lambda table: loads.load_strict(table, SPEC_BY_KIND["Artist"]),
               jobs.incremental_delivery_load_job: loads.delivery_load_status}
    for table in (lines, changed, changed.where("line_no = 1"), lines):
        _replaced_table(spark, scratch, table)
        for job, plain in jobs_of.items():
            assert rows_of(job(spark, scratch)) == rows_of(plain(table)), job.__name__
