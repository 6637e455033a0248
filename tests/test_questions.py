"""The wide table and the questions on a catalogue small enough to check by hand."""
import decimal

import pytest
from pyspark.sql import functions as F

from cadenza.plans import questions as Q
from cadenza.plans import report as R
from cadenza.plans.wide import build_track_wide, named_memberships, track_dimensions, track_grain, weighted_tracks
from helpers import catalog_frames

D = decimal.Decimal

# A tiny catalogue: same-titled albums, an artist without tracks, a dangling
# album id, a NULL composer, a track in two playlists and one in none.
SMALL = {
    "artist": [(1, "Aube", 1975, "France"), (2, "Birch", 1990, "Canada"),
               (3, "Cove", None, "France")],
    "album": [(10, "Live", 1, 2000, 2), (11, "Live", 2, 2009, 1), (12, "Late", 2, 2010, 1),
              (13, "Unused", 3, 2002, 3)],
    "genre": [(1, "Rock"), (2, "Jazz")],
    "media_type": [(1, "Audio")],
    "playlist": [(1, "Mix"), (2, "Mix"), (3, "Calm"), (4, "Empty")],
    "playlist_track": [(1, 100), (2, 100), (3, 101)],
    "track": [(100, "One", 10, 1, 1, "Ann", 300000, 10, D("0.99")),
              (101, "Two", 11, 1, 2, None, 240000, 20, D("0.99")),
              (102, "Three", 12, 1, 1, "Bo", 240001, 21, D("1.99")),
              (103, "Four", 99, 1, None, "Cy", 1000, 40, D("0.99"))],
}


@pytest.fixture(scope="module")
def wide(spark):
    return build_track_wide(catalog_frames(spark, SMALL)).cache()


def values(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_wide_rows_and_dangling_ids(wide):
    assert wide.count() == 5
    four = wide.where(F.col("track_id") == 103).collect()
    assert len(four) == 1 and four[0]["album_id"] is None and four[0]["album_title"] is None
    assert wide.where(F.col("track_id") == 100).count() == 2


def test_questions(wide):
    assert values(Q.multi_disc_album_titles(wide), "album_title") == [("Live",)]
    assert values(Q.tracks_in_years(wide), "track_name", "production_year") == \
        [("One", 2000), ("One", 2000)]
    assert values(Q.longest_albums(wide), "rank", "album_title", "total_ms") == \
        [(1, "Live", 840000), (2, "Late", 240001), (3, None, 1000)]
    assert values(Q.albums_per_artist(wide), "artist_name", "albums") == \
        [("Aube", 1), ("Birch", 2), (None, 0)]
    assert values(Q.tracks_per_artist(wide), "artist_name", "tracks") == \
        [("Aube", 2), ("Birch", 2), (None, 1)]
    assert values(Q.top_genre_2000s(wide), "genre_name", "tracks") == [("Rock", 2)]
    assert values(Q.playlists_with_long_tracks(wide), "playlist_name") == [("Mix",), (None,)]
    assert values(Q.french_rock_tracks(wide), "track_name") == [("One",), ("One",)]
    assert values(Q.avg_track_size_per_genre(wide), "genre_name", "avg_bytes") == \
        [("Jazz", D("20.000000")), ("Rock", D("13.666667")), (None, D("40.000000"))]
    assert values(Q.playlists_with_pre1990_artists(wide), "playlist_name") == [("Mix",)]


def test_track_grain(wide):
    grain = track_grain(wide)
    assert grain.count() == 4
    assert values(Q.longest_albums(grain), "album_title", "total_ms")[1] == ("Live", 540000)
    assert values(Q.tracks_per_artist(grain), "artist_name", "tracks")[0] == ("Aube", 1)
    # A tie between Rock and Jazz goes to the smaller name.
    assert values(Q.top_genre_2000s(grain), "genre_name", "tracks") == [("Jazz", 1)]


def test_report_and_counts(wide):
    report = R.build_answer_report(wide)
    results = values(report, "question_no", "result")
    assert len(results) == 25
    assert sum(1 for _, r in results if r is None) == 6
    assert (3, None) in results and (3, "One - Ann - Rock") in results
    assert (10, "Rock - 13.666667 Bytes") in results
    counts = {r["question_no"]: (r["results"], r["null_results"])
              for r in R.answer_report_counts(report).collect()}
    assert sorted(counts) == list(range(1, 12))
    assert counts[4] == (3, 1) and counts[7] == (1, 0)


def test_repeated_lookups_are_counted(spark):
    """Equal genres and media types multiply the wide rows, but not the rows that stand for them."""
    rows = dict(SMALL)
    once = catalog_frames(spark, rows)
    often = catalog_frames(spark, rows | {"genre": rows["genre"] * 20, "media_type": rows["media_type"] * 30})
    with_both = F.col("genre_id").isNotNull() & F.col("media_type_id").isNotNull()
    assert weighted_tracks(often).count() == weighted_tracks(once).count()
    assert build_track_wide(often).where(with_both).count() == 600 * build_track_wide(once).where(with_both).count() > 0
    total = F.sum("wide_rows").alias("n")
    assert weighted_tracks(often).agg(total).first().n == build_track_wide(often).count()


def test_wide_rows_equal_plain_left_join(spark):
    """Matched and unmatched tracks together are the rows of one left join."""
    rows = dict(SMALL)
    rows["playlist"] = [(p, f"List {p % 3}") for p in range(1, 40)] + [(5, "List 5 again")]
    rows["playlist_track"] = ([(p, 100) for p in range(1, 40)] + [(p, 101) for p in range(1, 5)]
                              + [(1, 100), (77, 102)])
    tables = catalog_frames(spark, rows)
    wide = build_track_wide(tables)
    plain = track_dimensions(tables).join(
        named_memberships(tables), F.col("track_id") == F.col("member_track_id"), "left")
    assert sorted(map(str, wide.collect())) == sorted(map(str, plain.select(*wide.columns).collect()))
    # Track 100: 40 memberships, one to a playlist id held twice; then 4, 1 and 1 rows.
    assert wide.count() == 41 + 4 + 1 + 1
