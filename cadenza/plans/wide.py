"""The wide track table: seven catalogue tables flattened into one.

One row per track and playlist membership (a track in no playlist keeps one
row).  Every id column comes from its own table, so a dangling id becomes
NULL.  The declared join order is track -> album -> artist, genre, media
type, membership -> playlist, all left outer joins.  Because each later join
condition only touches the table joined just before it, the joins may be
grouped differently without changing a single row, which the plan uses:

* album and artist are joined first (both smaller than track),
* memberships are joined to playlists first,
* the enriched tracks then meet the named memberships on track_id.

Skew: a hot key on the preserved (left) side of a left join -- the
library-wide playlist, the catch-all artist -- is split by adaptive
execution's skew-join handling, which may divide the left side's oversized
shuffle partitions; a small right side is broadcast at runtime instead.  A
hot key on the other side cannot be split that way, so the last join, where
one track may sit in very many playlists, is an inner one.  Genre and media
type are small, fixed-size tables; the planner broadcasts them from their
measured size.

Answers rarely need the wide rows themselves.  ``weighted_tracks`` keeps one
row per track row with ``wide_rows``, the number of wide rows it becomes
(memberships counted per track before any join), which carries everything
the counts, sums and means need; ``track_dimensions`` alone serves answers
that ignore repeats.  Neither materialises the playlist fan-out, and since
both sides of their joins are unique per key, neither needs salting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.expand import repeat_rows
from cadenza.operators.merge import merge_latest
from cadenza.operators.tables import REPEATED_ROWS, replace_table

WIDE_COLUMNS = (
    "track_id", "track_name", "composer", "duration_ms", "size_bytes", "unit_price",
    "album_id", "album_title", "production_year", "cd_count",
    "artist_id", "artist_name", "birth_year", "country",
    "genre_id", "genre_name", "media_type_id", "media_type_name",
    "playlist_id", "playlist_name",
)

TRACK_GRAIN_COLUMNS = WIDE_COLUMNS[:-2]

# Column of a weighted track table: how many wide rows the track row stands for.
WEIGHT = "wide_rows"


def _counted(lookup: DataFrame, copies: str) -> DataFrame:
    """The distinct rows of a small lookup table and how often each occurs."""
    return lookup.groupBy(*lookup.columns).agg(F.count(F.lit(1)).alias(copies))


def track_dimensions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per track row with its album, artist, genre and media type.

    These are the wide table's first 18 columns; every wide row is one of
    these rows repeated once per playlist membership (at least once).
    """
    return repeat_rows(counted_dimensions(tables), "_copies", spread=False).select(*TRACK_GRAIN_COLUMNS)


def counted_dimensions(tables: Mapping[str, DataFrame], more: Sequence[str] = ()) -> DataFrame:
    """``track_dimensions`` with equal genre and media type rows met once, and ``_copies``.

    Every delivery may bring these lookups whole.  A track then has as many rows
    as both have copies, multiplied, so they are counted and not shuffled.
    ``more`` names further columns of the track table to keep.
    """
    track = tables["track"].select(
        F.col("track_id"), F.col("title").alias("track_name"), "composer", "duration_ms",
        "size_bytes", "unit_price",
        F.col("album_id").alias("_t_album_id"), F.col("genre_id").alias("_t_genre_id"),
        F.col("media_type_id").alias("_t_media_type_id"), *more)
    album = tables["album"].select(
        "album_id", F.col("title").alias("album_title"), "production_year", "cd_count",
        F.col("artist_id").alias("_al_artist_id"))
    artist = tables["artist"].select(
        "artist_id", F.col("name").alias("artist_name"), "birth_year", "country")
    genre = _counted(tables["genre"].select("genre_id", F.col("name").alias("genre_name")), "_genres")
    media_type = _counted(tables["media_type"].select(
        "media_type_id", F.col("name").alias("media_type_name")), "_media_types")
    copies = F.coalesce("_genres", F.lit(1)) * F.coalesce("_media_types", F.lit(1))

    # album -> artist: the catch-all artist is hot on the preserved side.
    album_artist = album.join(artist, F.col("_al_artist_id") == F.col("artist_id"), "left")
    return (track
            .join(album_artist, F.col("_t_album_id") == F.col("album_id"), "left")
            .join(genre, F.col("_t_genre_id") == F.col("genre_id"), "left")
            .join(media_type, F.col("_t_media_type_id") == F.col("media_type_id"), "left")
            .select(*TRACK_GRAIN_COLUMNS, *more, copies.cast("bigint").alias("_copies")))


def named_memberships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Playlist memberships with the playlist's id and name (NULL when it is missing).

    Columns: member_track_id, playlist_id, playlist_name.  The library-wide
    playlist is hot on the preserved side of this join.
    """
    memberships = tables["playlist_track"].select(
        F.col("playlist_id").alias("_pt_playlist_id"),
        F.col("track_id").alias("member_track_id"))
    playlist = tables["playlist"].select("playlist_id", F.col("name").alias("playlist_name"))
    return (memberships
            .join(playlist, F.col("_pt_playlist_id") == F.col("playlist_id"), "left")
            .select("member_track_id", "playlist_id", "playlist_name"))


def memberships_of_all(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``named_memberships`` and one without a playlist for each track that is in none."""
    ids = tables["track"].select(F.col("track_id").alias("member_track_id")).distinct()
    listed = tables["playlist_track"].select(F.col("track_id").alias("listed")).distinct()
    alone = ids.join(listed, F.col("member_track_id") == F.col("listed"), "left_anti")
    return named_memberships(tables).where("member_track_id IS NOT NULL").unionByName(alone, allowMissingColumns=True)


def build_track_wide(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten track, album, artist, genre, media_type, playlist_track and playlist.

    Each track in no playlist first gets one membership without a playlist.  So
    all tracks meet their memberships in one inner join, in which adaptive
    execution can split a hot track on either side.
    """
    met = counted_dimensions(tables).join(memberships_of_all(tables), F.col("track_id").eqNullSafe(F.col("member_track_id")))
    return repeat_rows(met.select(*WIDE_COLUMNS, "_copies"), "_copies", spread=False).select(*WIDE_COLUMNS)


def wide_rows_per_track(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many wide rows each track row becomes: (track_id, wide_rows), ids with memberships.

    A membership row yields one wide row per playlist row holding its id (one
    if none does); a track row yields the sum over its memberships, or one
    row if it has none.  Both sides are pre-aggregated to one row per key
    before they meet, so no key is ever hot in a join.
    """
    playlist_rows = tables["playlist"].groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("_lists"))
    memberships = tables["playlist_track"].select("playlist_id", "track_id")
    per_membership = (memberships.join(playlist_rows, "playlist_id", "left")
                      .select("track_id", F.coalesce("_lists", F.lit(1)).alias("_rows")))
    return per_membership.groupBy("track_id").agg(F.sum("_rows").alias("wide_rows"))


def weighted_tracks(tables: Mapping[str, DataFrame], more: Sequence[str] = ()) -> DataFrame:
    """The wide table without its playlist columns, as one row per track row plus the
    number of wide rows it stands for (``wide_rows``).

    Counts, sums and means over the wide table equal the same aggregates over
    this table weighted by ``wide_rows``, without ever materialising the
    playlist fan-out.  ``more`` names further columns of the track table to keep.
    """
    rows = wide_rows_per_track(tables)
    return (counted_dimensions(tables, more).join(rows, "track_id", "left")
            .select(*TRACK_GRAIN_COLUMNS, *more,
                    (F.coalesce("wide_rows", F.lit(1)) * F.col("_copies")).cast("bigint").alias(WEIGHT)))


def weighted_versions(tables: Mapping[str, DataFrame], staging: DataFrame) -> DataFrame:
    """``weighted_tracks`` before and after a merge of the staged track changes.

    The columns ``before`` and ``after`` say to which of the two a row belongs.
    Tracks without a staged change belong to both, so they are flattened once.
    """
    staged = staging.select("track_id").distinct()
    changing = tables["track"].join(staged, "track_id", "left_semi")
    merged, _ = merge_latest(changing, staging, "track_id", "updated_at")
    track = tables["track"].withColumn("before", F.lit(True)).unionByName(merged.withColumn("before", F.lit(False)))
    return (weighted_tracks({**tables, "track": track}, ["before"])
            .join(staged.withColumn("_staged", F.lit(True)), "track_id", "left")
            .withColumn("after", ~F.col("before") | F.col("_staged").isNull()).drop("_staged"))


def track_grain(wide: DataFrame) -> DataFrame:
    """One row per distinct combination of the 18 non-playlist columns.

    Removes the playlist fan-out so that sums and counts weigh each track once;
    a track id repeated with different values keeps each version.  Works on
    the wide table, its weighted form or ``track_dimensions``.
    """
    return wide.select(*TRACK_GRAIN_COLUMNS).distinct()


def store_track_wide(wide: DataFrame, path: str,
                     partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store the wide table at ``path`` as a full refresh and return the stored rows.

    ``partition_by`` (e.g. ``("production_year",)``) lays the files out by
    those columns, so readers filtering on them skip whole folders.
    """
    if not partition_by:
        return replace_table(wide, path, **REPEATED_ROWS)
    wide.write.mode("overwrite").options(**REPEATED_ROWS).partitionBy(*partition_by).parquet(path)
    return wide.sparkSession.read.schema(wide.schema).parquet(path).select(*wide.columns)


# The wide table in plain SQL over the source tables, for independent checks.
TRACK_WIDE_SQL = """
SELECT t.track_id AS track_id, t.title AS track_name, t.composer AS composer,
       t.duration_ms AS duration_ms, t.size_bytes AS size_bytes, t.unit_price AS unit_price,
       al.album_id AS album_id, al.title AS album_title, al.production_year AS production_year,
       al.cd_count AS cd_count,
       ar.artist_id AS artist_id, ar.name AS artist_name, ar.birth_year AS birth_year,
       ar.country AS country,
       g.genre_id AS genre_id, g.name AS genre_name,
       m.media_type_id AS media_type_id, m.name AS media_type_name,
       p.playlist_id AS playlist_id, p.name AS playlist_name
FROM track t
LEFT JOIN album al ON t.album_id = al.album_id
LEFT JOIN artist ar ON al.artist_id = ar.artist_id
LEFT JOIN genre g ON t.genre_id = g.genre_id
LEFT JOIN media_type m ON t.media_type_id = m.media_type_id
LEFT JOIN playlist_track pt ON t.track_id = pt.track_id
LEFT JOIN playlist p ON pt.playlist_id = p.playlist_id"""

TRACK_GRAIN_SQL = f"""
SELECT DISTINCT {', '.join(TRACK_GRAIN_COLUMNS)} FROM ({TRACK_WIDE_SQL})"""
