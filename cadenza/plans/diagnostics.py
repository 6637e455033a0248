"""Catalogue diagnostics: what the name-grouped, fan-out-weighted answers hide.

* ``shared_name_groups`` -- names held by several ids, which name grouping merges;
* ``case_variant_names`` -- labels that differ only by case or outer spaces,
  which exact matching misses;
* ``invisible_catalog_entries`` -- albums and artists no track leads to;
* ``track_playlist_fanout`` / ``tracks_in_no_playlist`` / ``playlist_sizes`` --
  how playlist membership multiplies the wide table's rows;
* approximate distinct counts for cheap monitoring.

All of them pre-aggregate to distinct values before any join, so hot keys
(the library-wide playlist, the catch-all artist) never form one big group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the HyperLogLog sketches (log2 of the register count): about 0.8%
# standard error for large counts.  Small counts stay in the sketch's coupon
# list, where they are exact but for hash collisions of 26-bit coupons.
SKETCH_LG_K = 14


def shared_name_groups(tables: dict[str, DataFrame]) -> DataFrame:
    """Names held by two or more distinct ids, per entity (exact comparison)."""
    sources = [("album", "album", "title", "album_id"),
               ("artist", "artist", "name", "artist_id"),
               ("playlist", "playlist", "name", "playlist_id"),
               ("genre", "genre", "name", "genre_id")]
    parts = []
    for entity, table, name_col, id_col in sources:
        per_id = (tables[table].groupBy(F.col(name_col).alias("name"), F.col(id_col).alias("id"))
                  .agg(F.count(F.lit(1)).alias("n")))
        parts.append(per_id.groupBy("name").agg(
            F.count("id").alias("ids"), F.sum("n").alias("rows"))
            .where(F.col("ids") >= 2)
            .select(F.lit(entity).alias("entity"), "name",
                    F.col("ids").cast("bigint"), F.col("rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def normal_form(col) -> "F.Column":
    """Strip outer spaces, then lower-case (Unicode rules); no Unicode normalization."""
    return F.lower(F.trim(col))


def case_variant_names(tables: dict[str, DataFrame]) -> DataFrame:
    """Normal forms covering two or more distinct raw labels, per column."""
    sources = [("genre.name", "genre", "name"), ("media_type.name", "media_type", "name"),
               ("artist.country", "artist", "country")]
    values = reduce(DataFrame.unionByName, [
        tables[t].where(F.col(c).isNotNull())
        .select(F.lit(label).alias("column_name"), F.col(c).alias("raw"))
        for label, t, c in sources])
    per_raw = values.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (per_raw.groupBy("column_name", normal_form(F.col("raw")).alias("normal_form"))
            .agg(F.sort_array(F.collect_list("raw")).alias("variants"),
                 F.sum("n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("__variants"))
            .where(F.col("__variants") >= 2)
            .select("column_name", "normal_form", "variants", "rows"))


def invisible_catalog_entries(tables: dict[str, DataFrame]) -> DataFrame:
    """Albums no track row points to, and artists no such visible album points to."""
    track_albums = tables["track"].where(F.col("album_id").isNotNull()) \
        .select("album_id").distinct()
    albums = tables["album"].select("album_id", "artist_id")
    invisible_albums = (albums.select("album_id").distinct()
                        .join(track_albums, "album_id", "left_anti")
                        .select(F.lit("album").alias("entity"), F.col("album_id").alias("id")))
    visible_artists = (albums.join(track_albums, "album_id", "left_semi")
                       .where(F.col("artist_id").isNotNull()).select("artist_id").distinct())
    invisible_artists = (tables["artist"].select("artist_id").distinct()
                         .join(visible_artists, "artist_id", "left_anti")
                         .select(F.lit("artist").alias("entity"), F.col("artist_id").alias("id")))
    return invisible_albums.unionByName(invisible_artists)


def memberships_per_track(tables: dict[str, DataFrame]) -> DataFrame:
    """Each distinct track id of track with m, its playlist_track row count (0 if none)."""
    counts = tables["playlist_track"].groupBy("track_id").agg(F.count(F.lit(1)).alias("m"))
    tracks = tables["track"].select("track_id").distinct()
    return (tracks.join(counts, "track_id", "left")
            .select("track_id", F.coalesce("m", F.lit(0)).cast("bigint").alias("memberships")))


def track_playlist_fanout(tables: dict[str, DataFrame]) -> DataFrame:
    """How many tracks sit in 0, 1, 2, ... playlists (repeated pairs count each time)."""
    return (memberships_per_track(tables).groupBy("memberships")
            .agg(F.count(F.lit(1)).cast("bigint").alias("tracks")))


def tracks_in_no_playlist(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct track ids of track with no playlist_track row at all."""
    members = tables["playlist_track"].select("track_id").distinct()
    return tables["track"].select("track_id").distinct().join(members, "track_id", "left_anti")


def playlist_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Memberships and distinct tracks per playlist id, and whether playlist knows the id."""
    pairs = tables["playlist_track"].groupBy("playlist_id", "track_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    sizes = pairs.groupBy("playlist_id").agg(
        F.sum("n").cast("bigint").alias("memberships"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_tracks"))
    known = tables["playlist"].select("playlist_id").distinct().withColumn("known", F.lit(True))
    return (sizes.join(known, "playlist_id", "left")
            .select("playlist_id", "memberships", "distinct_tracks",
                    F.coalesce("known", F.lit(False)).alias("known")))


# Separators between names in a composer field holding several composers.
COMPOSER_SEPARATOR = ", |/"


def tracks_per_composer(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct track ids per single composer name.

    A composer field may list several names joined by ", " or "/"; each name
    (outer spaces trimmed, empty parts dropped) counts the track once.  The
    (name, track) pairs are made distinct before counting, a map-side combined
    aggregation, so a prolific composer never forms one large group.
    """
    names = (tables["track"].where(F.col("composer").isNotNull())
             .select("track_id", F.explode(F.split("composer", COMPOSER_SEPARATOR)).alias("part"))
             .select("track_id", F.trim("part").alias("composer"))
             .where(F.col("composer") != ""))
    pairs = names.select("composer", "track_id").distinct()
    return pairs.groupBy("composer").agg(F.count("track_id").cast("bigint").alias("tracks"))


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct non-NULL values, from a mergeable HLL sketch.

    Sketches combine map-side like any partial aggregate, so a hot group costs
    one sketch per partition.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_albums_per_artist(wide: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct album ids per artist name."""
    return wide.groupBy("artist_name").agg(
        distinct_estimate("album_id", lg_k).alias("albums_estimate"))


# --- The same results in SQL over the source tables -------------------------

SHARED_NAME_GROUPS_SQL = "\nUNION ALL".join(f"""
SELECT '{entity}' AS entity, {name_col} AS name, CAST(count(DISTINCT {id_col}) AS BIGINT) AS ids,
       CAST(count(*) AS BIGINT) AS rows
FROM {table} GROUP BY {name_col} HAVING count(DISTINCT {id_col}) >= 2""" for entity, table, name_col, id_col in [
    ("album", "album", "title", "album_id"), ("artist", "artist", "name", "artist_id"),
    ("playlist", "playlist", "name", "playlist_id"), ("genre", "genre", "name", "genre_id")])

CASE_VARIANT_NAMES_SQL = """
WITH v AS (
  SELECT 'genre.name' AS column_name, name AS raw FROM genre WHERE name IS NOT NULL
  UNION ALL SELECT 'media_type.name', name FROM media_type WHERE name IS NOT NULL
  UNION ALL SELECT 'artist.country', country FROM artist WHERE country IS NOT NULL)
SELECT column_name, lower(trim(raw)) AS normal_form,
       list_sort(list(DISTINCT raw)) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM v GROUP BY column_name, lower(trim(raw)) HAVING count(DISTINCT raw) >= 2"""

INVISIBLE_CATALOG_ENTRIES_SQL = """
SELECT DISTINCT 'album' AS entity, album_id AS id FROM album a
WHERE NOT EXISTS (SELECT 1 FROM track t WHERE t.album_id = a.album_id)
UNION ALL
SELECT DISTINCT 'artist', artist_id FROM artist ar
WHERE NOT EXISTS (SELECT 1 FROM album al JOIN track t ON t.album_id = al.album_id
                  WHERE al.artist_id = ar.artist_id)"""

TRACK_PLAYLIST_FANOUT_SQL = """
SELECT CAST(m AS BIGINT) AS memberships, CAST(count(*) AS BIGINT) AS tracks FROM (
  SELECT t.track_id, (SELECT count(*) FROM playlist_track pt WHERE pt.track_id = t.track_id) AS m
  FROM (SELECT DISTINCT track_id FROM track) t)
GROUP BY m"""

TRACKS_IN_NO_PLAYLIST_SQL = """
SELECT DISTINCT track_id FROM track t
WHERE NOT EXISTS (SELECT 1 FROM playlist_track pt WHERE pt.track_id = t.track_id)"""

PLAYLIST_SIZES_SQL = """
SELECT playlist_id, CAST(count(*) AS BIGINT) AS memberships,
       CAST(count(DISTINCT track_id) AS BIGINT) AS distinct_tracks,
       EXISTS (SELECT 1 FROM playlist p WHERE p.playlist_id = pt.playlist_id) AS known
FROM playlist_track pt GROUP BY playlist_id"""

TRACKS_PER_COMPOSER_SQL = """
SELECT composer, CAST(count(DISTINCT track_id) AS BIGINT) AS tracks
FROM (SELECT track_id, trim(unnest(string_split_regex(composer, ', |/'))) AS composer
      FROM track WHERE composer IS NOT NULL)
WHERE composer <> '' GROUP BY composer"""
