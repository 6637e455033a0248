"""The catalogue questions, each a function of the wide table.

Each question takes the wide DataFrame (stored, or a plan over the source
tables; Catalyst then prunes columns and pushes the filters down to the
scans) and returns typed columns.  Questions that do not read playlist
columns also accept the weighted track table (``weighted_tracks``): one row
per track row with the number of wide rows it stands for, so counts, sums
and means are weighted instead of computed over the materialised fan-out,
and listed rows are repeated by their weight.  Questions group by names, as they are
worded, so same-named albums, artists, playlists and genres merge, and rows
weigh by playlist fan-out unless given the track-grain table.

String comparisons are exact (case, spaces and Unicode form matter) and
orderings of text are by code point, which is Spark's binary string order.

The ``*_SQL`` constants state the same results in plain SQL over the source
tables, for checking the plans against an independent engine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import exact_mean
from cadenza.operators.expand import repeat_rows
from cadenza.operators.ranking import best_per_group, top_k
from cadenza.plans.wide import TRACK_GRAIN_SQL, TRACK_WIDE_SQL, WEIGHT

# Constants of the catalogue questions, used as parameter defaults.
MULTI_DISC_MORE_THAN = 1
YEARS = (2000, 2002)
GENRES = ("Rock", "Jazz")
TOP_ALBUMS = 10
DECADE_FIRST, DECADE_LAST = 2000, 2009
LONG_TRACK_MS = 240_000  # four minutes
GENRE_OF_INTEREST, COUNTRY_OF_INTEREST = "Rock", "France"
BORN_BEFORE = 1990

#: Rows of ids that one task of an estimate handles, about.
TASK_ROWS = 500_000


def _weight(df: DataFrame):
    """Wide rows a row stands for: its weight in a weighted table, else one."""
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1)


def _row_count(df: DataFrame, col: str):
    """Number of wide rows with a non-NULL ``col`` (0 for a group without any)."""
    return F.coalesce(F.sum(F.when(F.col(col).isNotNull(), _weight(df))), F.lit(0)).cast("bigint")


def _as_wide_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every wide row: weighted rows are repeated ``wide_rows`` times."""
    if WEIGHT not in df.columns:
        return df.select(*columns)
    return repeat_rows(df.select(*columns, WEIGHT), WEIGHT).select(*columns)


def multi_disc_album_titles(wide: DataFrame, more_than: int = MULTI_DISC_MORE_THAN) -> DataFrame:
    """Distinct titles of albums with more than ``more_than`` discs."""
    return wide.where(F.col("cd_count") > more_than).select("album_title").distinct()


def tracks_in_years(wide: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Tracks on albums produced in one of ``years``, once per wide row."""
    return _as_wide_rows(wide.where(F.col("production_year").isin(list(years))),
                         ["track_name", "production_year"])


def rock_jazz_composers(wide: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Name, composer and genre of tracks whose genre name is exactly one of ``genres``."""
    return _as_wide_rows(wide.where(F.col("genre_name").isin(list(genres))),
                         ["track_name", "composer", "genre_name"])


def _album_order():
    return [F.col("total_ms").desc_nulls_first(), F.col("album_title").asc_nulls_last()]


def longest_albums(wide: DataFrame, k: int = TOP_ALBUMS) -> DataFrame:
    """The ``k`` album titles with the largest summed duration (a NULL total ranks first)."""
    totals = wide.groupBy("album_title").agg(
        F.sum(F.col("duration_ms") * _weight(wide)).cast("bigint").alias("total_ms"))
    return top_k(totals, _album_order(), k).select("rank", "album_title", "total_ms")


def longest_albums_by_id(wide: DataFrame, k: int = TOP_ALBUMS) -> DataFrame:
    """The ``k`` longest albums grouped by id, so same-titled albums stay apart."""
    totals = wide.groupBy("album_id").agg(
        F.sum(F.col("duration_ms") * _weight(wide)).cast("bigint").alias("total_ms"),
        F.min("album_title").alias("album_title"))
    order = [F.col("total_ms").desc_nulls_first(), F.col("album_id").asc_nulls_last()]
    return top_k(totals, order, k).select("rank", "album_id", "album_title", "total_ms")


def albums_per_artist(wide: DataFrame) -> DataFrame:
    """Distinct non-NULL album ids per artist name."""
    return wide.groupBy("artist_name").agg(F.count_distinct("album_id").alias("albums"))


def tracks_per_artist(wide: DataFrame) -> DataFrame:
    """Rows with a track id per artist name; playlist fan-out counts."""
    return wide.groupBy("artist_name").agg(_row_count(wide, "track_id").alias("tracks"))


def _genre_counts(wide: DataFrame, first: int, last: int) -> DataFrame:
    return (wide.where(F.col("production_year").between(first, last))
            .groupBy("genre_name").agg(_row_count(wide, "track_id").alias("tracks")))


def top_genre_2000s(wide: DataFrame, first: int = DECADE_FIRST,
                    last: int = DECADE_LAST) -> DataFrame:
    """The genre name with the most track rows on albums of those years (ties: smaller name)."""
    counts = _genre_counts(wide, first, last)
    return (counts.orderBy(F.col("tracks").desc(), F.col("genre_name").asc_nulls_last())
            .limit(1).select("genre_name", "tracks"))


def top_genre_by_decade(wide: DataFrame) -> DataFrame:
    """Per decade of production, the genre name with the most track rows."""
    year = F.col("production_year")
    counts = (wide.where(year.isNotNull())
              .withColumn("decade", year - F.pmod(year, F.lit(10)))
              .groupBy("decade", "genre_name").agg(_row_count(wide, "track_id").alias("tracks")))
    best = best_per_group(counts, ["decade"],
                          [F.col("tracks").desc(), F.col("genre_name").asc_nulls_last()])
    return best.select(F.col("decade").cast("bigint"), "genre_name", "tracks")


def playlists_with_long_tracks(wide: DataFrame, over_ms: int = LONG_TRACK_MS) -> DataFrame:
    """Distinct playlist names holding a track longer than ``over_ms`` (NULL: no playlist)."""
    return wide.where(F.col("duration_ms") > over_ms).select("playlist_name").distinct()


def french_rock_tracks(wide: DataFrame, genre: str = GENRE_OF_INTEREST,
                       country: str = COUNTRY_OF_INTEREST) -> DataFrame:
    """Track names whose genre and artist country equal the parameters exactly."""
    return _as_wide_rows(
        wide.where((F.col("genre_name") == genre) & (F.col("country") == country)),
        ["track_name"])


def avg_track_size_per_genre(wide: DataFrame) -> DataFrame:
    """Exact mean of size_bytes per genre name, rounded half away from zero to 6 places."""
    weight = F.col(WEIGHT) if WEIGHT in wide.columns else None
    return wide.groupBy("genre_name").agg(exact_mean("size_bytes", weight).alias("avg_bytes"))


def playlists_with_pre1990_artists(wide: DataFrame, before: int = BORN_BEFORE) -> DataFrame:
    """Distinct playlist names holding tracks by artists born before ``before``."""
    return wide.where(F.col("birth_year") < before).select("playlist_name").distinct()


def playlists_holding(tracks: DataFrame, memberships: DataFrame, condition) -> DataFrame:
    """Distinct playlist names of wide rows whose track row meets ``condition``.

    Equals selecting ``playlist_name`` from the wide table, without building
    it: the qualifying track ids (one row each) filter the memberships with a
    semi join, whose preserved side -- the memberships -- adaptive execution
    may split when one track is hot; a qualifying track without memberships
    contributes the NULL name of its single wide row.
    """
    qualifying = tracks.where(condition).select("track_id").distinct()
    named = (memberships.join(qualifying, memberships["member_track_id"] == qualifying["track_id"],
                              "left_semi")
             .select("playlist_name"))
    member_ids = memberships.select("member_track_id").distinct()
    lonely = (qualifying.join(member_ids, qualifying["track_id"] == member_ids["member_track_id"],
                              "left_anti")
              .select(F.lit(None).cast("string").alias("playlist_name")))
    return named.unionByName(lonely).distinct()


def playlist_track_counts(tracks: DataFrame, memberships: DataFrame, over_ms: int = LONG_TRACK_MS,
                          before: int = BORN_BEFORE) -> DataFrame:
    """The two playlist questions (8 and 11) with the number of tracks that qualify.

    ``memberships`` are those of all tracks (``memberships_of_all``).  A track
    counts once per playlist however often it is listed there, and once for each
    playlist of the same name.
    """
    asked = F.array_compact(F.array(F.when(F.col("duration_ms") > over_ms, 8), F.when(F.col("birth_year") < before, 11)))
    qualifying = tracks.select("track_id", F.explode(asked).alias("question_no")).distinct()
    pairs = memberships.select("member_track_id", "playlist_id", "playlist_name").distinct()
    return (pairs.join(qualifying, F.col("track_id").eqNullSafe(F.col("member_track_id")))
            .select("question_no", "playlist_name", "playlist_id", "track_id").distinct()
            .groupBy("question_no", "playlist_name").agg(F.count(F.lit(1)).alias("tracks")))


def approx_distinct_counts(tables: Mapping[str, DataFrame], estimate, task_rows: int = TASK_ROWS) -> DataFrame:
    """Distinct tracks, albums, artists, playlists and genre names of the wide table, estimated.

    Only ids meet, each once, as a count needs none of the wide table's repeats.
    They are dealt to as many tasks as there are ``task_rows`` rows, so that a
    task takes the same memory however large the tables are.
    """
    tasks = (tables["track"].count() + tables["playlist_track"].count()) // task_rows + 1

    def used(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(key).where(F.col(key).isNotNull()).repartition(tasks, key).distinct()

    def found(name: str, key: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """The rows of a table whose ``key`` occurs in column ``by`` of ``rows``."""
        return tables[name].repartition(tasks, key).join(used(rows, by or key), key, "left_semi")

    track = tables["track"].select("track_id", "album_id", "genre_id")
    albums = found("album", "album_id", track).select("album_id", "artist_id")
    listed = found("playlist_track", "track_id", track).select("playlist_id")
    ids = {
        "tracks": track.select("track_id"), "albums": albums.select("album_id"),
        "artists": found("artist", "artist_id", albums).select("artist_id"),
        "playlists": found("playlist", "playlist_id", listed).select("playlist_id"),
        "genres": found("genre", "genre_id", track).select("name"),
    }
    parts = [rows.toDF(name) for name, rows in ids.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.agg(*[estimate(name).alias(name) for name in ids])


# --- The same results in SQL over the source tables -------------------------

def _over_wide(body: str) -> str:
    return f"WITH wide AS ({TRACK_WIDE_SQL})\n{body}"


def _over_track_grain(body: str) -> str:
    return f"WITH wide AS ({TRACK_GRAIN_SQL})\n{body}"


MULTI_DISC_ALBUM_TITLES_SQL = _over_wide(
    "SELECT DISTINCT album_title FROM wide WHERE cd_count > 1")

TRACKS_IN_YEARS_SQL = _over_wide(
    "SELECT track_name, production_year FROM wide WHERE production_year IN (2000, 2002)")

ROCK_JAZZ_COMPOSERS_SQL = _over_wide(
    "SELECT track_name, composer, genre_name FROM wide WHERE genre_name IN ('Rock', 'Jazz')")

_LONGEST_ALBUMS_BODY = """
SELECT CAST(row_number() OVER (ORDER BY total_ms DESC NULLS FIRST, album_title ASC NULLS LAST)
            AS INTEGER) AS rank, album_title, total_ms
FROM (SELECT album_title, CAST(sum(duration_ms) AS BIGINT) AS total_ms FROM wide GROUP BY album_title)
ORDER BY total_ms DESC NULLS FIRST, album_title ASC NULLS LAST
LIMIT 10"""

LONGEST_ALBUMS_SQL = _over_wide(_LONGEST_ALBUMS_BODY)
LONGEST_ALBUMS_TRACK_GRAIN_SQL = _over_track_grain(_LONGEST_ALBUMS_BODY)

LONGEST_ALBUMS_BY_ID_SQL = _over_wide("""
SELECT CAST(row_number() OVER (ORDER BY total_ms DESC NULLS FIRST, album_id ASC NULLS LAST)
            AS INTEGER) AS rank, album_id, album_title, total_ms
FROM (SELECT album_id, min(album_title) AS album_title,
             CAST(sum(duration_ms) AS BIGINT) AS total_ms FROM wide GROUP BY album_id)
ORDER BY total_ms DESC NULLS FIRST, album_id ASC NULLS LAST
LIMIT 10""")

ALBUMS_PER_ARTIST_SQL = _over_wide(
    "SELECT artist_name, count(DISTINCT album_id) AS albums FROM wide GROUP BY artist_name")

_TRACKS_PER_ARTIST_BODY = (
    "SELECT artist_name, count(track_id) AS tracks FROM wide GROUP BY artist_name")
TRACKS_PER_ARTIST_SQL = _over_wide(_TRACKS_PER_ARTIST_BODY)
TRACKS_PER_ARTIST_TRACK_GRAIN_SQL = _over_track_grain(_TRACKS_PER_ARTIST_BODY)

_TOP_GENRE_2000S_BODY = """
SELECT genre_name, count(track_id) AS tracks FROM wide
WHERE production_year BETWEEN 2000 AND 2009
GROUP BY genre_name
ORDER BY tracks DESC, genre_name ASC NULLS LAST
LIMIT 1"""
TOP_GENRE_2000S_SQL = _over_wide(_TOP_GENRE_2000S_BODY)
TOP_GENRE_2000S_TRACK_GRAIN_SQL = _over_track_grain(_TOP_GENRE_2000S_BODY)

TOP_GENRE_BY_DECADE_SQL = _over_wide("""
SELECT decade, genre_name, tracks FROM (
  SELECT decade, genre_name, tracks,
         row_number() OVER (PARTITION BY decade
                            ORDER BY tracks DESC, genre_name ASC NULLS LAST) AS pos
  FROM (SELECT CAST(production_year - (production_year % 10 + 10) % 10 AS BIGINT) AS decade,
               genre_name, count(track_id) AS tracks
        FROM wide WHERE production_year IS NOT NULL GROUP BY 1, 2))
WHERE pos = 1""")

PLAYLISTS_WITH_LONG_TRACKS_SQL = _over_wide(
    "SELECT DISTINCT playlist_name FROM wide WHERE duration_ms > 240000")

FRENCH_ROCK_TRACKS_SQL = _over_wide(
    "SELECT track_name FROM wide WHERE genre_name = 'Rock' AND country = 'France'")

# The exact mean in millionths, rounded half away from zero, as a DECIMAL(38,6).
_AVG_TRACK_SIZE_BODY = """
SELECT genre_name,
       CASE WHEN n = 0 THEN NULL ELSE
         CAST(sign(s) * ((2 * abs(s) * 1000000 + n) // (2 * n)) AS DECIMAL(38,0))
         * CAST(0.000001 AS DECIMAL(38,6)) END AS avg_bytes
FROM (SELECT genre_name, CAST(sum(size_bytes) AS HUGEINT) AS s, count(size_bytes) AS n
      FROM wide GROUP BY genre_name)"""
AVG_TRACK_SIZE_PER_GENRE_SQL = _over_wide(_AVG_TRACK_SIZE_BODY)
AVG_TRACK_SIZE_PER_GENRE_TRACK_GRAIN_SQL = _over_track_grain(_AVG_TRACK_SIZE_BODY)

PLAYLISTS_WITH_PRE1990_ARTISTS_SQL = _over_wide(
    "SELECT DISTINCT playlist_name FROM wide WHERE birth_year < 1990")

PLAYLIST_TRACK_COUNTS_SQL = _over_wide("\nUNION ALL ".join(f"""SELECT {number} AS question_no, playlist_name,
  count(DISTINCT {{'playlist': playlist_id, 'track': track_id}}) AS tracks FROM wide WHERE {condition} GROUP BY playlist_name"""
    for number, condition in ((8, f"duration_ms > {LONG_TRACK_MS}"), (11, f"birth_year < {BORN_BEFORE}"))))
