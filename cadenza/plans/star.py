"""The catalogue as a star: a fact table with each track once, and dimensions whose keys are unique.

The stored tables repeat keys, so joins over them multiply rows.  Here each key
is kept once, by a rule that doesn't depend on the order of rows, and every id in
the fact table has its row in the dimension.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.tables import replace_table
from cadenza.session import in_parallel
from cadenza.specs import CATALOG, TableSpec

DIMENSIONS = ("artist", "album", "genre", "media_type", "playlist")


def one_row_per_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Of the rows that share a key the smallest, comparing columns in table order with NULL last."""
    rest = [name for name in spec.column_names if name not in spec.key]
    ranked = F.struct(*[F.struct(F.col(name).isNull().alias("missing"), F.col(name).alias("value")).alias(name) for name in rest])
    return df.groupBy(*spec.key).agg(F.min(ranked).alias("kept")).select(
        *[F.col(name) if name in spec.key else F.col(f"kept.{name}.value").alias(name) for name in spec.column_names])


def store_star_schema(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Store the star below ``folder`` as a full refresh and return its fact table.

    Besides ``track_fact`` and the five dimensions, ``playlist_track`` has the
    distinct pairs of a playlist and a track that both exist.
    """
    folder = folder.rstrip("/")
    kept = in_parallel({name: (lambda name=name: replace_table(one_row_per_key(tables[name], CATALOG[name]), f"{folder}/{name}"))
                        for name in DIMENSIONS})
    track = one_row_per_key(tables["track"], CATALOG["track"])
    pairs = replace_table(
        tables["playlist_track"].select("playlist_id", "track_id").distinct()
        .join(kept["playlist"], "playlist_id", "left_semi").join(track, "track_id", "left_semi"), f"{folder}/playlist_track")

    def known(name: str) -> DataFrame:
        return kept[name].select(F.col(f"{name}_id").alias(f"known_{name}"))

    albums = (kept["album"].select(F.col("album_id").alias("known_album"), F.col("artist_id").alias("by"))
              .join(known("artist"), F.col("by") == F.col("known_artist"), "left"))
    listed = pairs.groupBy(F.col("track_id").alias("listed")).agg(F.count(F.lit(1)).alias("playlists"))
    fact = (track.join(albums, F.col("album_id") == F.col("known_album"), "left")
            .join(known("genre"), F.col("genre_id") == F.col("known_genre"), "left")
            .join(known("media_type"), F.col("media_type_id") == F.col("known_media_type"), "left")
            .join(listed, F.col("track_id") == F.col("listed"), "left")
            .select("track_id", F.col("title").alias("track_name"), "composer", F.col("known_album").alias("album_id"),
                    F.col("known_artist").alias("artist_id"), F.col("known_genre").alias("genre_id"),
                    F.col("known_media_type").alias("media_type_id"), F.coalesce("playlists", F.lit(0)).alias("playlists"),
                    "duration_ms", "size_bytes", "unit_price"))
    return replace_table(fact, f"{folder}/track_fact")


def _kept_sql(name: str) -> str:
    spec = CATALOG[name]
    order = ", ".join(f"{column} ASC NULLS LAST" for column in spec.column_names)
    return f"k_{name} AS (SELECT * FROM {name} QUALIFY row_number() OVER (PARTITION BY {spec.key[0]} ORDER BY {order}) = 1)"


# The fact table in plain SQL over the source tables.
TRACK_FACT_SQL = "WITH " + ",\n".join(_kept_sql(name) for name in (*DIMENSIONS, "track")) + """
SELECT t.track_id, t.title AS track_name, t.composer, al.album_id, ar.artist_id, g.genre_id, m.media_type_id,
       (SELECT count(DISTINCT pt.playlist_id) FROM playlist_track pt JOIN k_playlist p ON p.playlist_id = pt.playlist_id
        WHERE pt.track_id = t.track_id) AS playlists, t.duration_ms, t.size_bytes, t.unit_price
FROM k_track t LEFT JOIN k_album al ON al.album_id = t.album_id LEFT JOIN k_artist ar ON ar.artist_id = al.artist_id
LEFT JOIN k_genre g ON g.genre_id = t.genre_id LEFT JOIN k_media_type m ON m.media_type_id = t.media_type_id"""
