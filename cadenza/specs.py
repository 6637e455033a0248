"""Declared shapes of the catalogue tables.

A ``TableSpec`` carries what the catalogue declares for a table: its columns in
file order with their types, which columns are required, the primary key and
the foreign-key links.  Loading, typing and the audits are generic over specs;
only this module and the question plans know about music.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Longest text a VARCHAR(255) column accepts, in characters.
MAX_TEXT_LENGTH = 255


@dataclass(frozen=True)
class Column:
    name: str
    type: str  # "bigint", "string" or "decimal(p,s)"
    required: bool = False
    max_length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        if self.type == "bigint":
            return T.LongType()
        if self.type == "string":
            return T.StringType()
        if self.type.startswith("decimal("):
            precision, scale = self.type[len("decimal("):-1].split(",")
            return T.DecimalType(int(precision), int(scale))
        raise ValueError(f"unsupported column type {self.type}")


@dataclass(frozen=True)
class Link:
    """A declared foreign key: ``table.column`` refers to ``parent.parent_column``."""
    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    file_kind: str  # base name of the delivered file, e.g. "PlaylistTrack"
    header: str  # the header line a current-layout file carries
    links: tuple[Link, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])


def _text(name: str, required: bool = False) -> Column:
    return Column(name, "string", required, MAX_TEXT_LENGTH)


def _id(name: str, required: bool = False) -> Column:
    return Column(name, "bigint", required)


ARTIST = TableSpec(
    "artist",
    (_id("artist_id", True), _text("name", True), _id("birth_year"), _text("country")),
    key=("artist_id",), file_kind="Artist",
    header="ArtistId,Name,Birthyear,Country")

ALBUM = TableSpec(
    "album",
    (_id("album_id", True), _text("title", True), _id("artist_id"), _id("production_year"),
     _id("cd_count")),
    key=("album_id",), file_kind="Album",
    header="AlbumId,Title,ArtistId,ProductionYear,CdCount",
    links=(Link("album", "artist_id", "artist", "artist_id"),))

GENRE = TableSpec(
    "genre", (_id("genre_id", True), _text("name", True)),
    key=("genre_id",), file_kind="Genre", header="GenreId,Name")

MEDIA_TYPE = TableSpec(
    "media_type", (_id("media_type_id", True), _text("name", True)),
    key=("media_type_id",), file_kind="MediaType", header="MediaTypeId,Name")

PLAYLIST = TableSpec(
    "playlist", (_id("playlist_id", True), _text("name", True)),
    key=("playlist_id",), file_kind="Playlist", header="PlaylistId,Name")

PLAYLIST_TRACK = TableSpec(
    "playlist_track", (_id("playlist_id", True), _id("track_id", True)),
    key=("playlist_id", "track_id"), file_kind="PlaylistTrack", header="PlaylistId,TrackId",
    links=(Link("playlist_track", "playlist_id", "playlist", "playlist_id"),
           Link("playlist_track", "track_id", "track", "track_id")))

TRACK = TableSpec(
    "track",
    (_id("track_id", True), _text("title", True), _id("album_id"), _id("media_type_id"),
     _id("genre_id"), _text("composer"), _id("duration_ms"), _id("size_bytes"),
     Column("unit_price", "decimal(10,2)")),
    key=("track_id",), file_kind="Track",
    header="TrackId,Name,AlbumId,MediaTypeId,GenreId,Composer,Milliseconds,Bytes,UnitPrice",
    links=(Link("track", "album_id", "album", "album_id"),
           Link("track", "media_type_id", "media_type", "media_type_id"),
           Link("track", "genre_id", "genre", "genre_id")))

# The older track layout some delivered files still use, superseded by TRACK.
TRACK_OLD_LAYOUT_HEADER = (
    "TrackId,Name,MediaTypeId,GenreId,AlbumId,Composer,Milliseconds,Bytes,UnitPrice")

# Header name of each track column, used to bind fields by a file's own header.
TRACK_HEADER_NAMES = {
    "TrackId": "track_id", "Name": "title", "AlbumId": "album_id",
    "MediaTypeId": "media_type_id", "GenreId": "genre_id", "Composer": "composer",
    "Milliseconds": "duration_ms", "Bytes": "size_bytes", "UnitPrice": "unit_price",
}

CATALOG: dict[str, TableSpec] = {
    spec.name: spec for spec in
    (ARTIST, ALBUM, GENRE, MEDIA_TYPE, PLAYLIST, PLAYLIST_TRACK, TRACK)
}

SPEC_BY_KIND: dict[str, TableSpec] = {spec.file_kind: spec for spec in CATALOG.values()}

# Kinds loaded whole-file-or-nothing; track files load record by record.
STRICT_KINDS = ("Artist", "Album", "Genre", "MediaType", "Playlist", "PlaylistTrack")

LINKS: tuple[Link, ...] = tuple(link for spec in CATALOG.values() for link in spec.links)
