"""Refreshing a stored catalogue, repairing loads and following deliveries, on small made-up tables."""
import datetime
import gzip
import os

import pytest
from pyspark.sql import functions as F

from cadenza.operators.merge import merge_latest
from cadenza.operators.repair import apply_repairs, repair_tracks
from cadenza.operators.loads import load_tolerant, tolerant_rejects
from cadenza.plans import ingest
from cadenza.plans.wide import build_track_wide, named_memberships, weighted_tracks
from cadenza.specs import TRACK
from helpers import catalog_frames

DAY = datetime.datetime(2026, 3, 1)
FOLDER = "landing/music/2026-03-01/b1/"
TRACKS = TRACK.header


@pytest.fixture(scope="module")
def tables(spark):
    return catalog_frames(spark, {
        "artist": [(1, "A", 1980, "France"), (2, "B", None, None)],
        "album": [(10, "X", 1, 2000, 2), (10, "X", 1, 2000, 2), (11, "Y", 2, 2001, 1)],
        "genre": [(1, "Rock")], "media_type": [(1, "Audio")],
        "playlist": [(1, "P")], "playlist_track": [(1, 100), (1, 100), (5, 100)],
        "track": [(100, "T", 10, 1, 1, "c", 300000, 1, None), (101, "U", 12, 1, 1, None, 1, 1, None), (101, "U", 12, 1, 1, None, 1, 1, None)]})


def test_load_folder_of_real_files(spark, scratch):
    """Compressing a file changes its name and the flag only."""
    files = {"Artist.csv": "ArtistId,Name,Birthyear,Country\n1,A,\\N,\\N\n\n", "Track_0.csv": f"{TRACKS}\r\n1,a\r\nbad\r\n", "Genre.csv": "GenreId,Name\n1\n"}
    found = {}
    for ending, opened in (("", open), (".gz", gzip.open)):
        place = f"{scratch}/in{ending}/{FOLDER}"
        os.makedirs(place)
        for name, text in files.items():
            with opened(place + name + ending, "wt", newline="") as file:
                file.write(text)
        status = ingest.load_folder(spark, f"{scratch}/in{ending}", f"{scratch}/out{ending}").collect()
        assert all(r.file_name.startswith(FOLDER) and r.compressed == bool(ending) for r in status)
        found[ending] = sorted((r.file_name.removesuffix(ending), r.kind, r.records, r.loaded, r.rejected, r.status) for r in status)
        assert ingest.loaded_table(f"{scratch}/out{ending}", "track", spark).select(F.first("title")).first()[0] == "a"
    assert found[""] == found[".gz"] == [
        (FOLDER + "Artist.csv", "Artist", 1, 1, 0, "loaded"), (FOLDER + "Genre.csv", "Genre", 1, 0, 1, "failed"),
        (FOLDER + "Track_0.csv", "Track", 2, 1, 1, "loaded")]
