"""Whole deliveries, lost references, versions of tracks and quoted files, on small made-up tables."""
import datetime
import itertools
import os

import pytest
from pyspark.sql import functions as F

from cadenza.operators.history import version_history
from cadenza.operators.loads import delivery_load_status, load_catalog_tables, load_strict, load_strict_by_header, unknown_header_files, header_names
from cadenza.operators.merge import upsert_latest
from cadenza.plans import ingest
from cadenza.plans.references import trace_dangling_references
from cadenza.sources import delivery as DL
from cadenza.specs import CATALOG, TRACK

DAY = datetime.datetime(2026, 3, 1)


def at(hours):
    return DAY + datetime.timedelta(hours=hours)


def delivery_of(folder, hours=0, **records):
    """One file per kind with the given records, or with its header alone."""
    return {f"{folder}{spec.file_kind}.csv": (hours + i, [spec.header, *records.get(spec.name, [])])
            for i, spec in enumerate(CATALOG.values())}


@pytest.mark.parametrize("chunk", [1, 3, 100_000])
def test_quoted_files_with_line_ends(spark, scratch, monkeypatch, chunk):
    """Quoted text stays as it is, also over many lines; only unquoted markers are NULL."""
    monkeypatch.setattr(DL, "LINES_PER_CHUNK", chunk)
    texts = ["", "NULL", "null", 'a|"b"|', '"', '"\n"', "\\", " x ", "one\n\n\ntwo\r\n", "\n" * 7, "é ", '"' * 20_000, None]
    for part in range(2):
        os.makedirs(f"{scratch}/in/{part}")
        with open(f"{scratch}/in/{part}/tracks.txt", "w", newline="") as file:
            for i, text in enumerate(texts):
                title = ("NULL", "null", "")[i % 3] if text is None else '"' + text.replace('"', '""') + '"'
                file.write(f"{title}|{i}|{('NULL', 'null', '')[i % 3]}" + ("\r\n" if part else "\n"))
            file.write("\n")
    spark.createDataFrame([], TRACK.schema).write.parquet(f"{scratch}/track")
    table = ingest.import_quoted_files(spark, f"{scratch}/in", f"{scratch}/track", ["title", "track_id", "duration_ms"])
    assert table.columns == TRACK.column_names
    got = sorted((r.track_id, r.title, r.duration_ms) for r in table.where(F.col("album_id").isNull()).collect() if r.title is not None)
    assert got == sorted((i, text, None) for i, text in enumerate(texts) if text is not None for _ in range(2))
    assert table.where("title IS NULL").count() == 2
