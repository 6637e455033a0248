"""Loading delivered lines: the dialect, the checks and the three load policies."""
import datetime
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadenza.functions import delimited
from cadenza.operators import loads
from cadenza.sources import delivery
from cadenza.specs import ARTIST, TRACK
from cadenza.specs import GENRE as CATALOG_GENRE

D = decimal.Decimal
ARRIVED = datetime.datetime(2026, 3, 1, 8, 0, 0)
HEADER = "TrackId,Name,AlbumId,MediaTypeId,GenreId,Composer,Milliseconds,Bytes,UnitPrice"

# A dirty track file, made up for the test: escapes, NULL markers, quotes,
# short and long records, bad numbers, a shifted record and a dangling escape.
DIRTY_TRACKS = [
    HEADER,
    "1,Plain,10,1,1,Ann,1000,10,0.99",
    "2,Null mark,10,1,1,\\N,1000,10,0.99",
    "3,Empty field,10,1,1,,1000,10,0.99",
    "4,Escaped\\, comma,10,1,1,Ann,1000,10,0.99",
    '5, Padded ,10,1,1,"Ann",1000,10,0.99',
    '6,Quoted composer,10,1,1,"Ann, Bo",1000,10,0.99',
    '7,"Quoted, title",10,1,1,Ann,1000,10,0.99',
    "8,Short,10,1",
    "9,Long,10,1,1,Ann,1000,10,0.99,spare",
    "10,Bad number,10,1,1,Ann,soon,10,0.99",
    "11,\\N,10,1,1,Ann,1000,10,0.99",
    "12,Shifted,10,1,1,Ann,2,1000,10,0.99",
    "1,Repeated key,10,1,1,Ann,1000,10,0.99",
    "14,Overflow,10,1,1,Ann,1000,10,100000000",
    "15,Rounded,10,1,1,Ann,1.5,10,0.995",
    "16,Dangling,10,1,1,Ann\\",
]


def lines_frame(spark, files):
    rows = [(name, i + 1, ARRIVED, line) for name, lines in files.items()
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, "
                                       "arrived_at timestamp_ntz, line string")


def test_tolerant_load_of_dirty_file(spark):
    lines = lines_frame(spark, {"landing/music/2026-03-01/b1/Track_0.csv": DIRTY_TRACKS})
    loaded = {r["line_no"] - 1: r for r in loads.load_tolerant(lines).collect()}
    rejects = {r["line_no"] - 1: r["reason"] for r in loads.tolerant_rejects(lines).collect()}
    assert sorted(loaded) == [1, 2, 3, 4, 5, 8, 9, 12, 13, 15]
    assert rejects == {6: "not_a_number", 7: "not_a_number", 10: "not_a_number",
                       11: "missing_required", 14: "out_of_range", 16: "dangling_escape"}
    assert loaded[2]["composer"] is None and loaded[3]["composer"] is None
    assert loaded[4]["title"] == "Escaped, comma"
    assert loaded[5]["title"] == " Padded " and loaded[5]["composer"] == '"Ann"'
    assert loaded[8]["genre_id"] is None and loaded[8]["unit_price"] is None
    shifted = loaded[12]
    assert (shifted["duration_ms"], shifted["size_bytes"], shifted["unit_price"]) == \
        (2, 1000, D("10.00"))
    assert (loaded[15]["duration_ms"], loaded[15]["unit_price"]) == (2, D("1.00"))


def test_strict_load_fails_whole_file(spark):
    lines = lines_frame(spark, {
        "landing/music/2026-03-01/b1/Track_0.csv": DIRTY_TRACKS,
        "landing/music/2026-03-01/b1/Track_1.csv": [HEADER, "20,Fine,10,1,1,Ann,1000,10,0.99"],
    })
    strict = loads.load_strict(lines, TRACK).collect()
    assert [r["track_id"] for r in strict] == [20]
    status = {r["file_name"].rsplit("/", 1)[1]: r for r in loads.delivery_load_status(lines).collect()}
    assert (status["Track_0.csv"]["records"], status["Track_0.csv"]["loaded"]) == (16, 10)
    assert status["Track_0.csv"]["status"] == "loaded"  # tracks load record by record


def test_strict_kind_status_and_reasons(spark):
    lines = lines_frame(spark, {
        "landing/music/2026-03-01/b1/Artist.csv": [
            "ArtistId,Name,Birthyear,Country", "1,Aube,1975,France", "2,\\N,1980,Chile"],
        "landing/music/2026-03-01/b1/Genre.csv": ["GenreId,Name", "1,Rock\r", "2,Jazz", ""],
        "landing/music/2026-03-01/b1/PlaylistTrack.csv": ["PlaylistId,TrackId", "1,2", "7"],
    })
    status = {r["kind"]: (r["records"], r["loaded"], r["rejected"], r["status"])
              for r in loads.delivery_load_status(lines).collect()}
    assert status == {"Artist": (2, 0, 2, "failed"), "Genre": (2, 2, 0, "loaded"),
                      "PlaylistTrack": (2, 0, 2, "failed")}
    assert loads.load_strict(lines, ARTIST).count() == 0
    reasons = {(r["kind"], r["reason"]): r["records"]
               for r in loads.reject_reason_summary(lines).collect()}
    assert reasons == {("Artist", "missing_required"): 1, ("PlaylistTrack", "wrong_width"): 1}


def test_lengths_header_only_and_crlf(spark):
    long_ok, too_long = "x" * 255, "y" * 256
    lines = lines_frame(spark, {
        "landing/music/2026-03-01/b1/Track_0.csv": [
            HEADER + "\r", f"1,{long_ok},1,1,1,A,1,1,1\r", f"2,{too_long},1,1,1,A,1,1,1"],
        "landing/music/2026-03-01/b1/Track_1.csv": [HEADER],
    })
    loaded = loads.load_tolerant(lines).collect()
    assert [r["title"] for r in loaded] == [long_ok]
    rejects = loads.tolerant_rejects(lines).collect()
    assert [(r["error_column"], r["reason"]) for r in rejects] == [("title", "too_long")]
    headers = {r["file_name"][-11:]: r["layout"] for r in delivery.check_file_headers(lines).collect()}
    assert headers == {"Track_0.csv": "current", "Track_1.csv": "current"}


def test_load_by_header_reorders_old_layout(spark):
    old = "TrackId,Name,MediaTypeId,GenreId,AlbumId,Composer,Milliseconds,Bytes,UnitPrice"
    lines = lines_frame(spark, {
        "landing/music/2026-03-01/b1/Track_0.csv": [old, "1,Old,2,3,40,Ann,1000,10,0.99"],
        "landing/music/2026-03-01/b1/Track_1.csv": [HEADER, "2,New,40,2,3,Bo,1000,10,0.99"],
        "landing/music/2026-03-01/b1/Track_2.csv": ["TrackId,Title", "3,Unknown"],
    })
    loaded, _ = loads.load_by_header(lines)
    got = {r["track_id"]: (r["album_id"], r["media_type_id"], r["genre_id"])
           for r in loaded.collect()}
    assert got == {1: (40, 2, 3), 2: (40, 2, 3)}
    unknown = [r["file_name"] for r in loads.unknown_header_files(lines).collect()]
    assert unknown == ["landing/music/2026-03-01/b1/Track_2.csv"]


def test_list_files_lateness(spark):
    late = datetime.datetime(2026, 3, 9, 1, 0, 0)
    df = spark.createDataFrame(
        [("landing/music/2026-03-01/b1/Genre.csv", 1, late, "GenreId,Name"),
         ("landing/music/2026-03-01/b1/Genre.csv", 2, late, "1,Rock")],
        "file_name string, line_no bigint, arrived_at timestamp_ntz, line string")
    row = delivery.list_delivery_files(df).collect()[0]
    assert (row["folder"], row["kind"], row["lines"], row["late"]) == \
        ("landing/music/2026-03-01/b1/", "Genre", 2, True)
    assert row["delivery_date"] == datetime.date(2026, 3, 1)


field_text = st.text(alphabet=st.sampled_from(list("ab ,\\\"N\r")), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None)
@given(st.lists(field_text.filter(lambda s: s != "\\N"), min_size=1, max_size=5))
def test_escape_then_split_round_trips(spark, fields):
    """Escaping non-empty fields and splitting the joined line gives them back."""
    df = spark.createDataFrame([(fields,)], "fields array<string>")
    line = F.array_join(F.transform(F.col("fields"), lambda v: delimited.escape_field(v)), ",")
    back = df.select(delimited.split_fields(line).alias("back")).collect()[0]["back"]
    assert back == fields


def test_read_delivery_lines_from_files(spark, scratch):
    folder = f"{scratch}/landing/music/2026-03-01/b1"
    import os
    os.makedirs(folder)
    with open(f"{folder}/Genre.csv", "w", encoding="utf-8", newline="") as handle:
        handle.write("GenreId,Name\r\n1,Rock\r\n\r\n2,Jazz\\, Fusion\n")
    with open(f"{folder}/notes.txt", "w", encoding="utf-8") as handle:
        handle.write("not a delivery file\n")
    lines = delivery.read_delivery_lines(spark, scratch)
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    name = "landing/music/2026-03-01/b1/Genre.csv"
    assert got == [(name, 1, "GenreId,Name\r"), (name, 2, "1,Rock\r"), (name, 3, "\r"),
                   (name, 4, "2,Jazz\\, Fusion")]
    loaded = loads.load_strict(lines, CATALOG_GENRE).collect()
    assert sorted((r["genre_id"], r["name"]) for r in loaded) == [(1, "Rock"), (2, "Jazz, Fusion")]


def test_loads_from_stored_records_equal_loads_from_lines(spark, scratch):
    lines = lines_frame(spark, {
        "landing/music/2026-03-01/b1/Track_0.csv": DIRTY_TRACKS,
        "landing/music/2026-03-01/b1/Artist.csv": ["ArtistId,Name,Birthyear,Country",
                                                   "1,Aube,1975,France"],
        "landing/music/2026-03-01/b1/Genre.csv": ["GenreId,Name"],
    })
    recs = delivery.store_records(lines, f"{scratch}/records")

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(loads.load_tolerant(recs)) == rows(loads.load_tolerant(lines))
    assert rows(loads.load_strict(recs, ARTIST)) == rows(loads.load_strict(lines, ARTIST))
    assert rows(loads.delivery_load_status(lines, recs)) == rows(loads.delivery_load_status(lines))
    assert len(loads.delivery_load_status(lines, recs).collect()) == 3


def test_stored_loads_append_and_skip_loaded_files(spark, scratch):
    from cadenza.plans import ingest
    first = lines_frame(spark, {
        "landing/music/2026-03-01/b1/Track_0.csv": DIRTY_TRACKS,
        "landing/music/2026-03-01/b1/Artist.csv": ["ArtistId,Name,Birthyear,Country",
                                                   "1,Aube,1975,France", "2,\\N,1,x"],
    })
    ingest.load_new_files(first, f"{scratch}/strict", ingest.strict_load(ARTIST))
    failed = ingest.loaded_output(spark, f"{scratch}/strict", "failed_files")
    assert [r["file_name"][-10:] for r in failed.collect()] == ["Artist.csv"]
    assert spark.read.parquet(f"{scratch}/strict/artist").count() == 0
    ingest.load_new_files(first, f"{scratch}/tolerant", ingest.tolerant_load)
    assert [r["rejects"] for r in ingest.loaded_output(spark, f"{scratch}/tolerant", "reject_counts").collect()] == [6]
    assert ingest.loaded_output(spark, f"{scratch}/tolerant", "quarantine").count() == 6
    assert ingest.loaded_table(f"{scratch}/tolerant", "track", spark).count() == 10

    out = f"{scratch}/incremental"
    status = ingest.load_new_files(first, out)
    assert status.count() == 2
    second = lines_frame(spark, {
        "landing/music/2026-03-01/b1/Track_0.csv": DIRTY_TRACKS,
        "landing/music/2026-03-02/b1/Genre.csv": ["GenreId,Name", "1,Rock"],
    })
    status = ingest.load_new_files(second, out)
    assert [r["file_name"][-9:] for r in status.collect()] == ["Genre.csv"]
    assert ingest.load_new_files(second, out).count() == 0
    assert ingest.loaded_output(spark, out, "load_status").count() == 3
    assert ingest.loaded_table(out, "track", spark).count() == 10
    assert ingest.loaded_table(out, "genre", spark).count() == 1


def test_migrate_stored_table_swaps_layout(spark, scratch):
    from cadenza.plans import ingest
    old = spark.createDataFrame(
        [(1, "T", 5, 6, 70, "C", 100, 200, None)],
        "track_id bigint, name string, media_type_id bigint, genre_id bigint, album_id bigint, "
        "composer string, duration_ms bigint, size_bytes bigint, unit_price decimal(10,2)")
    old.write.parquet(f"{scratch}/track")
    before = ingest.migrate_stored_table(spark, f"{scratch}/track", TRACK.column_names,
                                         {"name": "title"}, f"{scratch}/track_new")
    for migrated in (spark.read.parquet(f"{scratch}/track"),
                     ingest.migrate_rows(spark.read.parquet(before), TRACK.column_names, {"name": "title"})):
        assert migrated.columns == TRACK.column_names
        row = migrated.collect()[0]
        assert (row["title"], row["album_id"], row["composer"]) == ("T", 70, "C")


def test_list_files_of_a_location(spark, scratch):
    from cadenza.sources.files import list_files
    import os
    os.makedirs(f"{scratch}/landing/music/2026-03-01/b1")
    for name, text in [("Genre.csv", "GenreId,Name\n1,Rock\n"), ("Album.csv", "AlbumId\n")]:
        with open(f"{scratch}/landing/music/2026-03-01/b1/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    got = sorted((r["file"], r["bytes"]) for r in list_files(spark, scratch, "*.csv").collect())
    assert got == [("landing/music/2026-03-01/b1/Album.csv", 8),
                   ("landing/music/2026-03-01/b1/Genre.csv", 20)]


def test_other_dialects_split_and_export(spark, scratch):
    from cadenza.functions.delimited import Dialect, EXPORT_DIALECT, TOLERANT_DIALECT
    from cadenza.plans.report import export_delimited
    pipes = Dialect(delimiter="|", escape="^", null_markers=("NULL",), header_lines=2,
                    trim=True)
    lines = lines_frame(spark, {"landing/music/2026-03-01/b1/Genre.csv": [
        "GenreId|Name", "-- second header line", "1| Rock ^| Roll ", "2|NULL", "3|a^^b"]})
    got = [(r["line_no"], r["fields"]) for r in delivery.records(lines, pipes).collect()]
    assert sorted(got) == [(3, ["1", "Rock | Roll"]), (4, ["2", None]), (5, ["3", "a^b"])]
    short = lines_frame(spark, {"landing/music/2026-03-01/b1/Track_0.csv": [HEADER, "7,Short"]})
    assert [r["track_id"] for r in loads.load_delimited(short, TRACK, TOLERANT_DIALECT).collect()] == [7]
    df = spark.createDataFrame([("a", 1), ('say "hi"', None)], "t string, n int")
    export_delimited(df, f"{scratch}/out.txt", ["t", "n"], EXPORT_DIALECT, order=[F.col("t")])
    with open(f"{scratch}/out.txt", encoding="utf-8") as handle:
        assert handle.read() == '"a"|"1"\n"say ""hi"""|NULL\n'


def test_append_by_header_quarantines_and_reports(spark, scratch):
    from cadenza.plans import ingest
    lines = lines_frame(spark, {
        "landing/music/2026-03-01/b1/Track_0.csv": DIRTY_TRACKS,
        "landing/music/2026-03-01/b1/Track_1.csv": ["TrackId,Title", "3,Unknown"],
    })
    ingest.load_new_files(lines, scratch, ingest.by_header_load)
    unknown = ingest.loaded_output(spark, scratch, "unknown_headers")
    assert [r["file_name"][-11:] for r in unknown.collect()] == ["Track_1.csv"]
    assert ingest.loaded_output(spark, scratch, "track").count() == 10
    assert ingest.loaded_output(spark, scratch, "quarantine").count() == 6


def test_stopped_load_is_redone(spark, scratch):
    from cadenza.plans import ingest
    lines = lines_frame(spark, {"landing/music/2026-03-01/b1/Track_0.csv": DIRTY_TRACKS})

    def stopping(lines, recs):
        outputs = ingest.tolerant_load(lines, recs)
        return {"track": outputs["track"],
                "quarantine": outputs["quarantine"].select(F.raise_error(F.lit("stopped")).alias("file_name"))}

    with pytest.raises(Exception, match="stopped"):
        ingest.load_new_files(lines, scratch, stopping)
    for _ in range(2):
        ingest.load_new_files(lines, scratch, ingest.tolerant_load)
        assert spark.read.parquet(f"{scratch}/track").count() == 20
        assert ingest.loaded_table(scratch, "track", spark).count() == 10
        assert ingest.loaded_output(spark, scratch, "quarantine").count() == 6


def test_read_delivery_lines_numbers_lines_across_splits(spark, scratch):
    import os
    folder = f"{scratch}/landing/music/2026-03-01/b1"
    os.makedirs(folder)
    body = "".join(f"{i},Genre number {i}\r\n" for i in range(1, 400))
    with open(f"{folder}/Genre.csv", "w", encoding="utf-8", newline="") as handle:
        handle.write("GenreId,Name\r\n" + body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        lines = delivery.read_delivery_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 3
        got = sorted((r["line_no"], r["line"]) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [n for n, _ in got] == list(range(1, 401))
    assert got[0][1] == "GenreId,Name\r"
    assert all(line == f"{n - 1},Genre number {n - 1}\r" for n, line in got[1:])


def test_compressed_files_are_delivered_too(spark, scratch):
    import gzip
    with gzip.open(f"{scratch}/Genre.csv.gz", "wt") as file:
        file.write("Id,Name\n1,Rock\n")
    rows = delivery.read_delivery_lines(spark, scratch).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in rows] == [("Genre.csv.gz", 1, "Id,Name"), ("Genre.csv.gz", 2, "1,Rock")]
    assert [tuple(r) for r in loads.load_strict(delivery.read_delivery_lines(spark, scratch), CATALOG_GENRE).collect()] == [("Genre.csv.gz", 2, 1, "Rock")]


def test_number_with_a_line_end_is_no_number(spark):
    from cadenza.functions.checks import NUMBER_PATTERN, _typed_and_reason
    from cadenza.specs import TRACK
    column = next(c for c in TRACK.columns if c.type == "bigint")
    reason = _typed_and_reason(F.col("raw"), column)[1]
    rows = spark.createDataFrame([("10",), ("10\r",), ("10\n",)], "raw string").select(reason.alias("r")).collect()
    assert [r.r for r in rows] == [None, "not_a_number", "not_a_number"], NUMBER_PATTERN
