"""Delivered catalogue files as tables of lines.

Input is a DataFrame of raw lines: ``file_name``, ``line_no`` (1-based),
``arrived_at`` and ``line`` (without its final newline).  Files sit in
delivery folders ``landing/music/DATE/BATCH/`` and line 1 of every file is a
header.  ``read_delivery_lines`` builds such a table from files on storage.

Splitting records is a per-line projection, so it runs in the scan's tasks
without a shuffle; per-file summaries and the line numbering of files read
from storage aggregate first (one row per file or per split) and join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions import delimited as D
from cadenza.specs import SPEC_BY_KIND, TRACK, TRACK_OLD_LAYOUT_HEADER

RAW_COLUMN_COUNT = 14
#: Lines of a file that are counted together where records may run over lines.
LINES_PER_CHUNK = 100_000


def records(lines: DataFrame, dialect: D.Dialect = D.DELIVERY_DIALECT) -> DataFrame:
    """Data records: every line but each file's header and lines empty after CR removal.

    Columns: file_name, line_no, arrived_at, kind, text (line without final
    CR), fields, width, error ('dangling_escape' or NULL).  ``dialect`` sets
    the delimiter, escape, NULL markers, trimming and header lines.
    """
    text = D.strip_final_cr(F.col("line"))
    return (lines.where(F.col("line_no") > dialect.header_lines)
            .select("file_name", "line_no", "arrived_at", text.alias("text"))
            .where(F.col("text") != "")
            .select("file_name", "line_no", "arrived_at",
                    D.file_kind(F.col("file_name")).alias("kind"), "text",
                    D.is_dangling(F.col("text"), dialect).alias("__dangling"))
            .select("*", D.split_fields(F.col("text"), dialect).alias("fields"))
            .select("file_name", "line_no", "arrived_at", "kind", "text", "fields",
                    F.size("fields").alias("width").cast("int"),
                    F.when(F.col("__dangling"), F.lit("dangling_escape")).alias("error"))
            .withColumn("width", F.when(F.col("error").isNull(), F.col("width"))))


RECORD_COLUMNS = ("file_name", "line_no", "arrived_at", "kind", "text", "fields", "width", "error")


def as_records(lines_or_records: DataFrame,
               dialect: D.Dialect = D.DELIVERY_DIALECT) -> DataFrame:
    """Records of a lines table, or the input itself when it already holds records.

    Lets every loader run on raw lines or on records split once and stored
    (``store_records``), so a multi-kind load parses each line only once.
    """
    if "fields" in lines_or_records.columns:
        return lines_or_records.select(*RECORD_COLUMNS)
    return records(lines_or_records, dialect)


def store_records(lines: DataFrame, path: str) -> DataFrame:
    """Split the lines once and store the records partitioned by file kind.

    Each loader then reads only its own kind's partition (partition pruning)
    and none of them repeats the field split.
    """
    recs = records(lines)
    recs.write.mode("overwrite").partitionBy("kind").parquet(path)
    return lines.sparkSession.read.schema(recs.schema).parquet(path).select(*RECORD_COLUMNS)


def split_delivery_fields(lines: DataFrame) -> DataFrame:
    """file_name, line_no, fields, width, error for every record."""
    return records(lines).select("file_name", "line_no", "fields", "width", "error")


def list_delivery_files(lines: DataFrame) -> DataFrame:
    """One row per file: folder, kind, delivery date, arrival, line count, lateness."""
    per_file = lines.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines"))
    name = F.col("file_name")
    date = D.delivery_date(name)
    return per_file.select(
        "file_name", D.file_folder(name).alias("folder"), D.file_kind(name).alias("kind"),
        date.alias("delivery_date"), "arrived_at", F.col("lines").cast("bigint"),
        (F.to_date("arrived_at") > date).alias("late"))


def header_layout(kind, header):
    """'current' for the kind's expected header, 'old' for the old track order, else 'unknown'."""
    layout = F.lit("unknown")
    expected = None
    for spec_kind, spec in SPEC_BY_KIND.items():
        cond = (kind == spec_kind) & (header == spec.header)
        expected = cond if expected is None else expected | cond
    old = (kind == TRACK.file_kind) & (header == TRACK_OLD_LAYOUT_HEADER)
    return F.when(expected, F.lit("current")).when(old, F.lit("old")).otherwise(layout)


def check_file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its kind, header line (without final CR) and layout."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", D.file_kind(F.col("file_name")).alias("kind"),
        D.strip_final_cr(F.col("line")).alias("header"))
    return headers.select("file_name", "kind", "header",
                          header_layout(F.col("kind"), F.col("header")).alias("layout"))


def raw_columns(fields, count: int = RAW_COLUMN_COUNT):
    """``c1..cN``: the first N fields, NULL beyond the record's width."""
    return [F.get(fields, i).alias(f"c{i + 1}") for i in range(count)]


def land_raw_fields(lines: DataFrame, kind: str = "Track",
                    count: int = RAW_COLUMN_COUNT) -> DataFrame:
    """Records of one kind as ``count`` all-text columns, for inspecting misalignment."""
    recs = as_records(lines).where(F.col("kind") == kind)
    return recs.select("file_name", "line_no", *raw_columns(F.col("fields"), count))


def triage_width(lines: DataFrame, kind: str = "Track", declared: int = TRACK.width) -> DataFrame:
    """Mark records of one kind as fitting ``declared`` columns: the next field is NULL."""
    recs = as_records(lines).where(F.col("kind") == kind)
    return recs.select("file_name", "line_no", "width",
                       F.get("fields", F.lit(declared)).isNull().alias("fits"))


def preview_records(lines: DataFrame, kind: str = "Album", n: int = 5,
                    columns: int = 5) -> DataFrame:
    """Any ``n`` records of one kind as their first ``columns`` raw fields."""
    return land_raw_fields(lines, kind, columns).limit(n)


def whole_records(lines: DataFrame, quote: str) -> DataFrame:
    """Records of files whose quoted fields may hold line ends: file_name, line_no (of the first line) and text.

    A line goes on with the record before it if the number of quotes above it is
    odd.  The quotes are counted in chunks of lines, and only the chunks' sums
    run through each file as a whole.
    """
    found = F.length("line") - F.length(F.replace("line", F.lit(quote), F.lit("")))
    chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    above = F.sum("quotes").over(chunk.rowsBetween(Window.unboundedPreceding, -1))
    counted = (lines.select("file_name", "line_no", "line", F.floor(F.col("line_no") / LINES_PER_CHUNK).alias("chunk"),
                            found.alias("quotes"))
               .withColumn("parity", F.coalesce(above, F.lit(0)) % 2))

    # Where a chunk's last record begins depends on whether the chunk itself begins within quotes.
    sums = counted.groupBy("file_name", "chunk").agg(
        F.sum("quotes").alias("quotes"), *[F.max(F.when(F.col("parity") == p, F.col("line_no"))).alias(f"last_{p}") for p in (0, 1)])
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (sums.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
              .withColumn("last", F.when(F.col("inside") == 0, F.col("last_0")).otherwise(F.col("last_1")))
              .select("file_name", "chunk", "inside", F.max("last").over(earlier).alias("begun")))

    begins = F.max(F.when(F.col("parity") == F.col("inside"), F.col("line_no"))).over(chunk)
    parts = counted.join(chunks, ["file_name", "chunk"]).select(
        "file_name", F.coalesce(begins, "begun").alias("first_line"), "line_no", "line")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda part: part["line"]), "\n")
    return parts.groupBy("file_name", F.col("first_line").alias("line_no")).agg(joined.alias("text"))


def read_quoted_fields(spark: SparkSession, location: str, column_names: Sequence[str], dialect: D.Dialect) -> DataFrame:
    """The fields of quoted text files as text columns, in the order of ``column_names``.

    Each of the dialect's NULL markers is NULL where it isn't quoted; quoted text
    stays as it is.  Missing fields are NULL, extra ones are ignored, and so are
    empty lines between records.
    """
    text = D.strip_final_cr(F.col("text"))
    whole = (whole_records(read_delivery_lines(spark, location, "*"), dialect.quote)
                .where(F.col("line_no") > dialect.header_lines).select(text.alias("text")).where(F.col("text") != ""))
    return (whole.select(D.split_fields(F.col("text"), dialect).alias("fields"))
            .select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(column_names)]))


def read_delivery_lines(spark: SparkSession, location: str, names: str = "*.csv*") -> DataFrame:
    """Read delivered files under ``location``, compressed or not, into the lines table.

    Files count if their names match the pattern ``names``.

    Files are read line by line in ordinary, splittable scans (only ``\\n``
    ends a line, so a CR before it stays part of the line).  A line's number
    is its position in its split plus the lines of the file's earlier splits:
    both come from one small aggregate with a row per split, joined back, so
    neither a file nor its lines ever pass through one task.  ``arrived_at``
    is the file's modification time.  A compressed file keeps its ending, as in
    ``Genre.csv.gz``; its kind is that of the plain file.
    """
    scan = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", names)
            .text(location, lineSep="\n")
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.col("_metadata.file_modification_time").alias("arrived_at"),
                    F.col("value").alias("line"),
                    F.monotonically_increasing_id().alias("seq")))
    splits = scan.groupBy("path", "block").agg(F.min("seq").alias("first_seq"),
                                               F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = scan.join(offsets.select("path", "block", "first_seq", "offset"),
                         ["path", "block"])
    base = location.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), F.lit("^.*?" + _escape_regex(base.split("://")[-1])),
                           F.lit(""))
    return numbered.select(
        rel.alias("file_name"),
        (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).cast("bigint").alias("line_no"),
        "arrived_at", "line")


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


# --- The same results in SQL over the lines table ---------------------------
# The SQL engine's regular expressions have no possessive quantifiers or
# look-behind, so the same dialect is stated with plain alternatives.

RECORDS_SQL = r"""
SELECT file_name, line_no, arrived_at,
       regexp_extract(file_name, '([^/]+?)(?:_[0-9]+)?\.csv$', 1) AS kind, text,
       CASE WHEN dangling THEN NULL ELSE list_transform(
         regexp_extract_all(text || ',', '((?:[^,\\]|\\.)*),', 1),
         lambda x: CASE WHEN x = '\N' OR x = '' THEN NULL
                   ELSE regexp_replace(x, '\\(.)', '\1', 'gs') END) END AS fields,
       CASE WHEN dangling THEN NULL ELSE CAST(len(regexp_extract_all(
         text || ',', '((?:[^,\\]|\\.)*),', 1)) AS INTEGER) END AS width,
       CASE WHEN dangling THEN 'dangling_escape' END AS error
FROM (SELECT *, regexp_matches(text, '(^|[^\\])(\\\\)*\\$', 's') AS dangling
      FROM (SELECT file_name, line_no, arrived_at, regexp_replace(line, '\r$', '', 's') AS text
            FROM delivery_lines WHERE line_no <> 1))
WHERE text <> ''"""

SPLIT_DELIVERY_FIELDS_SQL = f"""
SELECT file_name, line_no, fields, width, error FROM ({RECORDS_SQL})"""

LIST_DELIVERY_FILES_SQL = r"""
SELECT file_name, regexp_extract(file_name, '^(.*/)', 1) AS folder,
       regexp_extract(file_name, '([^/]+?)(?:_[0-9]+)?\.csv$', 1) AS kind,
       CAST(regexp_extract(file_name, '(?:^|/)music/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+/[^/]+$', 1)
            AS DATE) AS delivery_date,
       max(arrived_at) AS arrived_at, CAST(count(*) AS BIGINT) AS lines,
       CAST(max(arrived_at) AS DATE) > CAST(regexp_extract(file_name,
            '(?:^|/)music/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+/[^/]+$', 1) AS DATE) AS late
FROM delivery_lines GROUP BY file_name"""

CHECK_FILE_HEADERS_SQL = r"""
SELECT file_name, kind, header,
  CASE WHEN (kind, header) IN (('Artist', 'ArtistId,Name,Birthyear,Country'),
                               ('Album', 'AlbumId,Title,ArtistId,ProductionYear,CdCount'),
                               ('Genre', 'GenreId,Name'), ('MediaType', 'MediaTypeId,Name'),
                               ('Playlist', 'PlaylistId,Name'),
                               ('PlaylistTrack', 'PlaylistId,TrackId'),
                               ('Track', 'TrackId,Name,AlbumId,MediaTypeId,GenreId,Composer,Milliseconds,Bytes,UnitPrice'))
       THEN 'current'
       WHEN kind = 'Track'
        AND header = 'TrackId,Name,MediaTypeId,GenreId,AlbumId,Composer,Milliseconds,Bytes,UnitPrice'
       THEN 'old' ELSE 'unknown' END AS layout
FROM (SELECT file_name, regexp_extract(file_name, '([^/]+?)(?:_[0-9]+)?\.csv$', 1) AS kind,
             regexp_replace(line, '\r$', '', 's') AS header
      FROM delivery_lines WHERE line_no = 1)"""

_RAW14 = ", ".join(f"fields[{i}] AS c{i}" for i in range(1, 15))
LAND_RAW_TRACK_FIELDS_SQL = f"""
SELECT file_name, line_no, {_RAW14} FROM ({RECORDS_SQL}) WHERE kind = 'Track'"""

TRIAGE_TRACK_WIDTH_SQL = f"""
SELECT file_name, line_no, width, fields[10] IS NULL AS fits
FROM ({RECORDS_SQL}) WHERE kind = 'Track'"""
