"""The answer report: every question's rows as numbered text, and its export.

``build_answer_report`` unions the eleven answers as (question_no, label,
result, sort_key).  Results follow the answer templates; any NULL part
makes the whole result NULL.  The union keeps no order, so the typed sort
key travels with each row and the export sorts once.

``export_answer_file`` writes one uncompressed text file of quoted lines in
report order and returns its numbered lines.  Line numbers come from a
checkpointed global sort plus per-partition offsets, so no step numbers rows
in a single task or on the driver.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.delimited import EXPORT_DIALECT, Dialect, render_line
from cadenza.functions.text import concat_text, number_to_text, quote_text
from cadenza.operators.expand import repeat_rows
from cadenza.operators.merge import MERGE_TRACK_STAGING_SQL
from cadenza.operators.tables import NUMBERED_ROWS, replace_table
from cadenza.plans import questions as Q
from cadenza.plans.wide import WEIGHT
from cadenza.session import fresh_path, work_dir

REPORT_COLUMNS = ("question_no", "label", "result", "sort_key")
QUESTION_COUNT = 11

#: Lines that a part file of a large report has at most.
LINES_PER_PART = 1_000_000


def _answer(no: int, df: DataFrame, result, sort_key=None) -> DataFrame:
    return df.select(
        F.lit(no).cast("int").alias("question_no"),
        F.lit(f"Q{no}").alias("label"),
        result.alias("result"),
        (sort_key if sort_key is not None else F.lit(None)).cast("bigint").alias("sort_key"))


def build_answer_report(wide: DataFrame, memberships: DataFrame | None = None) -> DataFrame:
    """All eleven answers over ``wide`` as label and result text, repeats kept.

    ``wide`` is the wide table or its weighted form (``weighted_tracks``); the
    weighted form also needs the named ``memberships`` for the two playlist
    questions.  Pass stored tables: the report reads them many times, each
    branch pruning them to its own columns at the scan.
    """
    c = F.col
    if WEIGHT in wide.columns:
        if memberships is None:
            raise ValueError("the weighted track table needs the named memberships")
        long_tracks = Q.playlists_holding(wide, memberships,
                                          c("duration_ms") > Q.LONG_TRACK_MS)
        early_artists = Q.playlists_holding(wide, memberships, c("birth_year") < Q.BORN_BEFORE)
    else:
        long_tracks = Q.playlists_with_long_tracks(wide)
        early_artists = Q.playlists_with_pre1990_artists(wide)
    parts = [
        _answer(1, Q.multi_disc_album_titles(wide), c("album_title")),
        _answer(2, Q.tracks_in_years(wide),
                concat_text(c("track_name"), " (", number_to_text("production_year"), ")"),
                c("production_year")),
        _answer(3, Q.rock_jazz_composers(wide),
                concat_text(c("track_name"), " - ", c("composer"), " - ", c("genre_name"))),
        _answer(4, Q.longest_albums(wide),
                concat_text(c("album_title"), " - ", number_to_text("total_ms"), " ms"),
                c("rank")),
        _answer(5, Q.albums_per_artist(wide),
                concat_text(c("artist_name"), " - ", number_to_text("albums"))),
        _answer(6, Q.tracks_per_artist(wide),
                concat_text(c("artist_name"), " - ", number_to_text("tracks"))),
        _answer(7, Q.top_genre_2000s(wide),
                concat_text(c("genre_name"), " - ", number_to_text("tracks"))),
        _answer(8, long_tracks, c("playlist_name")),
        _answer(9, Q.french_rock_tracks(wide), c("track_name")),
        _answer(10, Q.avg_track_size_per_genre(wide),
                concat_text(c("genre_name"), " - ", number_to_text("avg_bytes"), " Bytes")),
        _answer(11, early_artists, c("playlist_name")),
    ]
    return reduce(DataFrame.unionByName, parts)


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Results that occur more or less often in ``after`` than in ``before``.

    Columns: question_no, result, rows_before, rows_after.  NULL results of a
    question are one.  Labels, sort keys and order don't count.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = before.select("question_no", "result", one.alias("b"), none.alias("a")).unionByName(
        after.select("question_no", "result", none.alias("b"), one.alias("a")))
    return (both.groupBy("question_no", "result").agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"))
            .where("rows_before <> rows_after"))


def answer_report_counts(report: DataFrame) -> DataFrame:
    """Result rows and NULL results per question 1..11, zero counts included."""
    spark = report.sparkSession
    counts = report.groupBy("question_no").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("result").isNull()).alias("null_results"))
    questions = spark.range(1, QUESTION_COUNT + 1).select(F.col("id").cast("int").alias("question_no"))
    # Both sides hold at most eleven rows.
    return (questions.join(F.broadcast(counts), "question_no", "left")
            .select("question_no",
                    F.coalesce("results", F.lit(0)).cast("bigint").alias("results"),
                    F.coalesce("null_results", F.lit(0)).cast("bigint").alias("null_results")))


def render_lines(report: DataFrame) -> DataFrame:
    """The export line of each report row: quoted ``label: result``, or NULL unquoted."""
    line = F.when(F.col("result").isNull(), F.lit("NULL")).otherwise(
        quote_text(concat_text(F.col("label"), ": ", F.col("result"))))
    return report.select("question_no", "sort_key", "result", line.alias("line"))


def report_order():
    """Export order: question, then its sort key, then result text; NULLs last."""
    return (F.col("question_no").asc_nulls_last(), F.col("sort_key").asc_nulls_last(),
            F.col("result").asc_nulls_last())


def sort_distinct(df: DataFrame, order) -> DataFrame:
    """The distinct rows of ``df`` under ``order``, checkpointed, with their number of copies (``__n``).

    Identical rows are counted first, so that only distinct rows are sorted: a
    long run of equal rows burdens no task, and a retried task gives the same
    order.
    """
    work_dir(df.sparkSession)  # checkpoints go to the shared work folder
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (distinct.orderBy(*order, *df.columns)
            .withColumn("__row_id", F.monotonically_increasing_id()).checkpoint(eager=True))


def number_in_order(df: DataFrame, order, column: str = "line_no") -> DataFrame:
    """Number the rows of ``df`` 1..n under ``order``, fully distributed."""
    return number_sorted(sort_distinct(df, order), column)


def number_sorted(rows: DataFrame, column: str = "line_no") -> DataFrame:
    """All copies of the rows of ``sort_distinct``, numbered 1..n in their order.

    Per-partition row counts (one row per partition) give each partition of the
    checkpointed order its starting offset.
    """
    columns = [name for name in rows.columns if name not in ("__n", "__row_id")]
    ordered = rows.withColumn("__part", F.shiftright(F.col("__row_id"), 33))
    offsets = (ordered.groupBy("__part").agg(F.sum("__n").alias("n"))
               .select("__part", (F.sum("n").over(Window.orderBy("__part")) - F.col("n")).alias("__offset")))
    inside = F.sum("__n").over(Window.partitionBy("__part").orderBy("__row_id")) - F.col("__n")
    # One row per partition of the sorted data: a bounded broadcast.
    placed = (ordered.withColumn("__inside", inside).join(F.broadcast(offsets), "__part")
              .select(*columns, "__n", (F.col("__offset") + F.col("__inside") + 1).alias("__first")))
    return repeat_rows(placed, "__n", number="__copy").select(
        *columns, (F.col("__first") + F.col("__copy")).cast("bigint").alias(column))


def write_single_text_file(lines: DataFrame, target: str, overwrite: bool = False,
                           order=None) -> None:
    """Write ``lines.line`` as exactly one uncompressed text file at ``target``.

    Rows are sorted by ``order``, or written in partition order without one.
    One file takes one writer, which only copies: the sorted rows are
    checkpointed before, so that no task sorts them all.
    ``export_answer_parts`` writes large reports in parallel.  An existing file
    is replaced only with ``overwrite``.
    """
    spark: SparkSession = lines.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    target_path = hpath(target)
    fs = target_path.getFileSystem(conf)
    if fs.exists(target_path) and not overwrite:
        raise FileExistsError(f"{target} exists; pass overwrite=True to replace it")
    if order is not None:
        work_dir(spark)  # checkpoints go to the shared work folder
        lines = lines.orderBy(*order).select("line").checkpoint(eager=True)
    parts_dir = f"{target}.parts-{uuid.uuid4().hex[:12]}"
    lines.select("line").coalesce(1).write.option("compression", "none").option("lineSep", "\n").text(parts_dir)
    parts_path = hpath(parts_dir)
    part, = (st.getPath() for st in fs.listStatus(parts_path) if st.getPath().getName().startswith("part-"))
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE if overwrite else rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target_path.toUri(), conf)
    context.rename(part, target_path, options)
    # The local file system keeps a checksum beside each file it wrote; the one
    # that moved along with the part file is ours, and the answer stays one file.
    checksum = hpath(target_path.getParent(), f".{target_path.getName()}.crc")
    if fs.exists(checksum):
        fs.delete(checksum, False)
    fs.delete(parts_path, True)  # the folder this call created above


def export_delimited(df: DataFrame, target: str, columns, dialect: Dialect = EXPORT_DIALECT,
                     order=None, single: bool = True, overwrite: bool = False) -> None:
    """Write ``columns`` of ``df`` as delimited text under ``dialect``, without a header.

    Fields are quoted with inner quotes doubled and NULL is written as the
    dialect's first NULL marker.  ``single`` writes exactly one file at
    ``target``; otherwise ``target`` is a folder of part files (one per sorted
    range when ``order`` is given), written in parallel.
    """
    lines = df.withColumn("line", render_line([F.col(c) for c in columns], dialect))
    if single:
        write_single_text_file(lines, target, overwrite, order)
        return
    ordered = lines.orderBy(*order) if order else lines
    mode = "overwrite" if overwrite else "errorifexists"
    ordered.select("line").write.mode(mode).option("compression", "none").text(target)


def numbered_lines(rows: DataFrame, path: str | None = None) -> DataFrame:
    """line_no and line of all copies of sorted report ``rows``, stored at ``path`` or in the work folder."""
    path = path or fresh_path(rows.sparkSession, "answer_lines")
    return replace_table(number_sorted(rows).select("line_no", "line"), path, **NUMBERED_ROWS)


def export_answer_parts(report: DataFrame, folder: str, parts: int | None = None, overwrite: bool = False) -> DataFrame:
    """Write the report lines in order as parallel part files; return part, line_no and line.

    Part k is the file whose name begins with ``part-`` and that number, so the
    files in order of name are the report.  Parts are cut by line number into
    equal lengths, whatever the lines hold: ``parts`` of them, by default one for
    each core, or more so that none has over LINES_PER_PART lines.  Existing
    files are replaced only with ``overwrite``.
    """
    lines = numbered_lines(sort_distinct(render_lines(report), report_order()))
    n = lines.count()
    parts = parts or max(lines.sparkSession.sparkContext.defaultParallelism, -(-n // LINES_PER_PART))
    dealt = lines.select(F.floor((F.col("line_no") - 1) / max(1, -(-n // parts))).cast("int").alias("part"), "line_no", "line")
    (dealt.repartitionById(parts, F.col("part")).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite" if overwrite else "errorifexists").option("compression", "none").option("lineSep", "\n").text(folder))
    return dealt


def export_answer_file(report: DataFrame, target: str, overwrite: bool = False, lines_path: str | None = None) -> DataFrame:
    """Write the report to ``target`` as one text file; return (line_no, line), stored at ``lines_path`` if given."""
    rows = sort_distinct(render_lines(report), report_order())
    lines = numbered_lines(rows, lines_path)
    # The rows are in order already, and their copies follow each other.
    write_single_text_file(repeat_rows(rows.select("line", "__n"), "__n", spread=False), target, overwrite)
    return lines


# --- The same results in SQL over the source tables -------------------------

def _report_sql(wide_sql: str) -> str:
    return f"""
WITH wide AS ({wide_sql}),
q4 AS (SELECT album_title, CAST(sum(duration_ms) AS BIGINT) AS total_ms FROM wide GROUP BY album_title
       ORDER BY total_ms DESC NULLS FIRST, album_title ASC NULLS LAST LIMIT 10),
q7 AS (SELECT genre_name, count(track_id) AS tracks FROM wide
       WHERE production_year BETWEEN 2000 AND 2009 GROUP BY genre_name
       ORDER BY tracks DESC, genre_name ASC NULLS LAST LIMIT 1),
q10 AS (SELECT genre_name, CAST(sum(size_bytes) AS HUGEINT) AS s, count(size_bytes) AS n
        FROM wide GROUP BY genre_name)
SELECT 1 AS question_no, 'Q1' AS label, album_title AS result, CAST(NULL AS BIGINT) AS sort_key
  FROM (SELECT DISTINCT album_title FROM wide WHERE cd_count > 1)
UNION ALL SELECT 2, 'Q2', track_name || ' (' || CAST(production_year AS VARCHAR) || ')', production_year
  FROM wide WHERE production_year IN (2000, 2002)
UNION ALL SELECT 3, 'Q3', track_name || ' - ' || composer || ' - ' || genre_name, NULL
  FROM wide WHERE genre_name IN ('Rock', 'Jazz')
UNION ALL SELECT 4, 'Q4', album_title || ' - ' || CAST(total_ms AS VARCHAR) || ' ms',
  row_number() OVER (ORDER BY total_ms DESC NULLS FIRST, album_title ASC NULLS LAST) FROM q4
UNION ALL SELECT 5, 'Q5', artist_name || ' - ' || CAST(count(DISTINCT album_id) AS VARCHAR), NULL
  FROM wide GROUP BY artist_name
UNION ALL SELECT 6, 'Q6', artist_name || ' - ' || CAST(count(track_id) AS VARCHAR), NULL
  FROM wide GROUP BY artist_name
UNION ALL SELECT 7, 'Q7', genre_name || ' - ' || CAST(tracks AS VARCHAR), NULL FROM q7
UNION ALL SELECT 8, 'Q8', playlist_name, NULL
  FROM (SELECT DISTINCT playlist_name FROM wide WHERE duration_ms > 240000)
UNION ALL SELECT 9, 'Q9', track_name, NULL FROM wide WHERE genre_name = 'Rock' AND country = 'France'
UNION ALL SELECT 10, 'Q10', genre_name || ' - ' || CAST(CASE WHEN n = 0 THEN NULL ELSE
    CAST(sign(s) * ((2 * abs(s) * 1000000 + n) // (2 * n)) AS DECIMAL(38,0))
    * CAST(0.000001 AS DECIMAL(38,6)) END AS VARCHAR) || ' Bytes', NULL FROM q10
UNION ALL SELECT 11, 'Q11', playlist_name, NULL
  FROM (SELECT DISTINCT playlist_name FROM wide WHERE birth_year < 1990)"""


BUILD_ANSWER_REPORT_SQL = _report_sql(Q.TRACK_WIDE_SQL)

ANSWER_REPORT_COUNTS_SQL = f"""
WITH report AS ({BUILD_ANSWER_REPORT_SQL})
SELECT CAST(q.question_no AS INTEGER) AS question_no,
       CAST(count(r.question_no) AS BIGINT) AS results,
       CAST(count(r.question_no) - count(r.result) AS BIGINT) AS null_results
FROM range(1, 12) AS q(question_no) LEFT JOIN report r ON r.question_no = q.question_no
GROUP BY q.question_no"""

_AFTER_MERGE_SQL = _report_sql(Q.TRACK_WIDE_SQL.replace("FROM track ", f"FROM ({MERGE_TRACK_STAGING_SQL}) "))

MERGE_ANSWER_IMPACT_SQL = f"""
SELECT question_no, result, CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after
FROM (SELECT question_no, result, 1 AS b, 0 AS a FROM ({BUILD_ANSWER_REPORT_SQL})
      UNION ALL SELECT question_no, result, 0, 1 FROM ({_AFTER_MERGE_SQL}))
GROUP BY question_no, result HAVING sum(a) <> sum(b)"""

EXPORT_ANSWER_FILE_SQL = f"""
WITH report AS ({BUILD_ANSWER_REPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY question_no ASC NULLS LAST, sort_key ASC NULLS LAST,
                                      result ASC NULLS LAST) AS BIGINT) AS line_no,
       CASE WHEN result IS NULL THEN 'NULL'
            ELSE '"' || replace(label || ': ' || result, '"', '""') || '"' END AS line
FROM report"""
