"""Merge, export, rename, migration, audits and stamps on hand-built tables."""
import datetime
import os

import pytest
from pyspark.sql import functions as F

from cadenza.operators import merge
from cadenza.operators.tables import insert_rows, migrate_by_name, rename_columns, stamp_audit_columns
from cadenza.plans import report as R
from cadenza.specs import CATALOG, TRACK
from helpers import rows_of

T0 = datetime.datetime(2026, 1, 5)


def test_merge_updates_matched_and_reports_unmatched(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id bigint, value string")
    staging = spark.createDataFrame(
        [(2, "old", T0), (2, "B", T0 + datetime.timedelta(days=1)), (3, "C", T0),
         (2, "old", T0)], "id bigint, value string, updated_at timestamp_ntz")
    merged, unmatched = merge.merge_latest(target, staging, "id", "updated_at")
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "B"), (2, "B")]
    assert [(r["id"], r["value"]) for r in unmatched.collect()] == [(3, "C")]
    upserted = merge.upsert_latest(target, staging, "id", "updated_at")
    assert sorted(map(tuple, upserted.collect())) == [(1, "a"), (2, "B"), (2, "B"), (3, "C")]


def test_merge_null_value_wins(spark):
    target = spark.createDataFrame([(2, "b")], "id bigint, value string")
    staging = spark.createDataFrame([(2, None, T0)], "id bigint, value string, updated_at timestamp_ntz")
    merged, _ = merge.merge_latest(target, staging, "id", "updated_at")
    assert merged.collect()[0]["value"] is None


def test_merge_of_keys_only_needs_no_join(spark):
    """Rows of keys have nothing to replace; repeated and NULL keys stay, and staged NULL keys match nothing."""
    target = spark.createDataFrame([(1, 10), (1, 10), (None, 10), (2, 20)], "a long, b long")
    staging = spark.createDataFrame([(1, 10, 1), (1, 10, 2), (None, 10, 1), (3, 30, 1)], "a long, b long, at long")
    merged, unmatched = merge.merge_latest(target, staging, ("a", "b"), "at")
    assert rows_of(merged) == rows_of(target)
    assert rows_of(unmatched) == [(3, 30, 1), (None, 10, 1)]
    assert "Join" not in merged._jdf.queryExecution().optimizedPlan().toString()


def test_apply_merge_empties_staging(spark, scratch):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, value string")
    staging = spark.createDataFrame([(2, "B", T0), (3, "C", T0)],
                                    "id bigint, value string, updated_at timestamp_ntz")
    target.write.parquet(f"{scratch}/target")
    staging.write.parquet(f"{scratch}/staging")
    unmatched = merge.apply_merge(f"{scratch}/target", f"{scratch}/staging",
                                  f"{scratch}/unmatched", f"{scratch}/merged", "id",
                                  "updated_at", spark)
    assert [r["id"] for r in unmatched.collect()] == [3]
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/target").collect())) == \
        [(1, "a"), (2, "B")]
    assert spark.read.parquet(f"{scratch}/staging").count() == 0


def test_failed_merge_changes_neither_table(spark, scratch):
    spark.createDataFrame([(1, "a")], "id bigint, value string").write.parquet(f"{scratch}/target")
    spark.createDataFrame([(1, "b", T0)], "id bigint, value string, updated_at timestamp_ntz").write.parquet(f"{scratch}/staging")
    spark.range(1).write.parquet(f"{scratch}/taken")  # where the merge can't write
    with pytest.raises(Exception, match="taken"):
        merge.apply_merge(f"{scratch}/target", f"{scratch}/staging", f"{scratch}/taken",
                          f"{scratch}/merged", "id", "updated_at", spark)
    assert [r["value"] for r in spark.read.parquet(f"{scratch}/target").collect()] == ["a"]
    assert [r["value"] for r in spark.read.parquet(f"{scratch}/staging").collect()] == ["b"]


def test_export_quotes_and_nulls(spark, scratch):
    report = spark.createDataFrame(
        [(1, "q", "a", None), (1, "q", 'say "hi"', None), (2, "q", None, None)],
        "question_no int, label string, result string, sort_key bigint")
    target = f"{scratch}/answer.txt"
    lines = R.export_answer_file(report, target)
    with open(target, encoding="utf-8") as handle:
        text = handle.read()
    assert text == '"q: a"\n"q: say ""hi"""\nNULL\n'
    assert [(r["line_no"], r["line"]) for r in lines.orderBy("line_no").collect()] == \
        [(1, '"q: a"'), (2, '"q: say ""hi"""'), (3, "NULL")]
    assert [f for f in os.listdir(scratch)] == ["answer.txt"]
    with pytest.raises(FileExistsError):
        R.export_answer_file(report, target)
    R.export_answer_file(report, target, overwrite=True)


@pytest.mark.parametrize("parts", [None, 1, 7])
def test_answer_parts_follow_report_order(spark, scratch, parts):
    rows = [(n % 3, "q", f"{n * 7 % 50:02}" if n % 2 else "equal", None) for n in range(300)]
    report = spark.createDataFrame(rows, "question_no int, label string, result string, sort_key bigint")
    returned = R.export_answer_parts(report, f"{scratch}/parts", parts)
    text, found = "", []
    for name in sorted(name for name in os.listdir(f"{scratch}/parts") if name.startswith("part-")):
        with open(f"{scratch}/parts/{name}", encoding="utf-8") as handle:
            lines = handle.read().splitlines()
        found += [(int(name.split("-")[1]), line) for line in lines]
        text += "".join(line + "\n" for line in lines)
    assert text == "".join(f'"q: {result}"\n' for _, _, result, _ in sorted(rows, key=lambda r: (r[0], r[2])))
    assert [(r.part, r.line_no, r.line) for r in returned.orderBy("line_no").collect()] == [(part, i, line) for i, (part, line) in enumerate(found, 1)]
    assert len({part for part, _ in found}) == (parts or spark.sparkContext.defaultParallelism)
    with pytest.raises(Exception, match="exists"):
        R.export_answer_parts(report, f"{scratch}/parts")
    assert R.export_answer_parts(report.limit(0), f"{scratch}/none").count() == 0


def test_writer_of_a_single_file_sorts_nothing(spark, scratch, monkeypatch):
    """All rows pass through one task, so they must come to it in order."""
    plans, rows = [], spark.range(0, 3000, numPartitions=6).select(F.format_string("%05d", F.col("id") * 7919 % 3000).alias("line"))
    coalesce = type(rows).coalesce

    def watched(df, n):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return coalesce(df, n)

    monkeypatch.setattr(type(rows), "coalesce", watched)
    R.write_single_text_file(rows, f"{scratch}/sorted.txt", order=[F.col("line")])
    with open(f"{scratch}/sorted.txt") as file:
        assert file.read().splitlines() == [f"{i:05d}" for i in range(3000)]
    report = rows.select(F.lit(1).alias("question_no"), F.lit("Q1").alias("label"), F.substring("line", 1, 4).alias("result"),
                         F.lit(None).cast("bigint").alias("sort_key"))
    lines = R.export_answer_file(report, f"{scratch}/report.txt")
    with open(f"{scratch}/report.txt") as file:
        assert file.read().splitlines() == [row.line for row in lines.orderBy("line_no").collect()] == [f'"Q1: {i // 10:04d}"' for i in range(3000)]
    assert len(plans) == 2 and not any("Sort" in plan for plan in plans)


def test_insert_by_column_list(spark, scratch):
    spark.createDataFrame([(1, "a", 2.5)], "id bigint, name string, price double").write.parquet(f"{scratch}/table")
    insert_rows(spark.createDataFrame([("b", 2)], "x string, y int"), f"{scratch}/table", ["name", "id"])
    insert_rows(spark.createDataFrame([(4, 3)], "price int, id int"), f"{scratch}/table")
    table = spark.read.parquet(f"{scratch}/table")
    assert table.columns == ["id", "name", "price"]
    assert sorted(map(tuple, table.collect())) == [(1, "a", 2.5), (2, "b", None), (3, None, 4.0)]
    for columns in (["name", "other"], ["name"], ["name", "name"]):
        with pytest.raises(ValueError):
            insert_rows(spark.createDataFrame([("b", 2)], "x string, y int"), f"{scratch}/table", columns)


def test_numbering_is_global_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    numbered = R.number_in_order(df, [F.col("v").asc()])
    rows = numbered.select("v", "line_no").collect()
    assert all(r["line_no"] == r["v"] + 1 for r in rows)


def test_rename_and_migrate_keep_values(spark):
    album = spark.createDataFrame([(1, "A", 2, 2000, 3)], CATALOG["album"].schema)
    renamed = rename_columns(album, {"cd_count": "cd_number"})
    assert renamed.columns == ["album_id", "title", "artist_id", "production_year", "cd_number"]
    old = spark.createDataFrame(
        [(1, "T", 5, 6, 70, "C", 100, 200, None)],
        "track_id bigint, name string, media_type_id bigint, genre_id bigint, album_id bigint, "
        "composer string, duration_ms bigint, size_bytes bigint, unit_price decimal(10,2)")
    migrated = migrate_by_name(old, TRACK.column_names, {"name": "title"}).collect()[0]
    assert (migrated["album_id"], migrated["composer"], migrated["title"]) == (70, "C", "T")


def test_stamp_uses_given_time(spark):
    df = spark.createDataFrame([(1,)], "x int")
    row = stamp_audit_columns(df, now=datetime.datetime(2026, 6, 1, 12, 0)).collect()[0]
    assert row["inserted_at"] == row["updated_at"]
    assert row["inserted_at"].replace(tzinfo=None) == datetime.datetime(2026, 6, 1, 12, 0)


def test_numbering_spreads_identical_rows(spark):
    df = spark.range(0, 6000, numPartitions=6).select(
        F.when(F.col("id") < 4000, F.lit(1)).otherwise(F.col("id")).alias("v"))
    numbered = R.number_in_order(df, [F.col("v").asc()])
    rows = sorted((r["line_no"], r["v"]) for r in numbered.collect())
    assert [n for n, _ in rows] == list(range(1, 6001))
    assert [v for _, v in rows] == sorted(v for _, v in rows)


def test_repeated_answers_take_little_room(spark, scratch):
    # Deliveries that repeat a lookup table repeat each answer that names it.
    report = spark.range(300_000).select(
        F.lit(3).alias("question_no"), F.lit("Q3").alias("label"), F.concat(F.lit("Track "), F.col("id") % 100).alias("result"),
        F.lit(None).cast("bigint").alias("sort_key"))
    lines = R.export_answer_file(report, f"{scratch}/answers.txt", lines_path=f"{scratch}/lines")
    assert lines.agg(F.count("*"), F.min("line_no"), F.max("line_no"), F.count_distinct("line_no", "line")).first() == (300_000, 1, 300_000, 300_000)
    assert sum(os.path.getsize(f"{scratch}/lines/{name}") for name in os.listdir(f"{scratch}/lines")) < 300_000
