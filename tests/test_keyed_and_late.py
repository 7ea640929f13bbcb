"""Keyed stream targets and late events."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tributary.operators.entitlements import allowed_ranges, extracts
from tributary.streaming import late
from tributary.streaming.files import file_stream
from tributary.streaming.keyed import KeyedTable


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.startswith("part-")}


def total(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_a_small_batch_leaves_other_buckets_as_they_are(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["k"], buckets=16)
    assert table.read() is None
    table.apply(spark.range(200).select(F.col("id").alias("k"), F.lit(1).alias("n")), 0, total)
    before = set(table.read().inputFiles())
    change = spark.createDataFrame([(7, 5), (None, 1)], "k long, n int")
    table.apply(change, 1, total)
    assert len(before - set(table.read().inputFiles())) <= 2 < len(before)
    stored = files(tmp_path)
    table.apply(change, 1, total)  # a replay
    table.apply(change.limit(0), 2, total)
    assert files(tmp_path) == stored
    got = {r["k"]: r["n"] for r in table.read().collect()}
    assert got == {**dict.fromkeys(range(200), 1), 7: 6, None: 1}


def test_a_batch_that_stopped_half_way_is_written_anew(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["k"], buckets=4)
    one = spark.createDataFrame([(1, 1), (2, 1)], "k long, n int")
    table.apply(one, 0, total)
    one.withColumn("_bucket", F.lit(0)).write.partitionBy("_bucket").parquet(f"{tmp_path}/t/rows/1")  # rows without an index
    assert {r["k"]: r["n"] for r in table.read().collect()} == {1: 1, 2: 1}
    table.apply(one, 1, total)
    assert {r["k"]: r["n"] for r in table.read().collect()} == {1: 2, 2: 2}


@pytest.mark.parametrize("max_files", [1, 10])
def test_late_events_are_set_aside_and_counted(spark, tmp_path, max_files):
    add = lambda rows: spark.createDataFrame(rows, "id int, e string, a string, action string").select("id", F.to_timestamp("e").alias("event_time"), F.to_timestamp("a").alias("arrival_time"), "action").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    day = "2024-05-01"
    path = f"{tmp_path}/out"

    def follow():
        late.count_and_set_aside(spark, file_stream(spark, f"{tmp_path}/in", spark.read.parquet(f"{tmp_path}/in").schema, max_files=max_files), ["action"], path)

    add([(1, f"{day} 10:05:00", f"{day} 10:06:00", "walk"), (2, f"{day} 10:59:59", f"{day} 11:59:59", "walk")])
    follow()
    # A later file brings rows whose hour was published at 12:00.
    add([(3, f"{day} 10:30:00", f"{day} 12:00:00", "walk"), (4, f"{day} 10:30:00", f"{day} 19:00:00", "walk"), (5, f"{day} 18:30:00", f"{day} 19:00:00", None)])
    follow()
    follow()
    got = {(r["window_start"].hour, r["action"]): (r["published"], r["late"], r["total"], r["last_late_arrival"] and r["last_late_arrival"].hour) for r in late.corrections(spark, path, ["action"]).collect()}
    assert got == {(10, "walk"): (2, 2, 4, 19), (18, None): (1, 0, 1, None)}
    assert sorted(r["id"] for r in late.late_events(spark, path).collect()) == [3, 4]
    assert [r["rows"] for r in late.progress(spark, path).orderBy("_batch").collect()] == [2, 3]


def test_extracts_follow_a_table_of_grants(spark):
    grants = [("a", 1, 10, False), ("a", 5, 20, False), ("a", 7, 8, True), ("b", 0, 5_000_000, False), ("b", 100, 4_000_000, True), ("c", 9, 3, False), ("d", 4, 4, False), ("d", 4, 4, True)]
    table = spark.createDataFrame(grants, "recipient string, low int, high int, revoked boolean")
    values = [None, -1, 0, 1, 6, 7, 8, 9, 20, 21, 99, 100, 4_000_000, 4_000_001, 5_000_000, 5_000_001, 9, 4]
    rows = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "zip int, recipient int")
    got = sorted(tuple(r) for r in extracts(rows, "zip", table).select(F.expr("*")).toDF("to", "zip", "k").collect())
    allowed = lambda who, v: any(w == who and lo <= v <= hi and not r for w, lo, hi, r in grants) and not any(w == who and lo <= v <= hi and r for w, lo, hi, r in grants)
    assert got == sorted((who, v, k) for who in "abcd" for k, v in enumerate(values) if v is not None and allowed(who, v))
    assert extracts(rows, "zip", table.limit(0)).count() == 0
