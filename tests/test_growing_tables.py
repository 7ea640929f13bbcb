"""Append-only loads, type widening and lookups on small rows made up for the tests."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tributary.operators.append_only import append_new, merge_append_only
from tributary.operators.features import keyed_lookup
from tributary.operators.layout import zorder_by
from tributary.operators.merge import When
from tributary.operators.widen import widen, widening_report


def test_append_only_load_repeats_safely(spark, tmp_path):
    stored, aside = str(tmp_path / "stored"), str(tmp_path / "aside")
    before = [("a", 1.0), ("b", None), ("c", 3.0)]
    spark.createDataFrame(before, "id string, v double").write.parquet(stored)
    batch = spark.createDataFrame([("b", None), ("c", 4.0), ("d", 5.0)], "id string, v double")
    first = append_new(spark, stored, batch, ["id"], aside)
    assert {tuple(r) for r in first.select("id", "outcome").collect()} == {("b", "unchanged"), ("c", "rejected"), ("d", "appended")}
    again = append_new(spark, stored, batch, ["id"], aside)
    assert {tuple(r) for r in again.select("id", "outcome").collect()} == {("b", "unchanged"), ("c", "rejected"), ("d", "unchanged")}
    assert sorted(map(tuple, spark.read.parquet(stored).collect()), key=str) == sorted([*before, ("d", 5.0)], key=str)
    assert {tuple(r) for r in spark.read.parquet(aside).collect()} == {("c", 4.0)}


@pytest.mark.parametrize("action", ["update", "delete"])
def test_append_only_merge_refuses_changes(spark, action):
    rows = spark.createDataFrame([("a", 1.0)], "id string, v double")
    with pytest.raises(ValueError, match=action):
        merge_append_only(rows, rows, ["id"], [When("matched", action), When("not_matched", "insert")])


def test_widening_keeps_what_could_lose_values(spark):
    rows = spark.createDataFrame([(1, 2**40, 0.5), (None, 7, 0.1), (3, None, None)], "a int, b bigint, c double")
    changes = {"a": "bigint", "b": "int", "c": "float"}
    assert [f.dataType.simpleString() for f in widen(rows, changes).schema] == ["bigint", "bigint", "double"]
    assert widen(rows, changes).collect() == rows.collect()
    assert {tuple(r) for r in widening_report(rows, changes).collect()} == {("a", "BIGINT", True, 0), ("b", "INT", False, 1), ("c", "FLOAT", False, 1)}


def test_lookup_by_two_keys_matches_no_null(spark):
    left = spark.createDataFrame([(1, 2, "x"), (2, 1, "y"), (1, None, "z")], "a int, b int, name string")
    features = spark.createDataFrame([(1, 2, 9.0), (1, None, 8.0)], "a int, b int, f double")
    assert {(r["name"], r["f"]) for r in keyed_lookup(left, features, ["a", "b"], ["f"]).collect()} == {("x", 9.0), ("y", None), ("z", None)}


def test_zorder_keeps_rows_of_an_all_null_column(spark):
    rows = spark.createDataFrame([(i, None) for i in range(20)], "a int, b int")
    assert sorted(r["a"] for r in zorder_by(rows, ["a", "b"], 2).collect()) == list(range(20))


def test_zordered_files_are_narrow_on_both_columns(spark):
    rows = spark.range(20_000).selectExpr("xxhash64(id) % 500 + 500 AS a", "xxhash64(id, 1) % 500 + 500 AS b")
    files = zorder_by(rows, ["a", "b"], 16).groupBy(F.spark_partition_id()).agg(*[(F.max(c) - F.min(c)).alias(c) for c in ("a", "b")])
    spans = files.agg(F.count("*").alias("files"), F.avg("a").alias("a"), F.avg("b").alias("b")).first()
    assert spans["files"] == 16 and spans["a"] < 500 and spans["b"] < 500  # of 1000


def test_one_crowded_cell_is_parted_over_files(spark):
    rows = spark.range(10_000).selectExpr("if(id % 10 = 0, id, 5) AS a", "id AS b")
    sizes = [r["count"] for r in zorder_by(rows, ["a", "b"], 8).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 4000
