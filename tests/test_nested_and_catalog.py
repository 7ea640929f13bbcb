"""Nested names, flat values of nested records, and inserts into catalog tables."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tributary.operators.catalog import CatalogTable
from tributary.operators.nested import NameCollision, clean_names
from tributary.plans import retail, workspace


def test_names_are_cleaned_at_every_depth(spark):
    rows = spark.sql("SELECT 1 AS `a b`, array(named_struct('c:d', map('k e', named_struct('f.g', 2)))) AS `h`")
    found = clean_names(rows)
    assert found.schema.simpleString() == "struct<a_b:int,h:array<struct<c_d:map<string,struct<f_g:int>>>>>"
    assert found.selectExpr("h[0].c_d['k e'].f_g").first()[0] == 2
    with pytest.raises(NameCollision):
        clean_names(spark.sql("SELECT array(named_struct('a b', 1, 'a-b', 2)) AS x"))


def leaves(value, path=""):
    if isinstance(value, dict):
        for k, v in value.items():
            yield from leaves(v, f"{path}{'.' if path else ''}" + re.sub(r'[: \-&"\[\].]', "_", k))
    elif isinstance(value, list):
        for i, v in enumerate(value):
            yield from leaves(v, f"{path}[{i}]")
    else:
        text = value if isinstance(value, str) else str(value).lower() if isinstance(value, bool) else None
        yield path, text, float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def test_every_value_of_every_resource_is_found(spark, sf):
    want = set()
    for endpoint, payload in spark.read.parquet(f"{sf}/workspace_records.parquet").select("endpoint", "payload").collect():
        name, key = workspace.LISTS[endpoint]
        for r in json.loads(payload)[name]:
            want |= {(endpoint, None if r.get(key) is None else str(r[key]), *x) for x in leaves(r)}
    got = [tuple(r) for r in workspace.workspace_attributes(spark, sf).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_records_of_new_shapes_need_no_change(spark):
    page = {"clusters": [{"cluster_id": "c1", "new field": [[1, {"x-y": None}], [], {}, "{\"a\":1}"], "mixed": 1}, {"cluster_id": "c2", "mixed": {"a": [True]}}]}
    records = spark.createDataFrame([(1, "clusters/list", json.dumps(page))], "record_id long, endpoint string, payload string")
    got = {tuple(r)[1:] for r in workspace.attributes(spark, records).collect()}
    assert got == {(r["cluster_id"], *x) for r in page["clusters"] for x in leaves(r)}
    page["clusters"][0]["new-field"] = 1
    with pytest.raises(NameCollision):
        workspace.attributes(spark, spark.createDataFrame([(1, "clusters/list", json.dumps(page))], records.schema))


def test_no_task_opens_more_values_when_there_are_more_resources(spark, monkeypatch):
    setting = F.struct(*[(F.col("id") % (7 + i)).alias(f"setting {i}") for i in range(40)])
    resource = F.struct(F.col("id").cast("string").alias("cluster_id"), setting.alias("settings"))
    pages = spark.range(30_000).groupBy(F.expr("id div 100").alias("record_id")).agg(F.to_json(F.struct(F.collect_list(resource).alias("clusters"))).alias("payload"))
    opened, flattened = [], workspace.flattened
    monkeypatch.setattr(workspace, "flattened", lambda rows, *others: opened.append(rows) or flattened(rows, *others))
    found = workspace.attributes(spark, pages.withColumn("endpoint", F.lit("clusters/list")))
    text = [r[1] for r in opened[0].groupBy(F.spark_partition_id()).agg(F.sum(F.length(F.to_json("record")))).collect()]
    assert sum(text) > 15_000_000 and max(text) < 5_000_000
    assert found.count() == 30_000 * 41


def test_a_table_is_appended_overwritten_and_replaced(spark):
    table = CatalogTable.create(spark, "t", spark.createDataFrame([(1, "a")], "k int, v string"))
    table.append(spark.createDataFrame([("b", 2)], "v string, k int"))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b")]
    with pytest.raises(AnalysisException):
        table.append(spark.createDataFrame([(3, "c", 0)], "k int, v string, other int"))
    table.overwrite(table.read().where("k = 2"))
    assert list(map(tuple, table.read().collect())) == [(2, "b")]
    table.replace(table.read().withColumn("w", F.col("k") * 2).drop("v"))
    assert table.read().columns == ["k", "w"] and list(map(tuple, table.read().collect())) == [(2, 4)]


def test_overwriting_stores_the_new_rows_once_and_leaves_the_old_files(spark):
    table = CatalogTable.create(spark, "t", spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "b")], "k int, v string"))
    folders = lambda: set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    before, there, names = table.read(), folders(), {t.name for t in spark.catalog.listTables()}
    table.overwrite(before.where("k IS NULL OR k = 1").select("v", "k"))
    assert sorted(map(tuple, table.read().collect()), key=str) == [(1, "a"), (1, "a"), (None, None)]
    assert folders() - there == {f.split("/")[-2] for f in table.read().inputFiles()}
    assert before.count() == 4
    with pytest.raises(AnalysisException):
        table.overwrite(before.withColumn("other", F.lit(1)))
    table.append(spark.createDataFrame([(3,)], "k int"))
    assert table.read().count() == 4 and table.read().where("v IS NULL").count() == 2
    table.overwrite(table.read().limit(0))
    assert table.read().columns == ["k", "v"] and table.read().count() == 0
    assert {t.name for t in spark.catalog.listTables()} == names


def test_archiving_again_changes_nothing(spark):
    orders = spark.createDataFrame([(1, "1996-05-01"), (2, "1997-05-01"), (3, None)], "o_orderkey long, d string").select("o_orderkey", F.to_date("d").alias("o_orderdate"))
    lines = spark.createDataFrame([(1,), (1,), (1,), (2,), (3,), (9,)], "l_orderkey long")
    tables = [CatalogTable.create(spark, "a", x) for x in (orders, lines, orders.limit(0).withColumn("archived_by", F.current_date()), lines.limit(0))]
    rows = lambda: [sorted(map(str, t.read().collect())) for t in tables]
    retail.archive_orders(spark, *tables, "1997-01-01")
    once = rows()
    assert list(map(len, once)) == [2, 3, 1, 3]
    retail.archive_orders(spark, *tables, "1997-01-01")
    retail.archive_orders(spark, *tables, "1990-01-01")
    assert rows() == once
