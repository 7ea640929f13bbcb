"""Documents of any shape, access policies stored as SQL functions, and scoring with a caller's model."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tributary.operators.policies import MaskRule, Policy, RowRule, access_review, define, view_for
from tributary.plans import activity
from tributary.plans.retail import order_lines
from tributary.sources.documents import load_documents, read_documents


def test_documents_load_once_and_keep_unread_fields(spark, tmp_path):
    files, target, progress = (str(tmp_path / n) for n in ("files", "table", "progress"))
    os.mkdir(files)
    with open(f"{files}/a.json", "w", encoding="utf-8") as f:
        f.write('{"o_orderkey": 9007199254740993, "o_orderstatus": " Ä\\n", "lines": [{"l_partkey": 7, "l_quantity": 0.1}, {"l_extendedprice": 1e-7}]}\n\n{"o_orderkey": \n')
    load_documents(spark, files, target, progress)
    with open(f"{files}/b.json", "w", encoding="utf-8") as f:
        f.write('{"o_custkey": 2, "lines": [], "gift": {"wrap": [true]}}\n{"o_custkey": 3}\n')
    for _ in range(2):
        load_documents(spark, files, target, progress)
    documents = read_documents(spark, target)
    got = sorted(map(tuple, order_lines(spark, documents).collect()), key=str)
    first = (9007199254740993, None, " Ä\n")
    assert got == sorted([(*first, 7, 0.1, None), (*first, None, None, 1e-7), (None, 2, None, None, None, None), (None, 3, None, None, None, None)], key=str)
    assert documents.select(F.try_variant_get("document", "$.gift.wrap[0]", "boolean").alias("w")).where("w").count() == 1
    assert [r[0].strip() for r in spark.read.parquet(target).where("document IS NULL").select("unreadable").collect()] == ['{"o_orderkey":']


# Made up for the test: documents of odd shapes.
ODD_DOCUMENTS = """\
{"o_orderkey": 1, "o_custkey": null, "o_orderstatus": 5, "lines": null}
{"o_orderkey": 1, "o_custkey": "12", "o_orderstatus": null, "lines": 3}
{"o_orderkey": "x", "o_custkey": 1.5, "o_orderstatus": {"a": 1}, "lines": [null, 7, {"l_partkey": "y", "l_quantity": "2.5"}, {}]}
{"o_orderkey": null, "lines": {"first": {"l_partkey": 1, "l_extendedprice": null}, "second": [2]}}
{"o_orderkey": 1, "lines": [{"l_partkey": 4}, {"l_partkey": 4}]}
[{"o_orderkey": 6}]
null
{}
"""


def test_lines_of_odd_documents(spark, tmp_path):
    os.mkdir(tmp_path / "files")
    (tmp_path / "files" / "a.json").write_text(ODD_DOCUMENTS)
    load_documents(spark, *(str(tmp_path / n) for n in ("files", "table", "progress")))
    got = Counter(map(tuple, order_lines(spark, read_documents(spark, str(tmp_path / "table"))).collect()))
    nothing = (None, None, None)
    assert got == Counter(
        {
            (1, None, "5", *nothing): 1,
            (1, 12, None, *nothing): 1,
            (None, 1, '{"a":1}', *nothing): 3,
            (None, 1, '{"a":1}', None, 2.5, None): 1,
            (*nothing, 1, None, None): 1,
            (*nothing, *nothing): 4,  # of a list, a null and an object without fields, and a line that is a list
            (1, None, None, 4, None, None): 2,
        }
    )


def test_order_fields_are_taken_once_per_document(spark):
    documents = spark.range(3).selectExpr("parse_json(cast(id AS string)) AS document")
    plan = order_lines(spark, documents)._jdf.queryExecution().optimizedPlan().toString()
    opened = [step for step in plan.splitlines() if "Generate variant_explode" in step]
    assert len(opened) == 1 and "document" not in opened[0]


ROWS = RowRule("test_rows", {"area": "STRING"}, "array_contains(`groups`, 'all') OR area = 'north'")
MASK = MaskRule("test_mask", "NOT array_contains(`groups`, 'all')", "concat(left(value, 1), '*')")
POLICY = Policy(ROWS, {"pay": MASK, "name": MASK})


def test_policy_holds_for_views_and_review(spark):
    define(spark, POLICY.rules())
    staff = spark.createDataFrame([("north", 12, "Ann"), ("north", None, "B*"), ("south", 3, "Cy"), (None, 4, None)], "area string, pay int, name string")
    assert sorted(map(tuple, view_for(staff, POLICY, []).collect()), key=str) == [("north", "1*", "A*"), ("north", None, "B*")]
    assert view_for(staff, POLICY, ["all", "x"]).count() == 4
    got = {(r["reader"], r["column_name"]): tuple(r)[2:] for r in access_review(staff, POLICY, {"boss": ["all"], "other": []}).collect()}
    assert got == {
        ("boss", "area"): (4, 3, 0, 1), ("boss", "pay"): (4, 3, 0, 1), ("boss", "name"): (4, 3, 0, 1),
        ("other", "area"): (2, 2, 0, 0), ("other", "pay"): (2, 0, 1, 1), ("other", "name"): (2, 0, 2, 0),
    }  # a value that looks masked already still counts as masked
    assert {tuple(r)[2:] for r in access_review(staff.limit(0), POLICY, {"boss": ["all"], "other": []}).collect()} == {(0, 0, 0, 0)}


def test_redefined_rule_changes_every_view(spark):
    define(spark, POLICY.rules())
    staff = spark.createDataFrame([("north", "Ann")], "area string, name string")
    define(spark, [MaskRule("test_mask", "true", "'?'")])
    assert view_for(staff, Policy(masks={"name": MASK}), ["all"]).first()["name"] == "?"
    assert spark.sql("SELECT test_mask('Ann', :groups)", args={"groups": ["all"]}).first()[0] == "?"


def test_row_rule_reaches_the_scan(spark, tmp_path):
    define(spark, POLICY.rules())
    path = str(tmp_path / "staff")
    spark.createDataFrame([("north", 1, "Ann")], "area string, pay int, name string").write.parquet(path)
    plan = view_for(spark.read.parquet(path), POLICY, [])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(area,north)" in plan


def test_motion_of_later_events(spark, sf):
    found = activity.activity_motion_model(spark, sf).toPandas()
    events = f"'{sf}/activity_stream.parquet'"
    labels = duckdb.sql(f"SELECT DISTINCT ON (id) id, gt AS label FROM {events} WHERE creation_time >= 1709942400000000000").df()
    assert sorted(found["id"]) == sorted(labels["id"])
    both = found.merge(labels, on="id")
    judged = both[both["label"].isin(list(activity.MOVING))]
    truth = judged["label"].map(activity.MOVING) == 1.0
    assert ((judged["prediction"] == "moving") == truth).mean() >= 0.95
