"""Workspace reports on small made-up API pages, checked by hand-computed answers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tributary.plans import workspace as ws


def _pages(spark, pages):
    rows = [(i, ep, 0, None, json.dumps(p)) for i, (ep, p) in enumerate(pages)]
    return spark.createDataFrame(rows, "record_id BIGINT, endpoint STRING, page INT, captured_at TIMESTAMP, payload STRING")


# Made-up clusters: c1 repeats on a second page; c3 has no tags; a tag value is null.
CLUSTERS = [
    {"cluster_id": "c1", "cluster_name": "etl", "spark_version": "14.3.x-photon-scala2.12", "state": "RUNNING",
     "autotermination_minutes": 0, "custom_tags": {"Cost Center": "a", "team": "x"}, "init_scripts": [{"dbfs": {}}]},
    {"cluster_id": "c2", "cluster_name": "job-1-run-2", "spark_version": "15.4.x-gpu-ml-scala2.12",
     "autotermination_minutes": 0, "custom_tags": {"team": None, "ResourceClass": "SingleNode"},
     "autoscale": {"min_workers": 1, "max_workers": 2}, "instance_pool_id": "p1"},
    {"cluster_id": "c3", "spark_version": "13.3.x-scala2.12", "autotermination_minutes": 200,
     "termination_reason": {"type": "CLOUD_FAILURE"}},
]


@pytest.fixture
def records(spark):
    return _pages(
        spark,
        [
            ("clusters/list", {"clusters": CLUSTERS[:2], "has_more": True}),
            ("clusters/list", {"clusters": [CLUSTERS[0], CLUSTERS[2]], "has_more": False}),
        ],
    )


def test_findings(records):
    got = {(r["cluster_id"], r["finding"]) for r in ws.cluster_findings(ws.resources(records, "clusters/list", ws.CLUSTER)).collect()}
    assert got == {
        ("c1", "no_autotermination"), ("c1", "photon"),
        ("c2", "autoscaling"), ("c2", "ml_gpu"), ("c2", "single_node"),
        ("c3", "long_autotermination"), ("c3", "failed_termination"),
    }


def test_tag_coverage_and_names(records):
    clusters = ws.resources(records, "clusters/list", ws.CLUSTER)
    cov = {r["tag"]: (r["clusters"], r["valued"], r["distinct_values"]) for r in ws.tag_coverage(clusters).collect()}
    assert cov == {"Cost Center": (1, 1, ["a"]), "team": (2, 1, ["x"]), "ResourceClass": (1, 1, ["SingleNode"])}
    pairs = ws.sanitized_names(clusters.select(F.explode(F.map_keys("custom_tags")).alias("name")))
    assert {r[0]: r[1] for r in pairs.collect()} == {"Cost Center": "Cost_Center", "team": "team", "ResourceClass": "ResourceClass"}


def test_sanitize_collision_fails(spark):
    names = spark.createDataFrame([("a b",), ("a:b",)], "name STRING")
    with pytest.raises(ws.NameCollision):
        ws.sanitized_names(names)


def test_breakdown_counts_each_cluster_once(records):
    clusters = ws.resources(records, "clusters/list", ws.CLUSTER)
    rows = {(r["dimension"], r["value"]): (r["clusters"], r["cluster_ids"]) for r in ws.cluster_breakdown(clusters).collect()}
    assert rows[("init_scripts", "true")] == (1, ["c1"])
    assert rows[("pooled", "false")] == (2, ["c1", "c3"])
    assert rows[("state", None)] == (2, ["c2", "c3"])
