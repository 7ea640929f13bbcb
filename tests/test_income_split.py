"""Hash split: deterministic per id, and shares near their weights."""

from __future__ import annotations

from tributary.plans.income import split_ids


def test_split_is_a_function_of_the_id(spark):
    ids = [(f"id-{i}",) for i in range(20000)]
    a = split_ids(spark.createDataFrame(ids, "id STRING"))
    # Same ids, repeated and reshuffled over another partitioning.
    b = split_ids(spark.createDataFrame(ids[::-1] + ids[:500], "id STRING").repartition(7))
    da = {r["id"]: r["split"] for r in a.collect()}
    db = {r["id"]: r["split"] for r in b.collect()}
    assert da == db and len(da) == 20000
    shares = {k: sum(v == k for v in da.values()) / len(da) for k in ("train", "validation", "test")}
    assert abs(shares["train"] - 0.6) < 0.01
    assert abs(shares["validation"] - 0.2) < 0.01
    assert abs(shares["test"] - 0.2) < 0.01
