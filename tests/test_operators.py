"""Operators on small rows built here, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tributary.operators.features import asof_join
from tributary.operators.gaps import fill_from_neighbours
from tributary.operators.merge import MergeConflict, When, latest_per_key, merge, src, unique_by_key
from tributary.plans import taxi
from tributary.sources.tables import table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _ts(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(7)
    # Key 1 is hot; key None never matches; times repeat and sit on bucket edges.
    right = []
    seen = set()
    for _ in range(300):
        k = rng.choice([1, 1, 1, 2, 3])
        m = rng.choice([0, 15, 30, 45]) + 60 * rng.randrange(0, 48)
        if (k, m) in seen:
            continue
        seen.add((k, m))
        right.append((k, _ts(m), float(rng.randrange(100))))
    left = []
    for i in range(500):
        k = rng.choice([1, 1, 2, 3, 4, None])
        m = rng.choice([None] + [rng.randrange(-30, 48 * 60 + 30)] * 9)
        left.append((i, k, _ts(m)))
    ldf = spark.createDataFrame(left, "id INT, k INT, t TIMESTAMP")
    rdf = spark.createDataFrame(right, "rk INT, rt TIMESTAMP, v DOUBLE")
    got = {r["id"]: r["v"] for r in asof_join(ldf, rdf, "k", "t", "rk", "rt", ["v"], bucket="1 hours").collect()}
    assert len(got) == len(left)
    for i, k, t in left:
        cands = [(rt, v) for rk, rt, v in right if k is not None and t is not None and rk == k and rt <= t]
        want = max(cands)[1] if cands else None
        assert got[i] == want, (i, k, t)


def test_fill_from_neighbours_matches_brute_force(spark):
    rng = random.Random(11)
    bad = 999.99
    rows = []
    for i in range(400):
        dev = rng.choice(["a", "a", "a", "b", None])
        m = rng.choice([None] + [rng.randrange(0, 3 * 24 * 60)] * 19)
        v = rng.choice([bad, bad, None] + [float(x) for x in range(10)])
        rows.append((f"id{i:04d}", dev, _ts(m), v))
    df = spark.createDataFrame(rows, "id STRING, dev STRING, t TIMESTAMP, v DOUBLE")
    out = fill_from_neighbours(
        df, "dev", "t", "id", ["v"],
        lambda c: c.isNotNull() & (c != bad),
        lambda c: F.coalesce(c == bad, F.lit(False)),
        bucket_seconds=3600,
    )
    got = {r["id"]: r["v"] for r in out.collect()}
    assert len(got) == len(rows)
    for dev in {r[1] for r in rows}:
        series = sorted((r for r in rows if r[1] == dev), key=lambda r: (r[2] is None, r[2] or T0, r[0]))
        for j, (i, _, _, v) in enumerate(series):
            if v != bad:
                assert got[i] == v
                continue
            prev = next((r[3] for r in reversed(series[:j]) if r[3] is not None and r[3] != bad), None)
            nxt = next((r[3] for r in series[j + 1:] if r[3] is not None and r[3] != bad), None)
            want = (prev + nxt) / 2 if prev is not None and nxt is not None else (prev if prev is not None else nxt)
            assert got[i] == pytest.approx(want) if want is not None else got[i] is None


def test_merge_clauses_in_order(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30), (None, "n", 0)], "k INT, name STRING, x INT")
    source = spark.createDataFrame(
        [(1, "A", 11, False), (2, "B", 21, True), (4, "D", 41, False), (5, "E", 51, True), (None, "N", 1, False)],
        "k INT, name STRING, x INT, deleted BOOLEAN",
    )
    res = merge(
        target,
        source,
        ["k"],
        [
            When("matched", "delete", condition=src("deleted")),
            When("matched", "update", assign={"name": src("name")}),
            When("not_matched", "insert", condition=~src("deleted")),
        ],
    )
    got = sorted(res.table.collect(), key=lambda r: (r["k"] is None, r["k"] or 0, r["name"]))
    # A NULL key matches nothing: the target's NULL row stays, the source's is inserted.
    assert [tuple(r) for r in got] == [(1, "A", 10), (3, "c", 30), (4, "D", 41), (None, "N", 1), (None, "n", 0)]
    m = res.metrics().first().asDict()
    assert m == {"num_inserted": 2, "num_updated": 1, "num_deleted": 1, "num_ignored": 1}


def test_merge_rejects_two_source_rows_for_one_key(spark):
    target = spark.createDataFrame([(1, 1)], "k INT, x INT")
    source = spark.createDataFrame([(1, 2), (1, 3)], "k INT, x INT")
    with pytest.raises(MergeConflict):
        merge(target, source, ["k"], [When("matched", "update")])


def test_source_preparation(spark):
    t1, t2 = _ts(1), _ts(2)
    df = spark.createDataFrame([(1, t1, "x"), (1, t2, "y"), (1, t2, "y"), (2, t1, "z")], "k INT, t TIMESTAMP, v STRING")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], "t").select("k", "v").collect()) == [(1, "y"), (2, "z")]
    clash = spark.createDataFrame([(1, t2, "y"), (1, t2, "w")], "k INT, t TIMESTAMP, v STRING")
    with pytest.raises(MergeConflict):
        latest_per_key(clash, ["k"], "t")
    with pytest.raises(MergeConflict):
        unique_by_key(clash, ["k"])


def test_sample_of_january_is_reproducible(spark, sf):
    rows = table(spark, sf, "taxi_trips").where("tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-02-01'")
    total, drawn = rows.count(), taxi.taxi_sample(spark, sf)
    assert abs(drawn.count() - 0.1 * total) <= 3 * (0.09 * total) ** 0.5 + 1
    assert drawn.exceptAll(rows).count() == 0
    assert drawn.exceptAll(taxi.taxi_sample(spark, sf)).count() == 0
