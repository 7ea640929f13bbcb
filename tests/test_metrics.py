"""User-defined metrics on small rows made up for the test."""

from __future__ import annotations

import pytest

from tributary.operators.metrics import Aggregate, Derived, Drift, drifted, measured

ROWS = [("a", 1.0, 4.0), ("a", 3.0, None), ("b", 5.0, None)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "g string, x double, `odd col` double")


def test_metrics_come_in_any_order_and_use_each_other(rows):
    metrics = [
        Derived("ratio", "spread / top"),
        Derived("spread", "top - low"),
        Aggregate("top", "max({column})", ["x", "odd col"]),
        Aggregate("low", "min({column})", ["x"]),
        Derived("named", "CASE WHEN 'top' = 'low' THEN 0 ELSE top END"),
    ]
    got = {(r["g"], r["column_name"], r["metric"]): r["value"] for r in measured(rows, ["g"], metrics).collect()}
    assert got["a", "x", "ratio"] == pytest.approx(2 / 3) and got["b", "x", "ratio"] == 0
    assert got["a", "odd col", "named"] == 4 and got["b", "odd col", "top"] is None
    assert ("a", "odd col", "spread") not in got and len(got) == 2 * 7


@pytest.mark.parametrize("metrics", [[Derived("a", "b + 1"), Derived("b", "a + 1")], [Derived("a", "1")], [Aggregate("a", "max({column})", ["x"])] * 2])
def test_definitions_without_an_order_are_refused(rows, metrics):
    with pytest.raises(ValueError):
        measured(rows, ["g"], metrics)


def test_a_further_definition_changes_no_other_row(rows):
    one = [Aggregate("top", "max({column})", ["x"])]
    two = [Aggregate("n", "count({column})", ["odd col"]), *one]
    found = [set(map(tuple, measured(rows, ["g"], m).collect())) for m in (one, two)]
    assert found[0] < found[1]


def test_drift_and_its_alerts(rows):
    metrics = [Aggregate("top", "max({column})", ["x", "odd col"])]
    drifts = [Drift("change", "top", "current - baseline", 1.5), Drift("quiet", "top", "current / baseline")]
    found = drifted(measured(rows, ["g"], metrics), measured(rows.where("g = 'a'"), [], metrics), drifts)
    got = {(r["g"], r["column_name"], r["metric"]): (r["change"], r["alert"]) for r in found.collect()}
    assert got["b", "x", "change"] == (2, True) and got["a", "x", "change"] == (0, False)
    assert got["b", "odd col", "change"] == (None, False) and got["b", "x", "quiet"] == (pytest.approx(5 / 3), False)
