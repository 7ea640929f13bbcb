"""Clauses that the stored tables don't exercise, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from tributary.plans import income, retail


def test_weeks_go_on_as_long_as_the_log(spark):
    days = [(income.WEEK0 + dt.timedelta(days=7 * k, hours=1),) for k in range(6)]
    assert income.with_week(spark.createDataFrame(days, "scored_at timestamp")).select("window_start").distinct().count() == 6


def test_unreadable_counts_are_dropped(spark):
    raw = spark.createDataFrame([("a", "b", "12"), ("a", "c", "x"), ("a", "d", None)], "prev_title string, curr_title string, n string")
    silver, _ = retail.clean_clickstream(raw)
    assert [r["click_count"] for r in silver.collect()] == [12]
