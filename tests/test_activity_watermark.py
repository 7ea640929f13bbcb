"""Watermarked hourly counts: closed windows only, each once, never over-counted."""

from __future__ import annotations

import datetime as dt

from oracle import duck
from tributary.plans.activity import ACTIVITY_HOURLY_COUNTS_SQL, activity_hourly_watermark


def test_only_closed_windows_each_once(spark, sf):
    got = [r.asDict() for r in activity_hourly_watermark(spark, sf).collect()]
    _, exact_rows = duck(sf, ACTIVITY_HOURLY_COUNTS_SQL, ["activity_stream"])
    exact = {(r[0], r[2]): r[3] for r in exact_rows}
    _, top = duck(sf, "SELECT MAX(make_timestamp(creation_time // 1000)) FROM activity_stream", ["activity_stream"])
    closed_by = top[0][0] - dt.timedelta(hours=1)
    keys = [(r["window_start"], r["action"]) for r in got]
    assert len(keys) == len(set(keys))
    want = {k for k in exact if k[0] + dt.timedelta(hours=1) <= closed_by}
    assert set(keys) == want
    for r in got:
        assert 1 <= r["count"] <= exact[(r["window_start"], r["action"])]
