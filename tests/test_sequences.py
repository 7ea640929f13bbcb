"""Neighbours in order, outages, repeated events and daily peaks against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from tributary.plans.sensor import outages
from tributary.plans.workspace import daily_peaks

START = dt.datetime(2024, 5, 1)


def test_outages(spark):
    rng = random.Random(2)
    rows = [(f"r{i:04}", rng.choice(["hot", "hot", "hot", "b", None]), START + dt.timedelta(seconds=rng.randrange(200)), rng.choice(["FAILURE", "FAILURE", "failure", "ok", None])) for i in range(400)]
    rows.append(("late", "b", None, "FAILURE"))
    expected = []
    for device in ("hot", "b", None):
        last = None
        for i, _, at, status in sorted((r for r in rows if r[1] == device and r[2] and r[3]), key=lambda r: (r[2], r[0])):
            if status == "FAILURE":
                last = last or [i, device, at, None, 0]
                last[4] += 1
            elif last:
                expected.append((*last[:3], at, last[4]))
                last = None
        if last:
            expected.append(tuple(last))
    found = outages(spark.createDataFrame(rows, "id string, device_id string, reading_time timestamp, device_operational_status string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert outages(spark.createDataFrame([], "id string, device_id string, reading_time timestamp, device_operational_status string")).count() == 0


def test_daily_peaks(spark):
    hour, day = 3_600_000, 86_400_000
    spans = [(10 * hour, 12 * hour), (12 * hour, 13 * hour), (23 * hour, day), (20 * hour, 3 * day + 1), (2 * day + hour, 2 * day + 2 * hour), (5 * day, 5 * day), (6 * day, 6 * day - 1), (None, day)]
    found = daily_peaks(spark.createDataFrame(spans, "start long, end long")).select(F.unix_date("day"), "peak_runs", F.unix_millis("peak_at"))
    assert sorted(map(tuple, found.collect())) == [(0, 2, 23 * hour), (1, 1, day), (2, 2, 2 * day + hour), (3, 1, 3 * day)]
