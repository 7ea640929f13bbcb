"""Country totals that grow with the change feed, and the demand forecast against what happened."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tributary.plans import taxi, vaccination
from tributary.sources.tables import table


def test_trend_grows_with_the_feed(spark, sf, tmp_path):
    log, path = table(spark, sf, "vaccination_changes"), str(tmp_path / "trend")
    newest = log.agg(F.max("_commit_version")).first()[0]
    earlier = None
    for last in (0, newest // 2, newest // 2, newest):
        vaccination.extend_country_trend(spark, log.where(F.col("_commit_version") <= last), path)
        rows = {tuple(r) for r in vaccination.country_trend(spark, path).collect()}
        assert earlier is None or earlier <= rows
        earlier = rows
    assert_same(vaccination.country_trend(spark, path).select("_commit_version", "country", "_commit_timestamp", "sites", "num_vaccinated", "newly_vaccinated"),
                sf, vaccination.VACCINATION_COUNTRY_TREND_SQL, ["vaccination_changes"])


def test_trend_of_a_country_that_comes_back(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, None, 5, "insert", 0), (2, "A", 7, "insert", 0), (1, None, 5, "delete", 2), (1, None, 9, "insert", 4), (2, "A", 7, "update_preimage", 5), (2, "B", 8, "update_postimage", 5)]
    log = spark.createDataFrame([(*r, at) for r in rows], "site_id long, country string, num_vaccinated long, _change_type string, _commit_version long, _commit_timestamp timestamp")
    expected = {(0, None, 1, 5, 5), (0, "A", 1, 7, 7), (2, "A", 1, 7, 0), (4, None, 1, 9, 9), (4, "A", 1, 7, 0), (5, None, 1, 9, 0), (5, "B", 1, 8, 8)}
    for name, steps in {"whole": [5], "single": [0, 2, 4, 5]}.items():
        for last in steps:
            vaccination.extend_country_trend(spark, log.where(F.col("_commit_version") <= last), str(tmp_path / name))
        got = vaccination.country_trend(spark, str(tmp_path / name)).drop("_commit_timestamp").collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, data_root, size):
    root = f"{data_root}/{size}"
    forecast = taxi.taxi_demand_forecast(spark, root).toPandas()
    assert (forecast["trips_forecast"] >= 0).all() and not forecast.duplicated(["pickup_zip", "day"]).any()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("forecast", forecast)
    error, naive = con.execute(
        f"""
        WITH t AS (SELECT DISTINCT ON (trip_id) pickup_zip, CAST(tpep_pickup_datetime AS DATE) AS day FROM '{root}/taxi_trips.parquet'),
        n AS (SELECT pickup_zip, day, count(*) AS n FROM t GROUP BY ALL)
        SELECT sqrt(avg((f.trips_forecast - COALESCE(a.n, 0)) ** 2)), sqrt(avg((COALESCE(b.n, 0) - COALESCE(a.n, 0)) ** 2))
        FROM forecast AS f LEFT JOIN n AS a ON a.pickup_zip = f.pickup_zip AND a.day = CAST(f.day AS DATE)
        LEFT JOIN n AS b ON b.pickup_zip = f.pickup_zip AND b.day = CAST(f.day AS DATE) - 7
        """
    ).fetchone()
    assert error <= 0.9 * naive
