"""Sensor readings: merge a backfill into history, clean, repair and count failures.

The raw table holds a historical load (``load_batch`` 0) and a backfill
(``load_batch`` 1) that re-sends some readings with corrections and adds missing
ones. The silver table is the backfill upserted into history by reading id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import ordered
from tributary.operators.append_only import append_new
from tributary.operators.gaps import fill_from_neighbours
from tributary.operators.merge import unique_by_key, upsert
from tributary.session import materialize, work_dir
from tributary.sources.tables import table

# Value a device reports when a reading is garbled.
GARBLED = 999.99
READINGS = ["reading_1", "reading_2", "reading_3"]


def backfill_merge(readings: DataFrame) -> DataFrame:
    """History upserted with the backfill by ``id``; exact copies count once, and two
    different rows for one id on either side raise."""
    history = unique_by_key(readings.where(F.col("load_batch") == 0).drop("load_batch"), ["id"])
    backfill = unique_by_key(readings.where(F.col("load_batch") == 1).drop("load_batch"), ["id"])
    return upsert(history, backfill, ["id"]).table


def silver_of(spark: SparkSession, root: str) -> DataFrame:
    """The merged silver table, written under the checkpoint root and read back."""
    return materialize(spark, backfill_merge(table(spark, root, "sensor_readings")), "sensor_silver")


def sensor_backfill_merge(spark: SparkSession, root: str) -> DataFrame:
    return silver_of(spark, root)


def drop_garbled(silver: DataFrame, col: str = "reading_1") -> DataFrame:
    """Delete rows whose ``col`` is the garbled marker; NULL readings stay."""
    return silver.where(~F.coalesce(F.col(col) == GARBLED, F.lit(False)))


def failures_per_device(silver: DataFrame) -> DataFrame:
    """Per device with at least one ``FAILURE`` row (case-sensitive), the number of those
    rows that carry a reading time."""
    return (
        silver.where(F.col("device_operational_status") == "FAILURE")
        .groupBy("device_id")
        .agg(F.count("reading_time").alias("failures"))
    )


def sensor_device_failures(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_of(spark, root)
    cleaned = materialize(spark, drop_garbled(silver), "sensor_silver_clean")
    return materialize(spark, failures_per_device(cleaned), "sensor_failures_gold")


def repair_readings(silver: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each garbled reading becomes the mean of the device's nearest valid earlier and
    later readings (by time, then id); NULL readings and valid ones stay."""

    def valid(c: Column) -> Column:
        return c.isNotNull() & (c != GARBLED)

    def broken(c: Column) -> Column:
        return F.coalesce(c == GARBLED, F.lit(False))

    cols = silver.select("id", "device_id", "reading_time", *READINGS)
    return fill_from_neighbours(cols, "device_id", "reading_time", "id", READINGS, valid, broken, bucket_seconds)


def sensor_repair_readings(spark: SparkSession, root: str) -> DataFrame:
    return repair_readings(silver_of(spark, root))


def date_partition_scan(spark: SparkSession, readings: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Store readings partitioned by their UTC date, then read back the rows of
    ``[start, end)``: the date predicate derived from the range prunes partitions
    before any file is opened, the time predicate is pushed into the Parquet scan."""
    stored = materialize(
        spark, readings.withColumn("reading_date", F.to_date("reading_time")), "sensor_by_date", ["reading_date"]
    )
    last_day = (end - dt.timedelta(microseconds=1)).date()
    return (
        stored.where(F.col("reading_date").between(F.lit(start.date()), F.lit(last_day)))
        .where((F.col("reading_time") >= F.lit(start)) & (F.col("reading_time") < F.lit(end)))
        .select(*readings.columns, "reading_date")
    )


def sensor_date_partition_scan(spark: SparkSession, root: str) -> DataFrame:
    utc = dt.timezone.utc
    return date_partition_scan(
        spark,
        table(spark, root, "sensor_readings"),
        dt.datetime(2024, 6, 11, 6, tzinfo=utc),
        dt.datetime(2024, 6, 11, 18, tzinfo=utc),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

SENSOR_BACKFILL_MERGE_SQL = """
WITH t AS (SELECT DISTINCT * EXCLUDE (load_batch) FROM sensor_readings WHERE load_batch = 0),
     s AS (SELECT DISTINCT * EXCLUDE (load_batch) FROM sensor_readings WHERE load_batch = 1)
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.id = t.id)
"""

SENSOR_DEVICE_FAILURES_SQL = f"""
WITH m AS ({SENSOR_BACKFILL_MERGE_SQL}),
     c AS (SELECT * FROM m WHERE reading_1 IS NULL OR reading_1 <> 999.99)
SELECT device_id, COUNT(reading_time) AS failures
FROM c WHERE device_operational_status = 'FAILURE' GROUP BY device_id
"""


def _repair_sql() -> str:
    parts = []
    for c in READINGS:
        v = f"CASE WHEN {c} IS NOT NULL AND {c} <> 999.99 THEN {c} END"
        w = "PARTITION BY device_id ORDER BY reading_time ASC NULLS LAST, id ASC NULLS LAST"
        p = f"last_value({v} IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        n = f"first_value({v} IGNORE NULLS) OVER ({w} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
        parts.append(
            f"CASE WHEN {c} = 999.99 THEN CASE WHEN ({p}) IS NOT NULL AND ({n}) IS NOT NULL "
            f"THEN (({p}) + ({n})) / 2 ELSE COALESCE({p}, {n}) END ELSE {c} END AS {c}"
        )
    return (
        f"WITH m AS ({SENSOR_BACKFILL_MERGE_SQL}) SELECT id, device_id, reading_time, "
        + ", ".join(parts)
        + " FROM m"
    )


SENSOR_REPAIR_READINGS_SQL = _repair_sql()

SENSOR_DATE_PARTITION_SCAN_SQL = """
SELECT *, CAST(reading_time AS DATE) AS reading_date FROM sensor_readings
WHERE reading_time >= TIMESTAMPTZ '2024-06-11 06:00:00+00' AND reading_time < TIMESTAMPTZ '2024-06-11 18:00:00+00'
"""

SENSOR_APPEND_ONLY_LOAD_SQL = """
WITH s AS (SELECT DISTINCT * EXCLUDE (load_batch) FROM sensor_readings WHERE load_batch = 0),
i AS (SELECT DISTINCT * EXCLUDE (load_batch) FROM sensor_readings WHERE load_batch = 1)
SELECT id, CASE WHEN id NOT IN (SELECT id FROM s) THEN 'appended' WHEN id IN (SELECT id FROM (FROM i INTERSECT FROM s)) THEN 'unchanged' ELSE 'rejected' END AS outcome
FROM i
"""


def sensor_append_only_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the backfill into the stored readings without touching any of them: what became of each incoming reading."""
    readings = table(spark, root, "sensor_readings")
    history, backfill = (readings.where(F.col("load_batch") == n).drop("load_batch").dropDuplicates(["id"]) for n in (0, 1))
    path = work_dir(spark, "sensor_append_only")
    history.write.parquet(path)
    return append_new(spark, path, backfill, ["id"], work_dir(spark, "sensor_quarantine")).select("id", "outcome")


# ---------------------------------------------------------------- outages

SENSOR_DOWNTIME_SQL = f"""
WITH m AS ({SENSOR_BACKFILL_MERGE_SQL.strip().rstrip(";")}),
r AS (SELECT id, device_id, reading_time, device_operational_status = 'FAILURE' AS failing FROM m
      WHERE reading_1 IS DISTINCT FROM 999.99 AND reading_time IS NOT NULL AND device_operational_status IS NOT NULL),
n AS (SELECT *, row_number() OVER d - row_number() OVER f AS run, lead(reading_time) OVER d AS next_time FROM r
      WINDOW d AS (PARTITION BY device_id ORDER BY reading_time, id), f AS (PARTITION BY device_id, failing ORDER BY reading_time, id))
SELECT arg_min(id, (reading_time, id)) AS first_id, device_id, min(reading_time) AS failed_from, max(struct_pack(t := reading_time, i := id, n := next_time)).n AS back_at, count(*) AS readings
FROM n WHERE failing GROUP BY device_id, run
"""


def outages(readings: DataFrame) -> DataFrame:
    """Each longest run of a device's ``FAILURE`` readings: its first reading, when the device was back (NULL if it never was) and the number of readings in the run.

    Only readings at which a device fails or recovers are kept after the first pass; the number of readings in between follows from their positions.
    """
    known = readings.where("reading_time IS NOT NULL AND device_operational_status IS NOT NULL")
    rows = known.select("id", "device_id", "reading_time", (F.col("device_operational_status") == "FAILURE").alias("failing"))
    order = ["reading_time", "id"]
    placed = ordered.in_sequence(rows, ["device_id"], order, ["failing"])
    turns = placed.where(F.col("failing") != F.coalesce("previous.failing", F.lit(False)))
    turns = turns.select("id", "device_id", "reading_time", "failing", F.col("position").alias("place"), F.col("length").alias("readings"))
    found = ordered.in_sequence(turns, ["device_id"], order, ["reading_time", "place"]).where("failing")
    return found.select(
        F.col("id").alias("first_id"), "device_id", F.col("reading_time").alias("failed_from"), F.col("following.reading_time").alias("back_at"),
        (F.coalesce("following.place", F.col("readings") + 1) - F.col("place")).alias("readings"),
    )


def sensor_downtime(spark: SparkSession, root: str) -> DataFrame:
    """Every outage of every device, from the merged readings without garbled ones."""
    return outages(drop_garbled(silver_of(spark, root)))
