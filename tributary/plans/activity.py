"""Phone-sensor activity events: streaming ingest, windowed counts and keyed upserts.

Events are read as a file stream with a declared schema. Event time is the
creation time (epoch nanoseconds) truncated to microseconds. Every query keeps
its progress in a checkpoint under the checkpoint root and runs with the
``availableNow`` trigger, so a stop and restart neither loses nor repeats input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators import layout
from tributary.operators.scoring import logistic, scored, stored
from tributary.session import work_dir
from tributary.sources.tables import table, table_path
from tributary.streaming import late
from tributary.streaming.files import drain_foreach_batch, drain_to_files, file_stream
from tributary.streaming.keyed import KeyedTable

COUNT_COLS = ["window_start", "window_end", "action", "count"]


def _events(spark: SparkSession, root: str, max_files: int = 1000) -> DataFrame:
    schema = table(spark, root, "activity_stream").schema
    return file_stream(spark, table_path(root, "activity_stream"), schema, max_files=max_files)


def event_time(col: str = "creation_time") -> Column:
    """Epoch nanoseconds truncated to microseconds, as a timestamp."""
    return F.timestamp_micros(F.expr(f"{col} div 1000"))


def to_events(raw: DataFrame) -> DataFrame:
    """Raw sensor rows as typed events: event and arrival time, action, flat location."""
    return raw.select(
        "id",
        event_time().alias("event_time"),
        F.timestamp_millis("arrival_time").alias("arrival_ts"),
        "user_id",
        "device",
        "model",
        F.col("gt").alias("action"),
        F.col("geolocation.city").alias("city"),
        F.col("geolocation.country").alias("country"),
        "x",
        "y",
        "z",
    )


def activity_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append-only event table. The query is started twice against one checkpoint (a
    restart); the second run finds nothing new, so no row is lost or repeated."""
    base = work_dir(spark, "activity_events")
    for _ in range(2):
        drain_to_files(to_events(_events(spark, root)), f"{base}/table", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/table")


def windowed_counts(events: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    """Rows per (event-time window, action); a NULL action is a group of its own."""
    w = F.window("event_time", duration, slide) if slide else F.window("event_time", duration)
    return events.groupBy(w.alias("w"), F.col("gt").alias("action")).agg(F.count(F.lit(1)).alias("count"))


def _flat(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action", "count"
    )


def _complete_counts(spark: SparkSession, counts: DataFrame, name: str) -> DataFrame:
    """Run an aggregate in complete mode; each micro-batch writes the whole (window-sized)
    result under its batch id and the latest batch is the current answer."""
    base = work_dir(spark, name)
    ordered = _flat(counts).orderBy("window_start", F.col("action").asc_nulls_first())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/result/_batch={batch_id}")

    drain_foreach_batch(ordered, write, f"{base}/_checkpoint", output_mode="complete")
    res = spark.read.parquet(f"{base}/result")
    last = res.agg(F.max("_batch")).first()[0]
    return (
        res.where(F.col("_batch") == last)
        .select(*COUNT_COLS)
        .orderBy("window_start", F.col("action").asc_nulls_first())
    )


def activity_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    events = _events(spark, root).withColumn("event_time", event_time())
    return _complete_counts(spark, windowed_counts(events, "1 hour"), "activity_hourly_counts")


def activity_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    events = _events(spark, root).withColumn("event_time", event_time())
    return _complete_counts(spark, windowed_counts(events, "1 hour", "15 minutes"), "activity_sliding_counts")


def activity_hourly_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts with a one-hour watermark in append mode: a window is written once,
    when the watermark passes its end, and its state is dropped."""
    events = _events(spark, root).withColumn("event_time", event_time()).withWatermark("event_time", "1 hour")
    base = work_dir(spark, "activity_hourly_watermark")
    drain_to_files(_flat(windowed_counts(events, "1 hour")), f"{base}/table", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/table").select(*COUNT_COLS)


def fold_device_totals(rows: DataFrame) -> DataFrame:
    """Stored totals and those of a new batch as one total per device."""
    return rows.groupBy("device").agg(F.sum("events").alias("events"), F.max("last_event_time").alias("last_event_time"))


def upsert_device_totals(target: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch's events to the totals per device; a replayed batch counts once."""
    totals = batch.groupBy("device").agg(F.count(F.lit(1)).alias("events"), F.max(event_time()).alias("last_event_time"))
    target.apply(totals, batch_id, fold_device_totals)


def activity_device_upsert(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "activity_device_totals")
    target = KeyedTable(spark, f"{base}/table", ["device"])
    drain_foreach_batch(_events(spark, root), lambda batch, batch_id: upsert_device_totals(target, batch, batch_id), f"{base}/_checkpoint")
    return target.read().select("device", "events", "last_event_time")


def activity_late_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts as published an hour after each window's end, and what later arrivals add to them.

    The stream is started twice against one checkpoint; the second run finds nothing new."""
    path = work_dir(spark, "activity_late_corrections")
    for _ in range(2):
        events = _events(spark, root).withColumns({"event_time": event_time(), "arrival_time": F.timestamp_millis("arrival_time"), "action": F.col("gt")})
        late.count_and_set_aside(spark, events, ["action"], path)
    return late.corrections(spark, path, ["action"])


def compact_table(spark: SparkSession, path: str, target_bytes: int = layout.TARGET_FILE_BYTES) -> str:
    """Rewrite the table at ``path`` into files near ``target_bytes`` in a new folder and
    return it; readers switch to the new folder only once the rewrite has committed
    (its ``_SUCCESS`` marker is written last). The old files stay untouched."""
    df = spark.read.parquet(path)
    files = layout.file_count(spark, df, target_bytes)
    out = work_dir(spark, "activity_compacted")
    layout.compact(df, files).write.mode("overwrite").parquet(out)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_EVENT_TIME = "make_timestamp(creation_time // 1000)"

ACTIVITY_STREAM_INGEST_SQL = f"""
SELECT id, {_EVENT_TIME} AS event_time, epoch_ms(arrival_time) AS arrival_ts, user_id, device, model,
       gt AS action, geolocation.city AS city, geolocation.country AS country, x, y, z
FROM activity_stream
"""

ACTIVITY_HOURLY_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, {_EVENT_TIME}) AS window_start,
       time_bucket(INTERVAL 1 HOUR, {_EVENT_TIME}) + INTERVAL 1 HOUR AS window_end,
       gt AS action, COUNT(*) AS count
FROM activity_stream GROUP BY ALL
"""

ACTIVITY_SLIDING_COUNTS_SQL = f"""
WITH e AS (SELECT {_EVENT_TIME} AS t, gt FROM activity_stream),
s AS (SELECT time_bucket(INTERVAL 15 MINUTE, t) - to_minutes(15 * k) AS window_start, gt FROM e, range(4) r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, gt AS action, COUNT(*) AS count
FROM s GROUP BY ALL
"""

ACTIVITY_LATE_CORRECTIONS_SQL = f"""
WITH e AS (SELECT time_bucket(INTERVAL 1 HOUR, {_EVENT_TIME}) AS window_start, gt AS action, epoch_ms(arrival_time) AS arrived FROM activity_stream),
l AS (SELECT *, arrived >= window_start + INTERVAL 2 HOUR AS late FROM e)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, action, count_if(NOT late) AS published, count_if(late) AS late,
       count(*) AS total, max(arrived) FILTER (WHERE late) AS last_late_arrival
FROM l GROUP BY ALL
"""

ACTIVITY_DEVICE_UPSERT_SQL = f"""
SELECT device, COUNT(*) AS events, MAX({_EVENT_TIME}) AS last_event_time FROM activity_stream GROUP BY device
"""


# ---------------------------------------------------------------- sessions

ACTIVITY_SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) user_id, {_EVENT_TIME} AS t FROM activity_stream),
g AS (SELECT *, COALESCE(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) >= INTERVAL 30 MINUTE, true) AS new FROM e),
s AS (SELECT *, count_if(new) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events FROM s GROUP BY user_id, n
"""


def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Events of a user that follow each other by less than the gap, as one row each: start, end and number.

    Time is first cut into pieces as long as the gap. Events within a piece always belong together, so they collapse to one row before the
    shuffle, and the window over a user's pieces stays short however many events the user has.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("event_time")
    pieces = events.groupBy("user_id", F.floor(at / gap).alias("piece")).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("piece")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= gap, F.lit(True))
    numbered = pieces.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    found = numbered.groupBy("user_id", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("events"))
    return found.select("user_id", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "events")


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of all events the stream delivered, each once, wherever a late one falls."""
    return sessions(activity_stream_ingest(spark, root).select("id", "user_id", "event_time").dropDuplicates(["id"]))


# ---------------------------------------------------------------- moving or resting

#: What the labels of events say about motion; other labels say nothing.
MOVING = {"walk": 1.0, "bike": 1.0, "stairsup": 1.0, "stairsdown": 1.0, "sit": 0.0, "stand": 0.0}
FIRST_SCORED = dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc)


def motion_features() -> list[Column]:
    """Strength of the acceleration and its logarithm; readings that are missing or no number count as none."""
    axes = [F.nanvl(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in ("x", "y", "z")]
    strength = F.least(F.sqrt(sum((a * a for a in axes), F.lit(0.0))), F.lit(1e6))
    return [strength, F.log(strength + 0.01)]


def fit_motion_model(events: DataFrame) -> LogisticRegressionModel:
    """A stored logistic model of whether an event's person is moving, from labelled events."""
    label = F.create_map(*[F.lit(v) for pair in MOVING.items() for v in pair])[F.col("gt")]
    strength, log = motion_features()
    rows = events.select(label.alias("moving"), strength.alias("strength"), log.alias("log")).where("moving IS NOT NULL")
    vectors = VectorAssembler(inputCols=["strength", "log"], outputCol="features")
    fitted = Pipeline(stages=[vectors, LogisticRegression(labelCol="moving", regParam=1e-4)]).fit(rows)
    return stored(events.sparkSession, fitted.stages[-1], "activity_motion_model")


def label_motion(events: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """``id``, ``probability`` of moving and ``prediction`` for each event, of a table or a stream. Labels aren't read."""
    load = logistic(model.coefficients.toArray().tolist(), float(model.intercept))
    found = scored(events.select("id", "x", "y", "z"), F.array(*motion_features()), 2, load, "probability")
    return found.select("id", "probability", F.when(F.col("probability") >= 0.5, "moving").otherwise("resting").alias("prediction"))


def activity_motion_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn from labelled events before a date who is moving, then label all later ones as they stream in.

    The stream is started twice against one checkpoint; the second run finds nothing new. An event delivered again is scored again and dropped on reading, so that
    the stream needs no memory of all ids."""
    earlier = table(spark, root, "activity_stream").where(event_time() < F.lit(FIRST_SCORED)).dropDuplicates(["id"])
    model = fit_motion_model(earlier)
    base = work_dir(spark, "activity_motion")
    for _ in range(2):
        arriving = _events(spark, root).where(event_time() >= F.lit(FIRST_SCORED))
        drain_to_files(label_motion(arriving, model), f"{base}/table", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/table").dropDuplicates(["id"])
