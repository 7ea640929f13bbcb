"""Taxi trips: profiling, feature tables, point-in-time training sets, models, layout and sharing.

Feature tables are keyed by ``(zip, ts)`` where ``ts`` is an exclusive window end,
so a feature stamped ``ts`` only describes trips before ``ts``. Training rows get
the latest feature at or before their own time through an exact, skew-proof
as-of join (:func:`tributary.operators.features.asof_join`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import ceil_to_grid, is_weekend, month_key
from tributary.operators.entitlements import extracts
from tributary.operators import layout
from tributary.operators.features import asof_join, keyed_lookup, windowed_features
from tributary.operators.merge import upsert
from tributary.operators.stats import column_summary, fixed_width_histogram, regression_aggs
from tributary.operators.widen import widen, widening_report
from tributary.session import materialize, work_dir
from tributary.sources.tables import table, table_path
from tributary.streaming.keyed import KeyedTable
from tributary.streaming.files import drain_foreach_batch, file_stream

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TRIP_COLS = ["trip_id", PICKUP, DROPOFF, "trip_distance", "fare_amount", "pickup_zip", "dropoff_zip"]
PICKUP_FEATURES = ["mean_fare_window_1h_pickup_zip", "count_trips_window_1h_pickup_zip"]
DROPOFF_FEATURES = ["count_trips_window_30m_dropoff_zip", "dropoff_is_weekend"]
SPLIT = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "taxi_trips")


# ---------------------------------------------------------------- profiling


def taxi_column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, NULLs, distinct values, range, mean and spread of every numeric trip column."""
    return column_summary(_trips(spark, root), ["trip_distance", "fare_amount", "pickup_zip", "dropoff_zip"])


def taxi_fare_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Trips per five-dollar fare bin, with overflow (>= 100) and negative bins."""
    return fixed_width_histogram(spark, _trips(spark, root), "fare_amount", 5.0, 20)


def taxi_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 10% Bernoulli sample (seed 7) of January 2024 pickups."""
    jan = _trips(spark, root).where(
        (F.col(PICKUP) >= F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))) & (F.col(PICKUP) < F.lit(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)))
    )
    return jan.sample(withReplacement=False, fraction=0.1, seed=7)


# ---------------------------------------------------------------- feature tables


def pickup_features(trips: DataFrame, with_max: bool = False) -> DataFrame:
    """Mean fare and trip count per pickup zip over 1-hour windows sliding every 15 minutes."""
    aggs = {
        "mean_fare_window_1h_pickup_zip": F.avg("fare_amount").cast("float"),
        "count_trips_window_1h_pickup_zip": F.count(F.lit(1)).cast("int"),
    }
    if with_max:
        aggs["max_fare_window_1h_pickup_zip"] = F.max("fare_amount").cast("float")
    return windowed_features(trips, "pickup_zip", PICKUP, "1 hour", "15 minutes", aggs)


def dropoff_features(trips: DataFrame) -> DataFrame:
    """Trip count per drop-off zip over 30-minute windows, and whether the window end is a
    New York weekend."""
    f = windowed_features(
        trips, "dropoff_zip", DROPOFF, "30 minutes", None,
        {"count_trips_window_30m_dropoff_zip": F.count(F.lit(1)).cast("int")},
    )
    return f.withColumn("dropoff_is_weekend", is_weekend("ts", "America/New_York"))


def _write_features(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def taxi_pickup_features(spark: SparkSession, root: str) -> DataFrame:
    """The pickup feature table, written keyed by (zip, ts)."""
    return _write_features(spark, pickup_features(_trips(spark, root)), "taxi_pickup_features")


def taxi_dropoff_features(spark: SparkSession, root: str) -> DataFrame:
    """The drop-off feature table, written keyed by (zip, ts)."""
    return _write_features(spark, dropoff_features(_trips(spark, root)), "taxi_dropoff_features")


def taxi_feature_table_merge(spark: SparkSession, root: str) -> DataFrame:
    """January features written first, then February features with a new max-fare column
    merged in by (zip, ts), letting the table schema grow."""
    trips = _trips(spark, root)
    cut = F.lit(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    first = _write_features(spark, pickup_features(trips.where(F.col(PICKUP) < cut)), "taxi_features_v1")
    second = pickup_features(trips.where(F.col(PICKUP) >= cut), with_max=True)
    merged = upsert(first, second, ["zip", "ts"], evolve=True).table
    return _write_features(spark, merged, "taxi_features_v2")


def taxi_bucket_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Pickup features by exact match on the pickup time rounded up to the quarter hour."""
    trips = _trips(spark, root).distinct()
    feats = pickup_features(_trips(spark, root))
    keyed = trips.select("trip_id", "pickup_zip", ceil_to_grid(PICKUP, 15).alias("pickup_ts_ceil"))
    j = keyed.join(
        feats,
        (keyed.pickup_zip == feats.zip) & (keyed.pickup_ts_ceil == feats.ts),
        "left",
    )
    return j.select("trip_id", "pickup_ts_ceil", *PICKUP_FEATURES)


def training_set(trips: DataFrame, pickup: DataFrame, dropoff: DataFrame) -> DataFrame:
    """Each trip with the latest pickup and drop-off features known at its own times."""
    t = trips.select("trip_id", PICKUP, DROPOFF, "trip_distance", "pickup_zip", "dropoff_zip", "fare_amount")
    with_pickup = asof_join(t, pickup, "pickup_zip", PICKUP, "zip", "ts", PICKUP_FEATURES)
    both = asof_join(with_pickup, dropoff, "dropoff_zip", DROPOFF, "zip", "ts", DROPOFF_FEATURES)
    return both.select(
        "trip_id", PICKUP, "trip_distance", "pickup_zip", "dropoff_zip",
        *PICKUP_FEATURES, *DROPOFF_FEATURES, "fare_amount",
    )


def taxi_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips with point-in-time pickup and drop-off features and the fare label."""
    trips = _trips(spark, root)
    return training_set(trips.distinct(), pickup_features(trips), dropoff_features(trips))


# ---------------------------------------------------------------- models

FEATURE_COLS = ["trip_distance", "pickup_zip", "dropoff_zip", *PICKUP_FEATURES, *DROPOFF_FEATURES]


def _model_input(df: DataFrame) -> DataFrame:
    # Trees split on thresholds, so a sentinel below every real value stands for NULL.
    return df.select(
        "*", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"__f_{c}") for c in FEATURE_COLS]
    )


def _fit_and_predict(spark: SparkSession, root: str, regressor, name: str) -> DataFrame:
    ts = taxi_training_set(spark, root)
    base = work_dir(spark, name)
    ts.write.mode("overwrite").parquet(f"{base}/training_set")
    ts = spark.read.parquet(f"{base}/training_set")
    train = ts.where((F.col(PICKUP) < F.lit(SPLIT)) & (F.col("fare_amount") >= 0))
    assembler = VectorAssembler(inputCols=[f"__f_{c}" for c in FEATURE_COLS], outputCol="features")
    model = Pipeline(stages=[assembler, regressor]).fit(_model_input(train))
    model.write().overwrite().save(f"{base}/model")
    later = ts.where(F.col(PICKUP) >= F.lit(SPLIT))
    scored = PipelineModel.load(f"{base}/model").transform(_model_input(later))
    return scored.select("trip_id", F.col("prediction").cast("double"))


def taxi_fare_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees (depth 5, 100 rounds) on the training set; predictions from 2024-02-15."""
    gbt = GBTRegressor(featuresCol="features", labelCol="fare_amount", maxDepth=5, maxIter=100, seed=42)
    return _fit_and_predict(spark, root, gbt, "taxi_fare_gbt")


def taxi_fare_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (50 trees, depth 10) on the training set; predictions from 2024-02-15."""
    rf = RandomForestRegressor(featuresCol="features", labelCol="fare_amount", numTrees=50, maxDepth=10, seed=42)
    return _fit_and_predict(spark, root, rf, "taxi_fare_forest")


class FeatureLookupModel:
    """A scoring function that fetches its own point-in-time features by key and time.

    Callers pass trip columns only; ``score`` joins the stored feature tables as of
    each trip's times and applies the formula.
    """

    def __init__(self, pickup: DataFrame, dropoff: DataFrame, formula):
        self.pickup = pickup
        self.dropoff = dropoff
        self.formula = formula

    def score(self, trips: DataFrame) -> DataFrame:
        feats = training_set(trips, self.pickup, self.dropoff)
        return feats.withColumn("prediction", self.formula())


def linear_fare() -> Column:
    """Stand-in fare model: 2.5 + 2.4 per mile + 5% of the zip's recent mean fare."""
    return (
        F.lit(2.5)
        + F.lit(2.4) * F.col("trip_distance")
        + F.lit(0.05) * F.coalesce(F.col("mean_fare_window_1h_pickup_zip").cast("double"), F.lit(0.0))
    )


def fare_band(pred: Column) -> Column:
    return F.when(pred < 10, "below 10").when(pred < 20, "below 20").otherwise("20 or more")


def _scored(spark: SparkSession, root: str) -> DataFrame:
    trips = _trips(spark, root)
    model = FeatureLookupModel(pickup_features(trips), dropoff_features(trips), linear_fare)
    return model.score(trips.distinct())


def taxi_score_batch(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips scored by the feature-looking-up model, with fare bands."""
    s = _scored(spark, root)
    return s.select("trip_id", "prediction", fare_band(F.col("prediction")).alias("band"))


def taxi_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """n, MSE, RMSE and R^2 of the batch predictions against the fares."""
    s = _scored(spark, root)
    return s.agg(*regression_aggs("prediction", "fare_amount")).select("n", "mse", "rmse", "r2")


def taxi_regression_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics per UTC day and model from the inference log, written as a table."""
    log = _scored(spark, root).select(
        F.col(PICKUP).alias("timestamp"), F.lit("fare_v1").alias("model_id"), "prediction",
        F.col("fare_amount").alias("label"),
    )
    m = (
        log.groupBy(F.window("timestamp", "1 day").alias("w"), "model_id")
        .agg(*regression_aggs("prediction", "label"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "model_id",
            F.col("n").alias("count"), "mae", "mse", "rmse", "mape", "r2",
        )
    )
    return _write_features(spark, m, "taxi_regression_monitor")


# ---------------------------------------------------------------- streams


def taxi_feature_stream(spark: SparkSession, root: str) -> DataFrame:
    """Pickup features maintained from a trip stream by upserting each micro-batch.

    The windowed aggregate keeps per-(zip, window) state (no watermark: trips may arrive in any order), and each micro-batch's updated rows
    replace those stored under their keys.
    """
    trips = _trips(spark, root)
    feats = pickup_features(file_stream(spark, table_path(root, "taxi_trips"), trips.schema))
    base = work_dir(spark, "taxi_feature_stream")
    target = KeyedTable(spark, f"{base}/table", ["zip", "ts"])

    def replace(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*PICKUP_FEATURES), "_new")
        return rows.groupBy("zip", "ts").agg(newest.alias("f")).select("zip", "ts", "f.*")

    drain_foreach_batch(feats, lambda batch, batch_id: target.apply(batch, batch_id, replace), f"{base}/_checkpoint", output_mode="update")
    return target.read().select("zip", "ts", *PICKUP_FEATURES)


TAXI_ZIP_LIVE_TOTALS_SQL = """
SELECT pickup_zip, COUNT(*) AS trips, SUM(fare_amount) AS total_fare,
       SUM(fare_amount) / COUNT(*) AS mean_fare
FROM taxi_trips
GROUP BY pickup_zip
"""


def taxi_zip_live_totals(spark: SparkSession, root: str) -> DataFrame:
    """A SQL aggregate over the trip table read as a stream, kept complete.

    Each micro-batch emits the whole (zip-sized) result; it is written under its
    batch id and the last batch is the current answer.
    """
    trips = _trips(spark, root)
    stream = file_stream(spark, table_path(root, "taxi_trips"), trips.schema)
    view = f"taxi_trips_stream_{abs(hash(root)) % 10**8}"
    stream.createOrReplaceTempView(view)
    agg = spark.sql(TAXI_ZIP_LIVE_TOTALS_SQL.replace("FROM taxi_trips", f"FROM {view}"))
    base = work_dir(spark, "taxi_zip_live_totals")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/result/_batch={batch_id}")

    drain_foreach_batch(agg, write_batch, f"{base}/_checkpoint", output_mode="complete")
    res = spark.read.parquet(f"{base}/result")
    last = res.agg(F.max("_batch")).first()[0]
    return res.where(F.col("_batch") == last).drop("_batch")


# ---------------------------------------------------------------- layout


def taxi_cluster_by(spark: SparkSession, root: str) -> DataFrame:
    """Trips rewritten clustered by pickup zip, then pickup time."""
    trips = _trips(spark, root)
    n = max(4, layout.file_count(spark, trips))
    path = work_dir(spark, "taxi_clustered")
    layout.cluster_by(trips, ["pickup_zip", PICKUP], n).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*TRIP_COLS)


def taxi_zorder(spark: SparkSession, root: str) -> DataFrame:
    """Trips rewritten in Z-order of pickup and drop-off zip."""
    trips = _trips(spark, root)
    n = max(4, layout.file_count(spark, trips))
    path = work_dir(spark, "taxi_zorder")
    layout.zorder_by(trips, ["pickup_zip", "dropoff_zip"], n).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*TRIP_COLS)


# Range filters for the layout report: name -> (column, low, high), both ends inclusive.
LAYOUT_RANGES = {
    "zip_low": ("pickup_zip", 10001, 10010),
    "zip_high": ("pickup_zip", 10200, 10250),
    "fare_high": ("fare_amount", 50.0, 100.0),
}


def taxi_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Trips stored by pickup month, several files per month; one row per data file with
    its month, name, size, modification time and row count."""
    trips = _trips(spark, root).withColumn("pickup_month", month_key(PICKUP))
    n = max(4, layout.file_count(spark, trips))
    path = work_dir(spark, "taxi_by_month")
    trips.repartition(n).write.mode("overwrite").partitionBy("pickup_month").parquet(path)
    return layout.file_inventory(spark, path).drop("path")


def taxi_layout_report(spark: SparkSession, root: str) -> DataFrame:
    """Trips stored clustered by pickup zip; per file the range of zip, fare and pickup
    time, and which files each of the ``LAYOUT_RANGES`` filters must read."""
    trips = _trips(spark, root)
    n = max(4, layout.file_count(spark, trips))
    path = work_dir(spark, "taxi_layout")
    layout.cluster_by(trips, ["pickup_zip", PICKUP], n).write.mode("overwrite").parquet(path)
    report = layout.layout_report(spark, path, ["pickup_zip", "fare_amount", PICKUP], LAYOUT_RANGES)
    return report.withColumn("file", F.element_at(F.split("file", "/"), -1))


# ---------------------------------------------------------------- sharing


def taxi_share_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Trips stored by (pickup_month, pickup_zip); the extract reads only the partitions of
    (2024-01 AND zip 10001) OR 2024-02, and is written to its own folder."""
    trips = _trips(spark, root).withColumn("pickup_month", month_key(PICKUP))
    base = work_dir(spark, "taxi_share_partitions")
    # One partition's rows go to few tasks, more for a large one, so no task writes to every folder.
    dealt = trips.hint("rebalance", "pickup_month", "pickup_zip")
    dealt.write.mode("overwrite").partitionBy("pickup_month", "pickup_zip").parquet(f"{base}/table")
    stored = spark.read.schema(trips.schema).parquet(f"{base}/table")
    specs = [{"pickup_month": "2024-01", "pickup_zip": 10001}, {"pickup_month": "2024-02"}]
    extract = stored.where(partition_filter(specs))
    extract.write.mode("overwrite").parquet(f"{base}/extract")
    return spark.read.parquet(f"{base}/extract").select(*TRIP_COLS, "pickup_month")


def partition_filter(specs: list[dict]) -> Column:
    """AND of equalities within a spec, OR between specs (a partition-pruning predicate)."""
    out = F.lit(False)
    for spec in specs:
        c = F.lit(True)
        for k, v in spec.items():
            c = c & (F.col(k) == F.lit(v))
        out = out | c
    return out


# Recipient entitlements: inclusive pickup-zip ranges granted and revoked.
#: Pickup zips that recipients are granted, and that are taken away from them again.
ENTITLEMENTS = [("north", 10001, 10100, False), ("south", 10050, 10250, False), ("south", 10200, 10250, True)]


def share_by_recipient(spark: SparkSession, trips: DataFrame, grants: DataFrame) -> DataFrame:
    """Store the trips that each recipient may see by their pickup zip, one folder per recipient; the trips are read once."""
    path = work_dir(spark, "taxi_share_by_recipient")
    extracts(trips, "pickup_zip", grants).write.partitionBy("recipient").parquet(path)
    return spark.read.parquet(path).select("recipient", *TRIP_COLS)


def taxi_share_by_recipient(spark: SparkSession, root: str) -> DataFrame:
    """Per recipient, the trips of its granted, unrevoked zips."""
    grants = spark.createDataFrame(ENTITLEMENTS, "recipient string, low int, high int, revoked boolean")
    return share_by_recipient(spark, _trips(spark, root), grants)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

TAXI_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, COUNT(*) - COUNT({c}) AS nulls,
       COUNT(DISTINCT {c}) AS distinct, CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max,
       AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev FROM taxi_trips"""
    for c in ["trip_distance", "fare_amount", "pickup_zip", "dropoff_zip"]
)

TAXI_FARE_HISTOGRAM_SQL = """
WITH b AS (
  SELECT CASE WHEN fare_amount < 0 THEN -1 WHEN fare_amount >= 100 THEN 20
              ELSE CAST(floor(fare_amount / 5) AS INTEGER) END AS bin
  FROM taxi_trips WHERE fare_amount IS NOT NULL
), spine AS (SELECT CAST(range AS INTEGER) AS bin FROM range(-1, 21))
SELECT s.bin,
       CASE WHEN s.bin >= 0 THEN s.bin * 5.0 END::DOUBLE AS lower,
       CASE WHEN s.bin BETWEEN 0 AND 19 THEN (s.bin + 1) * 5.0 END::DOUBLE AS upper,
       COUNT(b.bin) AS trips
FROM spine s LEFT JOIN b ON s.bin = b.bin GROUP BY s.bin
"""

PICKUP_FEATURES_SQL = """
SELECT pickup_zip AS zip, ts,
       CAST(AVG(fare_amount) AS FLOAT) AS mean_fare_window_1h_pickup_zip,
       CAST(COUNT(*) AS INTEGER) AS count_trips_window_1h_pickup_zip
FROM (SELECT pickup_zip, fare_amount,
             time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) + to_minutes(15 * (k + 1)) AS ts
      FROM taxi_trips, range(4) r(k))
GROUP BY 1, 2
"""

DROPOFF_FEATURES_SQL = """
SELECT zip, ts, count_trips_window_30m_dropoff_zip,
       CASE WHEN dayofweek(timezone('America/New_York', ts)) IN (0, 6) THEN 1 ELSE 0 END AS dropoff_is_weekend
FROM (SELECT dropoff_zip AS zip,
             time_bucket(INTERVAL 30 MINUTE, tpep_dropoff_datetime) + INTERVAL 30 MINUTE AS ts,
             CAST(COUNT(*) AS INTEGER) AS count_trips_window_30m_dropoff_zip
      FROM taxi_trips GROUP BY 1, 2)
"""

TAXI_TRAINING_SET_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM taxi_trips),
     p AS ({PICKUP_FEATURES_SQL}),
     d AS ({DROPOFF_FEATURES_SQL}),
     tp AS (SELECT t.*, p.mean_fare_window_1h_pickup_zip, p.count_trips_window_1h_pickup_zip
            FROM t ASOF LEFT JOIN p ON t.pickup_zip = p.zip AND t.tpep_pickup_datetime >= p.ts)
SELECT tp.trip_id, tp.tpep_pickup_datetime, tp.trip_distance, tp.pickup_zip, tp.dropoff_zip,
       tp.mean_fare_window_1h_pickup_zip, tp.count_trips_window_1h_pickup_zip,
       d.count_trips_window_30m_dropoff_zip, d.dropoff_is_weekend, tp.fare_amount
FROM tp ASOF LEFT JOIN d ON tp.dropoff_zip = d.zip AND tp.tpep_dropoff_datetime >= d.ts
"""

TAXI_BUCKET_LOOKUP_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM taxi_trips),
     p AS ({PICKUP_FEATURES_SQL}),
     k AS (SELECT trip_id, pickup_zip,
                  CASE WHEN tpep_pickup_datetime = time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime)
                       THEN tpep_pickup_datetime
                       ELSE time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) + INTERVAL 15 MINUTE END
                  AS pickup_ts_ceil
           FROM t)
SELECT k.trip_id, k.pickup_ts_ceil, p.mean_fare_window_1h_pickup_zip, p.count_trips_window_1h_pickup_zip
FROM k LEFT JOIN p ON k.pickup_zip = p.zip AND k.pickup_ts_ceil = p.ts
"""

_SCORED_SQL = f"""
SELECT trip_id, tpep_pickup_datetime, fare_amount,
       2.5 + 2.4 * trip_distance + 0.05 * COALESCE(CAST(mean_fare_window_1h_pickup_zip AS DOUBLE), 0) AS prediction
FROM ({TAXI_TRAINING_SET_SQL})
"""

TAXI_SCORE_BATCH_SQL = f"""
SELECT trip_id, prediction,
       CASE WHEN prediction < 10 THEN 'below 10' WHEN prediction < 20 THEN 'below 20' ELSE '20 or more' END AS band
FROM ({_SCORED_SQL})
"""

TAXI_REGRESSION_METRICS_SQL = f"""
WITH s AS ({_SCORED_SQL}), m AS (SELECT AVG(fare_amount) AS mu FROM s)
SELECT COUNT(*) AS n, AVG(power(prediction - fare_amount, 2)) AS mse,
       sqrt(AVG(power(prediction - fare_amount, 2))) AS rmse,
       CASE WHEN SUM(power(fare_amount - mu, 2)) <> 0
            THEN 1 - SUM(power(prediction - fare_amount, 2)) / SUM(power(fare_amount - mu, 2)) END AS r2
FROM s, m
"""

TAXI_SHARE_BY_RECIPIENT_SQL = """
SELECT 'north' AS recipient, * FROM taxi_trips WHERE pickup_zip BETWEEN 10001 AND 10100
UNION ALL
SELECT 'south' AS recipient, * FROM taxi_trips
WHERE pickup_zip BETWEEN 10050 AND 10250 AND NOT pickup_zip BETWEEN 10200 AND 10250
"""

TAXI_SHARE_PARTITIONS_SQL = """
SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM taxi_trips
WHERE (strftime(tpep_pickup_datetime, '%Y-%m') = '2024-01' AND pickup_zip = 10001)
   OR strftime(tpep_pickup_datetime, '%Y-%m') = '2024-02'
"""

TAXI_REWRITE_SQL = "SELECT * FROM taxi_trips"


# ---------------------------------------------------------------- daily rollup

TAXI_ZONE_DAILY_SQL = """
SELECT pickup_zip, CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS trips, sum(fare_amount) AS fare_sum, sum(fare_amount) / count(*) AS fare_mean
FROM taxi_trips GROUP BY ALL
"""


def zone_daily(trips: DataFrame) -> DataFrame:
    """Trips, fares and mean fare per pickup zip and UTC day."""
    total = F.sum("fare_amount")
    return trips.groupBy("pickup_zip", F.to_date(PICKUP).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), total.alias("fare_sum"), (total / F.count(F.lit(1))).alias("fare_mean")
    )


def taxi_zone_daily(spark: SparkSession, root: str) -> DataFrame:
    return zone_daily(_trips(spark, root))


# ---------------------------------------------------------------- routes

ROUTE = ["pickup_zip", "dropoff_zip"]
ROUTE_FEATURES = ["route_trips", "route_mean_fare", "route_mean_distance"]

TAXI_ROUTE_TRAINING_SET_SQL = """
WITH t AS (SELECT DISTINCT * FROM taxi_trips),
f AS (SELECT pickup_zip, dropoff_zip, count(*) AS route_trips, avg(fare_amount) AS route_mean_fare, avg(trip_distance) AS route_mean_distance
      FROM t WHERE tpep_pickup_datetime < TIMESTAMPTZ '2024-02-01 00:00:00+00' AND dropoff_zip IS NOT NULL GROUP BY ALL)
SELECT trip_id, pickup_zip, dropoff_zip, trip_distance, route_trips, route_mean_fare, route_mean_distance, fare_amount
FROM t LEFT JOIN f USING (pickup_zip, dropoff_zip) WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""


def route_features(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per direction of travel between two zips."""
    return trips.where(F.col("dropoff_zip").isNotNull()).groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("route_trips"), F.avg("fare_amount").alias("route_mean_fare"), F.avg("trip_distance").alias("route_mean_distance")
    )


def taxi_route_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Trips from February 2024 on with what was known of their route before, and their fare as label."""
    trips, start = _trips(spark, root), F.lit(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    features = _write_features(spark, route_features(trips.where(F.col(PICKUP) < start).dropDuplicates()), "taxi_route_features")
    later = trips.where(F.col(PICKUP) >= start).dropDuplicates()
    return keyed_lookup(later, features, ROUTE, ROUTE_FEATURES).select("trip_id", *ROUTE, "trip_distance", *ROUTE_FEATURES, "fare_amount")


# ---------------------------------------------------------------- column types

TYPE_CHANGES = {"pickup_zip": "BIGINT", "dropoff_zip": "DOUBLE", "trip_id": "INT", "fare_amount": "FLOAT", DROPOFF: "DATE"}

TAXI_WIDEN_TYPES_SQL = """
SELECT 'pickup_zip' AS column_name, 'BIGINT' AS new_type, true AS accepted, CAST(0 AS BIGINT) AS lossy_rows
UNION ALL SELECT 'dropoff_zip', 'DOUBLE', true, 0
UNION ALL SELECT 'trip_id', 'INT', false, count_if(trip_id NOT BETWEEN -2147483648 AND 2147483647) FROM taxi_trips
UNION ALL SELECT 'fare_amount', 'FLOAT', false, count_if(CAST(CAST(fare_amount AS FLOAT) AS DOUBLE) <> fare_amount) FROM taxi_trips
UNION ALL SELECT 'tpep_dropoff_datetime', 'DATE', false, count_if(date_trunc('day', tpep_dropoff_datetime) <> tpep_dropoff_datetime) FROM taxi_trips
"""


def taxi_widen_types(spark: SparkSession, root: str) -> DataFrame:
    """Store the trips with the type changes that can't lose anything, and report on all that were asked for."""
    trips = _trips(spark, root)
    materialize(spark, widen(trips, TYPE_CHANGES), "taxi_widened")
    return widening_report(trips, TYPE_CHANGES)


# ---------------------------------------------------------------- demand forecast


def forecast_demand(trips: DataFrame, start: dt.date, days: int = 7, half_life: float = 28.0) -> DataFrame:
    """Expected pickups per zip on each of ``days`` days from ``start`` on, from the trips before it.

    A zip's daily mean, in which a day counts half as much as one ``half_life`` days later, times how busy that weekday is over all zips. Days without a trip count as 0.
    """
    first = F.lit(start)
    counts = trips.groupBy("pickup_zip", F.to_date("tpep_pickup_datetime").alias("day")).agg(F.count(F.lit(1)).alias("trips")).where(F.col("day") < first)
    weight = F.pow(F.lit(0.5), F.date_diff(first, "day") / half_life)
    calendar = counts.agg(F.min("day").alias("oldest")).where("oldest IS NOT NULL").select(F.explode(F.sequence("oldest", F.date_sub(first, 1))).alias("day"))
    daily = calendar.join(counts.groupBy("day").agg(F.sum("trips").alias("trips")), "day", "left")
    weekdays = daily.groupBy(F.weekday("day").alias("weekday")).agg(F.sum(weight).alias("weight"), F.sum(weight * F.coalesce("trips", F.lit(0))).alias("trips"))
    week = weekdays.agg(F.sum("weight").alias("weight"), F.sum("trips").alias("trips"), F.map_from_entries(F.collect_list(F.struct("weekday", F.col("trips") / F.col("weight")))).alias("mean"))
    week = week.select(F.struct("*")).scalar()  # one row with seven means
    zips = counts.groupBy("pickup_zip").agg(F.sum(weight * F.col("trips")).alias("trips")).withColumn("week", week)
    ahead = zips.select("*", F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("day"))
    mean = F.col("week.trips") / F.col("week.weight")
    busy = F.coalesce(F.try_element_at("week.mean", F.weekday("day")) / mean, F.lit(1.0))
    return ahead.select("pickup_zip", "day", (F.col("trips") / F.col("week.weight") * busy).alias("trips_forecast"))


def taxi_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per zip and day in the last week of February 2024, from the trips before it."""
    start = dt.date(2024, 2, 23)
    trips = table(spark, root, "taxi_trips").where(F.col("tpep_pickup_datetime") < F.lit(start).cast("timestamp"))
    return forecast_demand(trips.select("trip_id", "pickup_zip", "tpep_pickup_datetime").dropDuplicates(["trip_id"]), start)


# ---------------------------------------------------------------- reference SQL of merged features and the error monitor

TAXI_FEATURE_TABLE_MERGE_SQL = """
WITH w AS (SELECT pickup_zip AS zip, fare_amount, tpep_pickup_datetime >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AS later,
                  time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) + to_minutes(15 * (k + 1)) AS ts FROM taxi_trips, range(4) r(k)),
f AS (SELECT zip, ts, later, CAST(avg(fare_amount) AS FLOAT) AS mean_fare_window_1h_pickup_zip, CAST(count(*) AS INTEGER) AS count_trips_window_1h_pickup_zip,
             CAST(max(fare_amount) FILTER (WHERE later) AS FLOAT) AS max_fare_window_1h_pickup_zip FROM w GROUP BY ALL)
SELECT * EXCLUDE (later) FROM f QUALIFY row_number() OVER (PARTITION BY zip, ts ORDER BY later DESC) = 1
"""

TAXI_REGRESSION_MONITOR_SQL = f"""
WITH s AS (SELECT time_bucket(INTERVAL 1 DAY, t.tpep_pickup_datetime) AS window_start, s.prediction AS p, s.fare_amount AS y
           FROM ({_SCORED_SQL}) AS s JOIN (SELECT DISTINCT trip_id, tpep_pickup_datetime FROM taxi_trips) AS t USING (trip_id)),
m AS (SELECT *, avg(y) OVER (PARTITION BY window_start) AS mu FROM s)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, 'fare_v1' AS model_id, count(*) AS count, avg(abs(p - y)) AS mae, avg((p - y) ** 2) AS mse,
       sqrt(avg((p - y) ** 2)) AS rmse, avg(abs(p - y) / abs(y)) FILTER (WHERE y <> 0) AS mape,
       CASE WHEN sum((y - mu) ** 2) <> 0 THEN 1 - sum((p - y) ** 2) / sum((y - mu) ** 2) END AS r2
FROM m GROUP BY window_start
"""
