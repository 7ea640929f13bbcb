"""Counts per time window that are published once a window closes, with late events set aside instead of lost.

Whether an event is late depends on its own times alone: it arrived when its window was already published. So the result is the same however
the stream is cut into micro-batches and wherever it stops and starts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.streaming.files import drain_foreach_batch
from tributary.streaming.keyed import KeyedTable


def count_and_set_aside(spark: SparkSession, events: DataFrame, keys: Sequence[str], path: str, window: str = "1 hour", grace: str = "1 hour", event_time: str = "event_time", arrival_time: str = "arrival_time", buckets: int = 16) -> None:
    """Follow ``events``, a stream with event and arrival times, until all that is there has been read.

    Under ``path`` it keeps ``counts``, a :class:`KeyedTable`; ``late``, every late event in full; ``progress``, the rows read per micro-batch; and
    the checkpoint from which the next run goes on. See :func:`corrections` and :func:`late_events`.
    """
    counts = _counts(spark, path, keys, buckets)
    closes = F.window(event_time, window)["end"] + F.expr(f"INTERVAL {grace}")

    def follow(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_late", F.col(arrival_time) >= closes).persist()
        batch.where("_late").drop("_late").write.mode("overwrite").parquet(f"{path}/late/_batch={batch_id}")
        late = F.col("_late")
        found = batch.groupBy(F.window(event_time, window)["start"].alias("window_start"), *keys).agg(
            F.count_if(~late).alias("published"), F.count_if(late).alias("late"), F.max(F.when(late, F.col(arrival_time))).alias("last_late_arrival")
        )
        batch.agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.mode("overwrite").parquet(f"{path}/progress/_batch={batch_id}")
        counts.apply(found, batch_id, lambda rows: rows.groupBy("window_start", *keys).agg(F.sum("published").alias("published"), F.sum("late").alias("late"), F.max("last_late_arrival").alias("last_late_arrival")))
        batch.unpersist()

    drain_foreach_batch(events, follow, f"{path}/_checkpoint")


def _counts(spark: SparkSession, path: str, keys: Sequence[str], buckets: int) -> KeyedTable:
    return KeyedTable(spark, f"{path}/counts", ["window_start", *keys], buckets)


def corrections(spark: SparkSession, path: str, keys: Sequence[str], window: str = "1 hour") -> DataFrame | None:
    """Per window and key: the events ``published`` when it closed, those that came ``late``, their ``total``, and when the last late one arrived. None before any event."""
    rows = _counts(spark, path, keys, 1).read()
    if rows is None:
        return None
    end = (F.col("window_start") + F.expr(f"INTERVAL {window}")).alias("window_end")
    return rows.select("window_start", end, *keys, "published", "late", (F.col("published") + F.col("late")).alias("total"), "last_late_arrival")


def late_events(spark: SparkSession, path: str) -> DataFrame:
    """The events that were set aside, and the micro-batch (``_batch``) that brought each."""
    return spark.read.parquet(f"{path}/late")


def progress(spark: SparkSession, path: str) -> DataFrame:
    """How many ``rows`` each micro-batch (``_batch``) read."""
    return spark.read.parquet(f"{path}/progress")
