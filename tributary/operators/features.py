"""Time-series features and point-in-time lookups.

``windowed_features`` aggregates per key over tumbling or sliding event-time
windows (Spark's ``window`` expands a row into its windows; the group-by is
partially aggregated, so a hot key costs one row per window and task before the
shuffle).

``asof_join`` attaches to every left row the right row of the same key with the
greatest time at or before the left row's time. It is exact and skew-proof:

1. Both sides are cut into (key, time bucket) groups. A sort-based window over the
   union of both sides finds the latest right row within the left row's own bucket.
   A hot key is spread over as many tasks as it has buckets.
2. Left rows whose bucket holds no earlier right row take the last right row of the
   nearest earlier bucket. That comes from a per-(key, bucket) summary (one row per
   bucket), carried forward by a window over buckets per key, whose size is the number
   of buckets of a key, not its rows, and joined back once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def windowed_features(
    df: DataFrame,
    key: str,
    time_col: str,
    duration: str,
    slide: str | None,
    aggs: dict[str, Column],
    key_alias: str = "zip",
    ts_alias: str = "ts",
) -> DataFrame:
    """One row per (key, window) holding at least one row, stamped with the window end.

    Windows are aligned to the epoch (so to UTC quarter or half hours), start
    inclusive and end exclusive.
    """
    win = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    return (
        df.groupBy(F.col(key).alias(key_alias), win.alias("__w"))
        .agg(*[c.alias(n) for n, c in aggs.items()])
        .select(key_alias, F.col("__w.end").alias(ts_alias), *aggs.keys())
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_time: str,
    right_key: str,
    right_time: str,
    right_cols: Sequence[str],
    bucket: str = "15 minutes",
) -> DataFrame:
    """Left rows with ``right_cols`` of the latest right row of the same key at or before
    the left row's time; NULLs when there is none. A NULL key matches nothing.

    ``right`` must hold one row per (key, time). Every left row comes out exactly
    once. ``bucket`` bounds the rows one task sorts for a hot key; the carry-forward
    step costs one row per bucket a key occupies.
    """
    bucket_us = _duration_micros(bucket)
    payload = F.struct(F.col(right_time).alias("__rt"), *[F.col(c) for c in right_cols])
    lcols = left.columns

    def bkt(c: str) -> Column:
        return F.floor(F.unix_micros(F.col(c)) / F.lit(bucket_us)).cast("bigint")

    r_rows = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_key).alias("__k"),
        F.col(right_time).alias("__t"),
        F.lit(0).alias("__kind"),
        bkt(right_time).alias("__b"),
        payload.alias("__p"),
    )
    l_rows = left.select(
        F.col(left_key).alias("__k"),
        F.col(left_time).alias("__t"),
        F.lit(1).alias("__kind"),
        bkt(left_time).alias("__b"),
        F.struct(*[F.col(c) for c in lcols]).alias("__l"),
    )
    both = r_rows.unionByName(l_rows, allowMissingColumns=True)
    # Right rows sort before left rows at equal times: "at or before" includes equality.
    w = Window.partitionBy("__k", "__b").orderBy("__t", "__kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = both.withColumn("__hit", F.last("__p", ignorenulls=True).over(w)).where(F.col("__kind") == 1)

    # The last right row before each bucket. Rows without a key or time find none, as NULL joins nothing.
    last = F.max_by("__p", F.when(F.col("__kind") == 0, F.col("__t")))
    wb = Window.partitionBy("__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.where(F.col("__k").isNotNull() & F.col("__b").isNotNull())
        .groupBy("__k", "__b")
        .agg(last.alias("__last"))
        .select("__k", "__b", F.last("__last", ignorenulls=True).over(wb).alias("__prev"))
    )
    found = rows.select("__k", "__b", "__l", "__hit").join(carried, ["__k", "__b"], "left").select("__l", F.coalesce("__hit", "__prev").alias("__m"))
    return found.select(*[F.col(f"__l.{c}").alias(c) for c in lcols], *[F.col(f"__m.{c}").alias(c) for c in right_cols])


def _duration_micros(text: str) -> int:
    n, unit = text.split()
    scale = {"minute": 60, "minutes": 60, "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}[unit]
    return int(n) * scale * 1_000_000


def keyed_lookup(left: DataFrame, features: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``left`` with feature ``columns`` of the row that has equal ``keys``, one or several; NULLs where there is none.

    ``features`` must hold one row per key. A NULL in any key matches nothing.
    """
    return left.join(features.select(*keys, *columns), list(keys), "left")
