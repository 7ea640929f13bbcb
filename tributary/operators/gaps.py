"""Repairing invalid values from their valid neighbours along a time order.

``fill_from_neighbours`` replaces each invalid value of a series by a blend of the
nearest valid value before it and the nearest valid value after it within the
same key. Like :func:`tributary.operators.features.asof_join` it never sorts a
whole key in one task:

1. Rows are cut into (key, time bucket) groups and one sort-based window per group
   finds the neighbours inside the bucket, for every column at once.
2. A per-(key, bucket) summary (last and first valid value of each column, one row
   per bucket) is scanned per key to give each bucket the last valid value of the
   buckets before it and the first valid value of the buckets after it.
3. The summary is joined back on (key, bucket), the partitioning step 1 already
   produced, so the large side is not shuffled again.

A hot key is spread over as many tasks as it has buckets; rows without a time sort
after all others (their bucket is the last one).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LAST_BUCKET = 2**62


def fill_from_neighbours(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_col: str,
    value_cols: Sequence[str],
    is_valid: Callable[[Column], Column],
    is_broken: Callable[[Column], Column],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Rows of ``df`` with each broken value replaced by the mean of its nearest valid
    earlier and later values of the same key (order: ``time_col`` then ``tie_col``,
    missing times last); with one neighbour, that neighbour; with none, NULL.

    Values that are neither valid nor broken (for example NULLs) stay as they are.
    A NULL key is a key of its own.
    """
    us = bucket_seconds * 1_000_000
    b = F.coalesce(F.floor(F.unix_micros(F.col(time_col)) / F.lit(us)).cast("bigint"), F.lit(_LAST_BUCKET))
    base = df.withColumn("__b", b)
    for c in value_cols:
        base = base.withColumn(f"__v_{c}", F.when(is_valid(F.col(c)), F.col(c)))
    rows = base

    order = [F.col(time_col).asc_nulls_last(), F.col(tie_col).asc_nulls_last()]
    before = Window.partitionBy(key, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key, "__b").orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    for c in value_cols:
        rows = rows.withColumn(f"__p_{c}", F.last(f"__v_{c}", ignorenulls=True).over(before))
        rows = rows.withColumn(f"__n_{c}", F.first(f"__v_{c}", ignorenulls=True).over(after))

    # One row per (key, bucket): its first and last valid value of each column.
    pos = F.struct(F.col(time_col).isNull(), F.col(time_col), F.col(tie_col).isNull(), F.col(tie_col))
    summary_aggs = []
    for c in value_cols:
        ok = F.col(f"__v_{c}").isNotNull()
        summary_aggs.append(F.max_by(F.when(ok, F.col(c)), F.when(ok, pos)).alias(f"__last_{c}"))
        summary_aggs.append(F.min_by(F.when(ok, F.col(c)), F.when(ok, pos)).alias(f"__first_{c}"))
    summary = base.groupBy(key, "__b").agg(*summary_aggs)
    prior = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy("__b").rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(
        F.col(key).alias("__k"),
        F.col("__b").alias("__kb"),
        *[F.last(f"__last_{c}", ignorenulls=True).over(prior).alias(f"__cp_{c}") for c in value_cols],
        *[F.first(f"__first_{c}", ignorenulls=True).over(later).alias(f"__cn_{c}") for c in value_cols],
    )

    joined = rows.join(carry, F.col(key).eqNullSafe(F.col("__k")) & (F.col("__b") == F.col("__kb")), "left")
    out = []
    for c in df.columns:
        if c not in value_cols:
            out.append(F.col(c))
            continue
        p = F.coalesce(F.col(f"__p_{c}"), F.col(f"__cp_{c}"))
        n = F.coalesce(F.col(f"__n_{c}"), F.col(f"__cn_{c}"))
        blended = F.when(p.isNotNull() & n.isNotNull(), (p + n) / 2).otherwise(F.coalesce(p, n))
        out.append(F.when(is_broken(F.col(c)), blended).otherwise(F.col(c)).alias(c))
    return joined.select(*out)
