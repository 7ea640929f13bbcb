"""Bring together rows that share a bucket, in bounded memory however many do."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of a bucket that a task holds together with as many others.
BLOCK_ROWS = 1 << 19


def sharing(rows: DataFrame, order: Sequence[Column | str], repeats: str | None = None) -> DataFrame:
    """Leave out rows that are alone in their ``bucket`` and add ``place``, a row's number in it, from 0.

    Of rows that follow each other in ``order`` with the same value of ``repeats``, only the first counts. A bucket is read as a stream; one row of it is held.
    """

    def share(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, 0  # the last row, whose successor isn't known yet, and its place
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch])
            bucket = table.column("bucket").to_numpy()
            if repeats:
                value = table.column(repeats).to_numpy()
                new = np.append(True, (bucket[1:] != bucket[:-1]) | (value[1:] != value[:-1]))
                table, bucket = table.filter(pa.array(new)), bucket[new]
            first = np.append(True, bucket[1:] != bucket[:-1])
            at = np.arange(len(bucket))
            place = at - np.maximum.accumulate(np.where(first, at, 0))
            place[bucket == bucket[0]] += before
            shared = (place > 0) | np.append(~first[1:], False)
            yield from table.append_column("place", pa.array(place)).slice(0, len(at) - 1).filter(pa.array(shared[:-1])).to_batches()
            held, before = table.slice(len(at) - 1).combine_chunks().to_batches()[0], int(place[-1])
        if before:
            yield held.append_column("place", pa.array([before]))

    dealt = rows.repartition("bucket").sortWithinPartitions("bucket", *order)
    return dealt.mapInArrow(share, T.StructType([*rows.schema.fields, T.StructField("place", T.LongType())]))


def meeting(shared: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Rows of :func:`sharing`, sorted by ``bucket`` so that any two that share one meet in a task.

    A bucket of more than ``BLOCK_ROWS`` rows is parted into blocks, and every two blocks become a bucket of their own; a row then comes as often as there
    are other blocks.
    """
    rows = shared.withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))
    large = rows.filter(F.col("place") >= BLOCK_ROWS).groupBy("bucket").agg(F.max("block").alias("last"))
    paired = rows.join(large, "bucket", "left").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("last", F.lit(0).cast("long")))))
    both = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    paired = paired.filter("last IS NULL OR other <> block").withColumn("bucket", F.when(F.col("last").isNull(), F.col("bucket")).otherwise(both))
    return paired.drop("place", "block", "last", "other").repartition("bucket").sortWithinPartitions("bucket", *order)
