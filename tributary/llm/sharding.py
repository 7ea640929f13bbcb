"""Assign records to weighted shards by rendezvous hashing, and number the records of each shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.session import materialize

CELL_ROWS = 50_000  # rows that a task numbers at a time, about


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, in which a key scores highest; a shard gets rows in proportion to its weight.

    Every shard draws a number from 0 to 1 for the key by a hash of both and scores its weight over the draw's negative logarithm. A key moves
    only if its own shard loses weight or another gains some, so a new shard takes rows only into itself. The
    key and the weights alone decide; NULL is a key like any other, and its rows share a shard.
    """
    draw = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(1 << 53)
    scores = F.transform(F.array(*[F.lit(float(w)) for w in weights]), lambda weight, shard: F.struct((-weight / F.ln(draw(shard))).alias("score"), shard.alias("shard")))
    return F.array_max(scores)["shard"]


def numbered(spark: SparkSession, records: DataFrame, shard_column: str, key_column: str, slot_column: str = "slot") -> DataFrame:
    """Add a gapless number from 0 to the records of each shard, in the order of a hash of their key.

    A shard is counted in cells of about 50,000 records each, however many it has, so no task orders a whole shard. Records that
    share a key get numbers of their own. A column named as the new one is replaced.
    """
    count = records.count()
    cells = max(1, count // CELL_ROWS)
    place = F.shiftrightunsigned(F.xxhash64(F.lit("slot"), F.col(key_column)), 1)
    rows = records.drop(slot_column).withColumn("__place", place).withColumn("__cell", F.floor(F.col("__place") / float(1 << 63) * cells))
    sizes = rows.groupBy(shard_column, "__cell").agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(shard_column).orderBy("__cell")) - F.col("__n")
    starts = materialize(spark, sizes.select(F.col(shard_column).alias("__shard"), F.col("__cell").alias("__of"), before.alias("__before")), "slots")
    inside = F.row_number().over(Window.partitionBy(shard_column, "__cell").orderBy("__place", key_column)) - 1
    found = rows.withColumn("__inside", inside).join(starts, F.col(shard_column).eqNullSafe(F.col("__shard")) & (F.col("__cell") == F.col("__of")))
    return found.withColumn(slot_column, F.col("__before") + F.col("__inside")).drop("__place", "__cell", "__inside", "__shard", "__of", "__before")


def write_shards(records: DataFrame, path: str, shard_column: str = "shard", files: int = 1) -> None:
    """Store records as one folder per shard, each in up to ``files`` files."""
    spread = F.pmod(F.xxhash64(*records.columns), F.lit(files))
    records.repartition(shard_column, spread).write.partitionBy(shard_column).parquet(path)
