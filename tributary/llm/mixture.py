"""Mix sources to target weights, with a bound on how often any source repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.session import materialize

CELLS = 12  # bits of a row's draw: a source's sizes are summed in 4096 cells


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(spark: SparkSession, sources: DataFrame, share: float, epochs: float) -> DataFrame:
    """Add ``target`` to sources of known ``size`` and ``weight``: their part of ``share`` times all sizes.

    Water-filling: each source gets its weight's part, is clamped at ``epochs`` times its size, and what it can't take is shared
    among the others in proportion to their weights, until none is above. A source of NULL or negative weight counts as of weight 0.
    """
    sources = sources.withColumn("weight", F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)))
    sources = materialize(spark, sources.withColumn("most", epochs * F.col("size")), "sources")
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    level, before = 0.0, -1.0  # words per unit of weight
    while level > before:
        full = F.col("most") <= level * F.col("weight")
        taken, weight = sources.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, max(level, (total - taken) / weight) if weight else float("inf")
        if not weight:
            break
    filled = F.least("most", level * F.col("weight")) if level < float("inf") else F.when(F.col("weight") > 0, F.col("most")).otherwise(0.0)
    return sources.withColumn("target", filled).drop("most")


def repetitions(spark: SparkSession, documents: DataFrame, weights: DataFrame, share: float, epochs: float, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """How often a mix takes each document.

    ``weights`` has ``source`` and ``weight``; sources that it lacks get nothing, and NULL is a source like any other.
    Returns a table of one row per document (``id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``times``) and
    the plan behind it, one row per source, for :func:`mixed`.

    Every document of a source is taken as many whole times as its target holds the source, and those with the lowest seeded draws once
    more, up to the draw at which the sizes come nearest to the target. Sizes are summed by source and 4096 ranges of the draw first, so only
    the one range in which the limit falls is put in order. Reruns agree; exact copies of a row share their draw and fate.
    Texts without words have size 0. An empty table gives empty tables.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), _draw(id_column, text_column, seed).alias("draw"))
    sized = materialize(spark, rows.withColumn("cell", F.shiftrightunsigned("draw", 63 - CELLS)), "sizes")
    cells = materialize(spark, sized.groupBy("source", "cell").agg(F.sum("size").alias("size")), "cells")
    sizes = cells.groupBy("source").agg(F.sum("size").alias("size"))
    known = weights.groupBy(F.col("source").alias("__source")).agg(F.sum("weight").alias("weight"))
    plan = targets(spark, sizes.join(known, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source"), share, epochs)
    plan = plan.withColumn("whole", F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)).withColumn("rest", F.col("target") - F.col("whole") * F.col("size"))

    def planned(frame: DataFrame, *columns: str) -> DataFrame:
        side = plan.select(F.col("source").alias("__source"), *columns)
        return frame.join(side, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")

    before = F.sum("size").over(Window.partitionBy("source").orderBy("cell")) - F.col("size")
    limits = planned(cells, "rest").withColumn("before", before).filter("before <= rest AND rest < before + size")
    limit = limits.select(F.col("source").alias("__source"), F.col("cell").alias("__cell"), (F.col("rest") - F.col("before")).alias("left"))
    inner = sized.join(limit, F.col("source").eqNullSafe(F.col("__source")) & (F.col("cell") == F.col("__cell")))
    draws = inner.groupBy("source", "draw").agg(F.sum("size").alias("size"), F.first("left").alias("left"))
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - F.col("size") / 2
    last = draws.withColumn("reached", reached).filter("reached <= left").groupBy("source").agg(F.max("draw").alias("upto"))
    # Where no draw of the limiting range is taken, the range below it is the last.
    last = limit.join(last, F.col("__source").eqNullSafe(F.col("source")), "left").select("__source", F.coalesce("upto", F.shiftleft("__cell", 63 - CELLS) - 1).alias("upto"))
    plan = plan.join(last, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
    plan = materialize(spark, plan.withColumn("upto", F.when(F.col("rest") > 0, F.col("upto"))), "mix")  # else texts without words come once more
    found = sized.join(plan.select(F.col("source").alias("__source"), F.col("size").alias("source_size"), "target", "whole", "rest", "upto"), F.col("source").eqNullSafe(F.col("__source")))
    return found.select("id", "source", "size", "source_size", "target", _times().alias("times")), plan


def _draw(id_column: str, text_column: str, seed: int) -> Column:
    """A seeded number from 0 to 2**63 - 1 for each document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 1)


def _times() -> Column:
    return (F.col("whole") + F.coalesce((F.col("draw") <= F.col("upto")), F.lit(False)).cast("long")).cast("long")


def mixed(documents: DataFrame, plan: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", seed: int = 0) -> DataFrame:
    """The mix itself: each document's row as many times as the plan takes it, columns as they are."""
    side = plan.select(F.col("source").alias("__source"), "whole", "upto").select(F.struct("*").alias("__plan"))
    chosen = documents.join(side, F.col(source_column).eqNullSafe(F.col("__plan.__source")))
    times = F.col("__plan.whole") + F.coalesce((_draw(id_column, text_column, seed) <= F.col("__plan.upto")), F.lit(False)).cast("long")
    return chosen.withColumn("__time", F.explode(F.sequence(F.lit(1), times.cast("int") + 1))).filter(F.col("__time") <= times).select(*[documents[c] for c in documents.columns])
