"""Who may see which rows, from a table of granted and revoked ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1024  # into which the span of all ranges is cut


def allowed_ranges(grants: DataFrame) -> DataFrame:
    """Ranges that each recipient may see, without overlaps: ``recipient``, ``low``, ``high``, both ends included.

    ``grants`` has those columns, whole numbers, and ``revoked``: false grants a range, true takes it away, whatever else grants it.
    """
    given = F.when(F.col("revoked"), 0).otherwise(1)
    edge = lambda at, sign: F.struct(at.alias("at"), (given * sign).alias("granted"), ((1 - given) * sign).alias("taken"))
    edges = grants.where("low <= high").select("recipient", F.explode(F.array(edge(F.col("low").cast("long"), 1), edge(F.col("high").cast("long") + 1, -1))).alias("e"))
    sums = edges.groupBy("recipient", "e.at").agg(F.sum("e.granted").alias("granted"), F.sum("e.taken").alias("taken"))
    along = Window.partitionBy("recipient").orderBy("at")  # as many rows as the recipient has ranges
    running = sums.select("recipient", "at", F.sum("granted").over(along).alias("granted"), F.sum("taken").over(along).alias("taken"), F.lead("at").over(along).alias("next"))
    return running.where("granted > 0 AND taken = 0").select("recipient", F.col("at").alias("low"), (F.col("next") - 1).alias("high"))


def extracts(rows: DataFrame, column: str, grants: DataFrame) -> DataFrame:
    """``recipient`` and the row, for every recipient that may see it by the number in ``column``. Rows are read once for all recipients.

    Ranges are cut at the edges of grid cells, so rows find theirs by an equality join on the cell, whichever way Spark runs it.
    """
    ranges = allowed_ranges(grants)
    span = ranges.agg(F.min("low"), F.max("high")).first()
    width = max(1, ((span[1] or 0) - (span[0] or 0)) // CELLS + 1)
    cell = lambda value: F.floor(value / width)
    cut = ranges.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high"))))).select(F.struct("*").alias("__range"))
    value = F.col(column)
    found = rows.join(cut, (cell(value) == F.col("__range.cell")) & value.between(F.col("__range.low"), F.col("__range.high")))
    return found.select("__range.recipient", *[rows[c] for c in rows.columns])
