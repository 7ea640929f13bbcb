"""Tables that only grow: stored rows are never updated or deleted.

A load sorts incoming rows by what they would do to the table. New keys are appended, rows that are stored already are skipped, and rows
that would change a stored one are kept aside. A loader that was stopped can simply run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.merge import When, merge
from tributary.session import materialize


def compare(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``incoming`` with ``outcome``: ``appended`` if the key is new, ``unchanged`` if the stored row is equal in all columns (NULL equals NULL), else ``rejected``.

    Both sides hold one row per key; keys are not NULL.
    """
    values = [c for c in incoming.columns if c not in keys]
    before = stored.select(*keys, F.struct(F.lit(True).alias("stored"), *values).alias("__before"))
    same = F.struct(F.lit(True).alias("stored"), *values).eqNullSafe(F.col("__before"))
    outcome = F.when(F.col("__before").isNull(), "appended").when(same, "unchanged").otherwise("rejected")
    return incoming.join(before, list(keys), "left").select(*incoming.columns, outcome.alias("outcome"))


def append_new(spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str], quarantine: str) -> DataFrame:
    """Append the new rows of ``incoming`` to the table at ``path``, write those that would change a stored row to ``quarantine``; returns all with their outcome."""
    judged = materialize(spark, compare(spark.read.parquet(path), incoming, keys), "judged")
    judged.where("outcome = 'rejected'").drop("outcome").write.mode("append").parquet(quarantine)
    judged.where("outcome = 'appended'").drop("outcome").write.mode("append").parquet(path)
    return judged


def merge_append_only(stored: DataFrame, incoming: DataFrame, keys: Sequence[str], clauses: Sequence[When]) -> DataFrame:
    """A merge into an append-only table; clauses that update or delete stored rows are refused before anything runs."""
    refused = sorted({c.action for c in clauses} - {"insert", "ignore"})
    if refused:
        raise ValueError(f"the table is append-only: {' and '.join(refused)} refused")
    return merge(stored, incoming, keys, clauses).table
