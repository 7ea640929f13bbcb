"""A keyed table that a stream keeps current, stored in hash buckets.

A micro-batch rewrites only the buckets that its keys fall into; the files of all others stay as they are. Each batch ends by writing a small index that says
which batch last wrote each bucket. Readers follow the newest index, so they never see half a batch, and a batch that runs again after it was
recorded changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """``buckets`` should be a few times the number of tasks that may write at once; it must not change during a table's life."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), list(keys), buckets

    def _names(self, folder: str, marked: bool = False) -> list[str]:
        """Names of the folders in a folder; with ``marked``, of those whose write was completed."""
        jvm = self.spark.sparkContext._jvm
        at = jvm.org.apache.hadoop.fs.Path(folder)
        fs = at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(at):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(at) if s.isDirectory()]
        return [n for n in names if not marked or fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS"))]

    def latest_batch(self) -> int | None:
        """The last batch that was applied."""
        return max((int(n) for n in self._names(f"{self.path}/index", marked=True)), default=None)

    def _index(self) -> dict[int, int]:
        """For each bucket that holds rows, the batch that wrote it: at most ``buckets`` entries."""
        latest = self.latest_batch()
        if latest is None:
            return {}
        return {r["bucket"]: r["batch"] for r in self.spark.read.parquet(f"{self.path}/index/{latest}").collect()}

    def _stored(self, index: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.path}/rows/{batch}/_bucket={bucket}" for bucket, batch in sorted(index.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """All current rows; None before the first batch that brought any."""
        return self._stored(self._index())

    def apply(self, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Fold ``changes`` into the table.

        ``combine`` gets the stored rows of the buckets concerned and the changes in one frame, told apart by the boolean column ``_new``, and
        returns the rows to store, without that column. Batches are applied in ascending order of ``batch_id``; one that is not newer than the last is a replay.
        """
        latest = self.latest_batch()
        if latest is not None and batch_id <= latest:
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        changes = changes.persist()
        touched = [r[0] for r in changes.select(bucket).distinct().collect()]  # at most one number per bucket
        if not touched:
            changes.unpersist()
            return
        index = self._index()
        rows = changes.withColumn("_new", F.lit(True))
        stored = self._stored({b: index[b] for b in touched if b in index})
        if stored is not None:
            rows = stored.withColumn("_new", F.lit(False)).unionByName(rows)
        combine(rows).withColumn("_bucket", bucket).repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.path}/rows/{batch_id}")
        changes.unpersist()
        written = {int(n.split("=")[1]) for n in self._names(f"{self.path}/rows/{batch_id}") if n.startswith("_bucket=")}
        index = {b: n for b, n in index.items() if b not in touched} | {b: batch_id for b in written}
        entries = self.spark.createDataFrame(sorted(index.items()), "bucket int, batch long")
        entries.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/index/{batch_id}")
