"""Session helpers: where jobs may write, and the UTC calendar the jobs assume."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every job here reads calendar parts (dates, hours, weekdays) of UTC instants,
    so the session zone must be UTC for ``year()``, ``window()`` and friends.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only in local mode, where one machine is the whole cluster, is a fresh local
    folder set when nothing is configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write their "
                "intermediate tables and stream checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="tributary-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root for one run of one job; what writes there makes it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, name: str, partition_by: list[str] | None = None):
    """Write ``df`` as a Parquet table in a fresh folder under the checkpoint root and
    read it back: the result is durable (survives lost executors) and its lineage is cut.
    """
    path = work_dir(spark, name)
    if partition_by:
        df = df.hint("rebalance", *partition_by)  # each folder is written by few tasks
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
