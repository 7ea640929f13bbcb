"""Reading the stored tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.session import ensure_utc


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` (``<root>/<name>.parquet``)."""
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"
