"""File-layout rewrites and file statistics.

A rewrite never changes rows, only which file holds them and in what order:

- ``cluster_by``: range-partition on the clustering keys, then sort within each
  file, so each file covers a narrow, mostly disjoint key range.
- ``zorder_by``: map each column to its quantile rank (boundaries from one
  approximate-quantile pass), interleave the ranks' bits into a Z-value and
  range-partition on it, so files are narrow on every column at once.
- ``compact``: coalesce a table of many small files into few files near a target size.

Reports on a stored table read file metadata, not data, wherever they can:

- ``file_inventory``: every data file with its partition values, size and row count.
- ``layout_report``: per-file min, max and NULL count of chosen columns, and per range
  filter whether the file may hold a matching row (the files a reader must open).

The number of output files comes from the input's byte size (file metadata only)
and a target file size, so it grows with the data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, df: DataFrame) -> int:
    """Total size of the files ``df`` reads (a metadata listing, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        p = jvm.org.apache.hadoop.fs.Path(f)
        total += p.getFileSystem(conf).getFileStatus(p).getLen()
    return total


def file_count(spark: SparkSession, df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(input_bytes(spark, df) / target_bytes))


def cluster_by(df: DataFrame, keys: Sequence[str], files: int) -> DataFrame:
    """Rows range-partitioned on ``keys`` into ``files`` partitions, sorted within each."""
    return df.repartitionByRange(files, *[F.col(k).asc_nulls_first() for k in keys]).sortWithinPartitions(*keys)


def _rank_bits(df: DataFrame, col: str, bits: int) -> tuple[Column, str]:
    """Quantile rank of ``col`` in ``[0, 2**bits)``; NULL ranks 0 (sorts first)."""
    probs = [i / (2**bits - 1) for i in range(1, 2**bits - 1)]
    edges = sorted(set(df.approxQuantile(col, probs, 2.0 ** -(bits + 3)))) or [0.0]  # at most 2**bits values; none if all are NULL
    splits = [-math.inf] + [float(e) for e in edges] + [math.inf]
    out = f"__r_{col}"
    return F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.col(out).cast("int") + 1), out, splits


def zorder_by(df: DataFrame, cols: Sequence[str], files: int) -> DataFrame:
    """Rows range-partitioned on the Z-value (bit interleaving) of the columns' quantile ranks.

    The grid grows with the number of files, so that a file holds many of its cells; a cell with too many rows for one file is parted by the columns' values.
    """
    bits = min(62 // len(cols), max(8, math.ceil(math.log2(files) / len(cols)) + 4))
    staged = df
    ranks = []
    for c in cols:
        rank, out, splits = _rank_bits(df, c, bits - 1)
        b = Bucketizer(splits=splits, inputCol=f"__d_{c}", outputCol=out, handleInvalid="keep")
        staged = b.transform(staged.withColumn(f"__d_{c}", F.col(c).cast("double")))
        ranks.append(rank)
    z = F.lit(0).cast("bigint")
    n = len(cols)
    for i in range(bits):
        for j, r in enumerate(ranks):
            bit = F.shiftright(r, i).bitwiseAND(1).cast("bigint")
            z = z.bitwiseOR(F.shiftleft(bit, i * n + (n - 1 - j)))
    staged = staged.withColumn("__z", z)
    out = staged.repartitionByRange(files, "__z", *cols).sortWithinPartitions("__z")
    return out.select(*df.columns)


def compact(df: DataFrame, files: int) -> DataFrame:
    """The same rows in ``files`` partitions (no shuffle when reducing the count)."""
    return df.coalesce(files)


def file_stats(spark: SparkSession, path: str, cols: Sequence[str]) -> DataFrame:
    """Per file of a stored table: rows and, per chosen column, min, max and NULL count.

    One aggregate grouped by the file path, reading only the chosen columns.
    """
    df = spark.read.parquet(path)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [
            F.min(c).alias(f"{c}_min"),
            F.max(c).alias(f"{c}_max"),
            F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"),
        ]
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(*aggs)


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Every data file of the Parquet table at ``path``: its partition values, file name,
    size in bytes, modification time and row count.

    The file list comes from a ``binaryFile`` listing that never reads file contents;
    row counts from a scan that selects no data column (Parquet answers it from
    footers). Both sides hold one row per file, so the join stays small however large
    the files are. Files without rows are listed with 0 rows.
    """
    data = spark.read.parquet(path)
    parts = [c for c in data.columns if c not in set(_file_columns(spark, path))]
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("path", "length", "modificationTime", *parts)
    )
    counts = data.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    return listing.join(counts, "path", "left").select(
        *parts,
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "path",
    )


def _file_columns(spark: SparkSession, path: str) -> list[str]:
    """Columns stored inside the data files (partition columns are not)."""
    first = spark.read.parquet(path).inputFiles()[:1]
    return spark.read.parquet(*first).columns if first else []


def layout_report(
    spark: SparkSession, path: str, cols: Sequence[str], ranges: Mapping[str, tuple]
) -> DataFrame:
    """Per file of the table at ``path``: rows, per column of ``cols`` its min, max and
    NULL count, and per named range filter ``name -> (column, low, high)`` whether the
    file must be read (``low <= column <= high`` can hold for some row, judged from the
    file's min and max only), with the number of files each filter must read and the
    table's file count.

    A file whose column is all NULL never matches a range. The per-file rows are
    stored once under the checkpoint root; the counts are scalars aggregated over them.
    """
    stats = file_stats(spark, path, sorted(set(cols) | {c for c, _, _ in ranges.values()}))
    stats = materialize(spark, stats, "layout_report")
    flags = []
    for name, (col, low, high) in ranges.items():
        hit = (F.col(f"{col}_max") >= F.lit(low)) & (F.col(f"{col}_min") <= F.lit(high))
        flags.append(F.coalesce(hit, F.lit(False)).alias(f"read_{name}"))
    stats = stats.select("*", *flags)
    sums = [F.count(F.lit(1)).alias("files_total")] + [
        F.count_if(F.col(f"read_{name}")).alias(f"files_read_{name}") for name in ranges
    ]
    totals = stats.agg(*sums).first().asDict()
    return stats.select("*", *[F.lit(v).cast("bigint").alias(k) for k, v in totals.items()])
