"""File streams: read a stored table as a stream of files and write durable sinks.

Every sink keeps its progress in a checkpoint folder, so a stopped and restarted
query resumes where it left off: no file is read twice and none is skipped. Runs
use the ``availableNow`` trigger, which drains whatever has arrived in bounded
micro-batches and then stops, the batch-style way to run a stream on a schedule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", max_files: int = 1000, **options
) -> DataFrame:
    """Stream the files under ``path`` with a declared schema (no inference on a stream).

    ``path`` may name a folder or a single file; a file is streamed as its folder
    filtered to that file name, since a file stream source watches folders.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def drain_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    output_mode: str = "append",
) -> None:
    """Write ``stream`` to a file table at ``path`` until all available input is processed.

    The file sink commits each micro-batch in its own log, so together with the
    checkpoint a restart neither loses nor repeats rows.
    """
    writer = (
        stream.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def drain_foreach_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Run ``fn(batch, batch_id)`` on every micro-batch until available input is processed.

    ``fn`` must be idempotent per ``batch_id`` (a batch can be replayed after a
    failure); merges keyed on the batch's rows are.
    """
    q = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _leaves(fields: T.StructType, path: tuple[str, ...] = ()) -> dict[tuple[str, ...], T.DataType]:
    """The fields of a nested type that hold values, by their path."""
    found = {}
    for f in fields:
        found |= _leaves(f.dataType, (*path, f.name)) if isinstance(f.dataType, T.StructType) else {(*path, f.name): f.dataType}
    return found


def _nested(leaves: dict[tuple[str, ...], T.DataType]) -> T.StructType:
    fields: dict = {}
    for (first, *rest), kind in leaves.items():
        if rest:
            fields.setdefault(first, {})[tuple(rest)] = kind
        else:
            fields[first] = kind
    return T.StructType([T.StructField(n, _nested(f) if isinstance(f, dict) else f) for n, f in fields.items()])


def follow_json(spark: SparkSession, source: str, target: str, checkpoint: str, hints: dict[str, T.DataType], max_files: int = 1000) -> None:
    """Load the JSON objects, one per line, of new files under ``source`` into a table that gains a column whenever files bring a new field.

    Nested fields become columns of their own, named for their last part. Each micro-batch is read with the fields that its own objects hold; ``hints`` fixes the
    types of columns by name, others are inferred. A batch is written to ``<target>/table/_batch=<id>``, and its row count to
    ``<target>/progress/_batch=<id>``; a batch that runs again after a stop replaces both, so nothing is lost or repeated.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.length(F.trim("value")) > 0)
        shape, count = lines.agg(F.schema_of_variant_agg(F.parse_json("value")), F.count(F.lit(1))).first()
        if not shape.startswith("OBJECT<"):
            return  # no rows
        found = _leaves(T.StructType.fromDDL(shape.replace("OBJECT<", "STRUCT<")[len("STRUCT<") : -1]))
        typed = {path: hints.get(path[-1], kind) for path, kind in found.items()}
        typed = {path: kind for path, kind in typed.items() if kind != T.NullType()}  # only NULLs so far
        rows = lines.select(F.from_json("value", _nested(typed), {"mode": "FAILFAST"}).alias("r"))
        columns = [F.col(".".join(f"`{p}`" for p in ("r", *path))).alias(path[-1]) for path in typed]
        rows.select(*columns).write.mode("overwrite").parquet(f"{target}/table/_batch={batch_id}")
        progress = spark.range(1, numPartitions=1).select(F.lit(count).cast("long").alias("rows"))  # each line became a row
        progress.write.mode("overwrite").parquet(f"{target}/progress/_batch={batch_id}")

    drain_foreach_batch(file_stream(spark, source, T.StructType().add("value", T.StringType()), "text", max_files), load, checkpoint)


def followed(spark: SparkSession, target: str, hints: dict[str, T.DataType]) -> DataFrame:
    """The table that :func:`follow_json` keeps, with all columns gained so far; rows from before a column came read NULL in it, as do columns of ``hints`` that no file had yet."""
    rows = spark.read.option("mergeSchema", "true").parquet(f"{target}/table").drop("_batch")
    return rows.withColumns({c: F.lit(None).cast(kind) for c, kind in hints.items() if c not in rows.columns})
