"""Ingesting delimited files: incremental loads, type hints, evolving headers, rescue.

- ``load_new_files`` runs a file stream with the ``availableNow`` trigger: the stream's
  checkpoint records every file it has read, so a re-run loads only new files and a
  run with a fresh checkpoint (``force``) loads every file again.
- ``read_with_hints`` infers column types from the files, then overrides the hinted
  columns and reads again with the final schema.
- ``ingest_evolving`` appends files one by one and reads the target with schema merging,
  so columns added by later files appear and earlier rows read NULL in them.
- ``read_rescued`` reads under a fixed schema and keeps every unexpected column and
  uncastable value aside, as text in a JSON object, instead of failing or dropping it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.streaming.files import drain_foreach_batch

CSV = {"header": "true"}


def load_new_files(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    run: int,
    options: Mapping[str, str] | None = None,
) -> tuple[int, int]:
    """Append the rows of files under ``source`` not yet recorded in ``checkpoint`` to the
    Parquet table ``target``, tagged with their source file. Returns the files and rows
    this run appended.

    Each micro-batch is written to its own folder ``_run=<run>/_batch=<id>`` with
    overwrite, so a batch replayed after a failure rewrites its own rows instead of
    adding them twice; a forced run (new checkpoint) uses a new run number.
    """
    reader = spark.readStream.format("csv").schema(schema).option("recursiveFileLookup", "true")
    for k, v in {**CSV, **(options or {})}.items():
        reader = reader.option(k, v)
    stream = reader.load(source).select(*schema.fieldNames(), F.col("_metadata.file_path").alias("_source_file"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/_run={run}/_batch={batch_id}")

    drain_foreach_batch(stream, write, checkpoint)
    if not _exists(spark, target):
        return 0, 0
    appended = spark.read.parquet(target).where(F.col("_run") == run)
    got = appended.agg(F.count_distinct("_source_file").alias("f"), F.count(F.lit(1)).alias("r")).first()
    return int(got["f"]), int(got["r"])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_with_hints(
    spark: SparkSession, path: str, hints: Mapping[str, T.DataType], options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV with inferred types, the hinted columns overriding inference."""
    opts = {**CSV, **(options or {})}
    inferred = spark.read.options(**opts).option("inferSchema", "true").csv(path).schema
    fields = [
        T.StructField(f.name, hints.get(f.name, f.dataType))
        for f in inferred.fields
    ]
    return spark.read.options(**opts).schema(T.StructType(fields)).csv(path)


def ingest_evolving(
    spark: SparkSession, files: Sequence[str], target: str, hints: Mapping[str, T.DataType] | None = None
) -> DataFrame:
    """Append each file to ``target`` in order; read back with schema merging, columns in
    the order of the widest file."""
    order: list[str] = []
    for f in files:
        df = read_with_hints(spark, f, hints or {})
        df.write.mode("append").parquet(target)
        order = df.columns if len(df.columns) >= len(order) else order
    return spark.read.option("mergeSchema", "true").parquet(target).select(*order)


def read_rescued(spark: SparkSession, path: str, schema: T.StructType, options: Mapping[str, str] | None = None) -> DataFrame:
    """Rows under ``schema`` plus ``_rescued_data``: a JSON object of the original text of
    every column the schema lacks and every value that does not cast to its type; NULL
    when nothing was set aside. Uncastable values read NULL in their column."""
    raw = spark.read.options(**{**CSV, **(options or {})}).csv(path)
    expected = {f.name: f.dataType for f in schema.fields}
    typed = {}
    aside = []
    for name, dtype in expected.items():
        if name not in raw.columns:
            typed[name] = F.lit(None).cast(dtype)
            continue
        text = F.col(f"`{name}`")
        value = text.try_cast(dtype)
        typed[name] = value
        aside += [F.lit(name), F.when(text.isNotNull() & value.isNull(), text)]
    for name in raw.columns:
        if name not in expected:
            aside += [F.lit(name), F.col(f"`{name}`")]
    kept = F.map_filter(F.create_map(*aside), lambda k, v: v.isNotNull()) if aside else F.create_map()
    rescued = F.when(F.size(kept) > 0, F.to_json(kept))
    return raw.select(*[typed[n].alias(n) for n in expected], rescued.alias("_rescued_data"))
