"""Loading JSON documents of any shape.

Each document is kept whole as one VARIANT value, so nothing about its fields is declared, and fields that no job reads yet stay available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.streaming.files import drain_to_files, file_stream

_DOCUMENTS = T.StructType().add("document", T.VariantType()).add("unreadable", T.StringType())


def load_documents(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int = 1000) -> None:
    """Append the documents, one per line, of files under ``source`` that ``checkpoint`` doesn't list yet to the table ``target``.

    Its columns are ``document``, ``unreadable`` (the text of a line that is no JSON; its document is NULL) and ``source_file``. Blank lines are passed over.
    """
    options = {"singleVariantColumn": "document", "columnNameOfCorruptRecord": "unreadable"}
    found = file_stream(spark, source, _DOCUMENTS, "json", max_files, **options)
    drain_to_files(found.select("*", F.col("_metadata.file_path").alias("source_file")), target, checkpoint)


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    """The readable documents of a table that :func:`load_documents` keeps."""
    return spark.read.parquet(target).where("unreadable IS NULL").select("document", "source_file")
