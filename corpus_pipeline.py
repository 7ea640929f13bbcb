"""From raw documents to training tokens, in five stages that each store their result.

Documents of no known language go, near-duplicates are reduced to one, documents that hold benchmark passages go, sources are
mixed to their weights, and the rest is stored as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.decontamination import without_contaminated
from tributary.llm.language import fit, identify
from tributary.llm.mixture import mixed, repetitions
from tributary.llm.near_duplicates import without_near_duplicates
from tributary.llm.queries import source_weights
from tributary.llm.token_blocks import write_tokens
from tributary.session import work_dir
from tributary.sources.tables import table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's languages; text without letters or of no such language goes."""
    rows = docs.select(F.struct("*").alias("row"))  # keeps a column that is named as a result
    found = identify(spark, rows, fit(docs), F.col("row.text"), F.col("row.lang"), F.col("row.source"))
    return found.filter("language IS NOT NULL").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(spark, docs, words=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages are a twentieth or more."""
    return without_contaminated(spark, docs, table(spark, sf_dir, "benchmark"))


def to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come to their weights."""
    _, plan = repetitions(spark, docs, source_weights(docs), share=1.5, epochs=2.0)
    return mixed(docs, plan)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and store their ids in compressed planes; each row is a chunk of whole documents."""
    path = work_dir(spark, "tokens") + "/ids"
    write_tokens(spark, docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return spark.read.parquet(path)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_copies),
    ("decontamination", without_benchmarks),
    ("mixture", to_weights),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before stored."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{work_dir(spark, name)}/docs"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
