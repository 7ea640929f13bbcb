"""Production jobs over stored tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.llm.decontamination import is_contaminated, overlaps
from tributary.llm.language import fit, host_of, identify
from tributary.llm.lexical import ranked
from tributary.llm.mixture import repetitions
from tributary.llm.near_duplicates import near_duplicates
from tributary.llm.token_blocks import read_tokens, write_tokens
from tributary.llm.nearest import build_index, search, usable
from tributary.llm.packing import pieces, sequences
from tributary.llm.repeated_lines import repeated_lines
from tributary.llm.sharding import numbered, shard_of
from tributary.llm.url_filter import judged
from tributary.session import materialize, work_dir
from tributary.sources.tables import table

#: Weights of sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def source_weights(documents: DataFrame) -> DataFrame:
    """The weight of every source: 5, 2, 1 and again, by name in code-point order, a missing name last."""
    names = documents.select("source").distinct()  # one row per source
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.get(F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS]), place % len(SOURCE_WEIGHTS)).alias("weight"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document, no source more than twice over."""
    documents = table(spark, root, "documents")
    found, _ = repetitions(spark, documents, source_weights(documents), share=1.5, epochs=2.0)
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, which items it shows, and whether that is too much."""
    found = overlaps(spark, table(spark, root, "documents"), table(spark, root, "benchmark"), keep=["doc_id"])
    items = F.array_sort("__items")
    return found.select(
        "doc_id",
        F.col("__words").alias("n_words"),
        F.size("__hit").cast("long").alias("n_hit"),
        F.size("__items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which one of each to keep."""
    found = near_duplicates(spark, table(spark, root, "documents"), words=2, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, by its text, its markup's declaration and its host."""
    pages = table(spark, root, "pages")
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>", " ")
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    model = fit(table(spark, root, "documents"))
    found = identify(spark, pages.select("page_id", "url", "html"), model, text, declared, host_of(F.col("url")))
    return found.select("page_id", host_of(F.col("url")).alias("host"), F.nullif(declared, F.lit("")).alias("declared"), "language", "language_probability")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the stored stream of token ids, with a checksum of its ids as read back."""
    path = work_dir(spark, "tokens") + "/ids"
    write_tokens(spark, table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path, summary=True)


#: The site's rules: hosts with paths below them that crawls may or may not keep.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which web pages may be kept, by the longest rule that fits their address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = judged(spark, table(spark, root, "pages").select("page_id", "url"), rules)
    return found.select("page_id", "host", "path", "rule", "verdict")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards, and where it would be with one more."""
    documents = table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"), shard_of(F.col("doc_id"), [1.0] * 24).alias("shard"), shard_of(F.col("doc_id"), [1.0] * 25).alias("grown_shard"))
    found = numbered(spark, materialize(spark, rows, "shards"), "shard", "doc_id")
    return found.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    rows = usable(table(spark, root, "embeddings"), "vec_id", "embedding")
    index, pivots = build_index(spark, rows)
    found = search(spark, index, pivots, rows.filter("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its lines an earlier document or line already has, within two edits, and which."""
    found = repeated_lines(spark, table(spark, root, "documents"), edits=2)
    return found.select(F.col("id").alias("doc_id"), "n_lines", F.size("repeated").alias("n_repeated"), "repeated")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that say most about each benchmark item, by its words."""
    found = ranked(spark, table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of up to 1024 tokens."""
    return pieces(sequences(spark, table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
