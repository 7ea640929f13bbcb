"""Language identification that fuses what a text, its markup and its address say.

By Bayes' rule, a document's odds are the product of its text's likelihood under each language, of how
reliable a declared language is, and of the languages that its host serves. Host rates are smoothed towards those of
the address suffix (such as ``fr``), and these towards all documents', so that a host with few documents leans on its suffix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.words import LETTERS, text_buffers, text_slices
from tributary.session import materialize

CODES = 1 << 16
_fold = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
_fold = np.where(LETTERS & ~((_fold >= 48) & (_fold <= 57)), _fold, 32).astype(np.uint32)


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams that hold a letter, and where each text's begin."""
    data, offsets = text_buffers(column)
    if len(data) < 3:
        return np.zeros(0, np.uint16), np.zeros(len(offsets), np.int64)
    folded = _fold[data]
    a, b, c = folded[:-2], folded[1:-1], folded[2:]
    inner = (a != 32) | (b != 32) | (c != 32)
    ends = offsets[1:-1]  # no trigram spans two texts
    for back in (1, 2):
        inner[np.clip(ends - back, 0, len(inner) - 1)[(ends - back >= 0) & (ends - back < len(inner))]] = False
    at = np.flatnonzero(inner)
    return (((a * 961 + b * 31 + c) * 40503) & (CODES - 1)).astype(np.uint16)[at], np.searchsorted(at, offsets)


@dataclass
class LanguageModel:
    """Logarithms of trigram rates: one row per language, and one for text of no known language."""

    languages: list[str]
    logs: np.ndarray

    def score(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihoods, a row per text, and the texts' numbers of trigrams."""
        codes, first = _trigrams(column)
        scores = np.zeros((len(column), len(self.logs)))
        full = np.flatnonzero(np.diff(first))
        if len(full):
            for k, logs in enumerate(self.logs):
                scores[full, k] = np.add.reduceat(logs[codes], first[full], dtype=np.float64)
        return scores, np.diff(first)


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", rows: int = 20_000) -> LanguageModel:
    """Learn trigram rates from labelled documents.

    ``rows`` bounds the sample: of a larger table about that many rows are used, chosen by a hash of their text. Every language has an equal share of them, so that
    a rare one is learnt from all that there is of it. Rows without text or label don't count. An empty table gives a model that knows no language.
    """
    texts = labelled.select(F.lower(F.trim(F.col(language_column))).alias("language"), F.col(text_column).alias("text")).filter("language IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy(F.lower(F.trim(F.col(language_column))).alias("language")).agg(F.count("*").alias("held")).filter("language IS NOT NULL")
    share = rows / max(1, sizes.count())  # a row per language, as the model has, so every task can hold them
    texts = texts.join(F.broadcast(sizes), "language").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("held") < share * (1 << 20)).drop("held")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text"):
            codes, first = _trigrams(batch.column("text"))
            labels = np.repeat(batch.column("language").to_numpy(zero_copy_only=False).astype(str), np.diff(first))
            for language in np.unique(labels):
                counts[language] = counts.get(language, 0) + np.bincount(codes[labels == language], minlength=CODES)
        for language, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at), pa.array(found[at])], names=["language", "code", "n"])

    found = texts.mapInArrow(count, "language string, code long, n long").groupBy("language", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["language"].unique())
    logs = np.full((len(languages) + 1, CODES), -np.log(CODES))
    for k, language in enumerate(languages):
        own = found[found["language"] == language]
        counts = np.full(CODES, 0.05)
        counts[own["code"]] += own["n"]
        logs[k] = np.log(counts / counts.sum())
    return LanguageModel(languages, logs)


def host_of(url: Column) -> Column:
    """The host of an address in lower case, without port; NULL if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _support(spark: SparkSession, rows: DataFrame, keep: list[str], model: LanguageModel, reliability: float) -> DataFrame:
    """``keep`` columns, ``__support`` (probabilities by text and declaration alone) and ``__letters``."""
    held = spark.sparkContext.broadcast(model)

    def support(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        n = len(model.logs)
        place = {language: k for k, language in enumerate(model.languages)}
        other = np.log((1 - reliability) / max(1, n - 1))
        for batch in text_slices(batches, "__text"):
            scores, letters = model.score(batch.column("__text"))
            scores /= 3  # each letter is in three trigrams
            for r, declared in enumerate(batch.column("__declared").to_pylist()):
                if declared in place:
                    scores[r] += other
                    scores[r, place[declared]] += np.log(reliability) - other
            odds = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50))
            odds /= odds.sum(axis=1, keepdims=True)
            arrays = [pa.ListArray.from_arrays(np.arange(0, odds.size + 1, n, dtype=np.int32), odds.ravel()), pa.array(letters.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *arrays], names=[*keep, "__support", "__letters"])

    schema = T.StructType([rows.schema[c] for c in keep]).add("__support", T.ArrayType(T.DoubleType())).add("__letters", T.LongType())
    return rows.select(*dict.fromkeys([*keep, "__text", "__declared"])).mapInArrow(support, schema)


def _added(a: Column, b: Column, weight: Column | float = 1.0) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y * weight)


def identify(spark: SparkSession, documents: DataFrame, model: LanguageModel, text: Column, declared: Column, host: Column, reliability: float = 0.9, smoothing: float = 20.0) -> DataFrame:
    """Add ``language``, the most probable one, and ``language_probability`` to the documents.

    ``text``, ``declared`` (a language tag such as ``fr-CA``) and ``host`` are columns of ``documents``; NULL in one of them, or a tag that the model doesn't know,
    is no evidence. ``language`` is NULL for a text without letters and for one that looks like no known language. Columns of these
    names are replaced, others stay. ``smoothing`` is the number of documents that a host needs to weigh as much as its suffix.
    A document's own evidence does not count towards its host's rates.
    """
    n = len(model.logs)
    kept = [c for c in documents.columns if c not in ("language", "language_probability")]
    rows = documents.select(*kept, text.alias("__text"), F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]+)", 1)).alias("__declared"), F.coalesce(host, F.lit("")).alias("__host"))
    sums = [F.sum(F.col("__support")[k]).alias(f"s{k}") for k in range(n)]
    as_array = F.array(*[F.col(f"s{k}") for k in range(n)])
    told = _support(spark, rows, ["__host"], model, reliability).filter("__letters > 0")
    hosts = materialize(spark, told.groupBy("__host").agg(F.count("*").alias("n"), *sums), "hosts").withColumn("suffix", F.substring_index("__host", ".", -1))
    again = [F.sum("n").alias("n"), *[F.sum(f"s{k}").alias(f"s{k}") for k in range(n)]]
    overall = hosts.agg(*again).select(F.transform(as_array, lambda x: (x + 1) / (F.col("n") + n))).first()
    rates = F.array(*[F.lit(x) for x in (overall[0] or [1 / n] * n)])
    suffixes = hosts.groupBy("suffix").agg(*again).select("suffix", F.transform(_added(as_array, rates, smoothing), lambda x: x / (F.col("n") + smoothing)).alias("rates"))
    priors = hosts.join(suffixes, "suffix").select("__host", F.struct("n", as_array.alias("sums"), "rates").alias("__prior"))
    priors = materialize(spark, priors, "priors")

    found = _support(spark, rows, [*kept, "__host"], model, reliability).join(priors, "__host", "left")
    own = F.zip_with("__support", F.zip_with("__prior.sums", "__prior.rates", lambda s, r: F.struct(s.alias("s"), r.alias("r"))), lambda p, h: p * (F.greatest(h["s"] - p, F.lit(0.0)) + smoothing * h["r"]))
    total = F.aggregate("__odds", F.lit(0.0), lambda a, x: a + x)
    best = F.array_position("__odds", F.array_max("__odds"))
    names = F.array(*[F.lit(x) for x in model.languages], F.lit(None).cast("string"))
    found = found.withColumn("__odds", own).withColumn("__best", F.when(F.col("__letters") > 0, best))
    return found.select(*kept, F.when(F.col("__best").isNotNull(), F.get(names, F.col("__best").cast("int") - 1)).alias("language"), F.when(F.col("__best").isNotNull(), F.array_max("__odds") / total).alias("language_probability"))
