"""Find and remove benchmark passages in documents.

A benchmark item is cut into windows of 13 consecutive words; the hashes of all windows form a set
that every task holds. Tasks scan the word windows of whole documents against it and verify hits word
by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.words import LETTERS, Words, runs, split_words, text_slices
from tributary.session import materialize

#: Bytes of benchmark text sent to every task at once. A larger benchmark is scanned for in several passes.
BLOCK_BYTES = 16 << 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@lru_cache(maxsize=1 << 14)
def _plain(passage: bytes) -> bytes:
    return b" ".join(_WORD.findall(passage.lower()))


@dataclass
class Windows:
    """The distinct windows of one width, sorted by hash, with the items that hold each."""

    width: int
    hashes: np.ndarray
    possible: np.ndarray  # by the hashes' low bits
    passages: list[tuple[int, int]]  # where the item texts have each window
    first: np.ndarray
    items: np.ndarray

    def find(self, words: Words, text_of: np.ndarray, data: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Each place where a window occurs within one text, with the items that hold it."""
        found = runs(words.hashes, self.width)
        at = np.flatnonzero(self.possible[found & np.uint64(len(self.possible) - 1)])
        at = at[text_of[at] == text_of[at + self.width - 1]]
        place = np.minimum(np.searchsorted(self.hashes, found[at]), len(self.hashes) - 1)
        same = self.hashes[place] == found[at]
        for i, k in zip(at[same].tolist(), place[same].tolist(), strict=True):
            begin, end = self.passages[k]
            if _plain(words.data[words.starts[i] : words.ends[i + self.width - 1]].tobytes()) == _plain(data[begin:end]):
                yield i, self.items[self.first[k] : self.first[k + 1]]


def _windows(texts: list[str], width: int) -> tuple[bytes, list[Windows]]:
    words = split_words(pa.array(texts, pa.string()), LETTERS)
    counts = words.counts()
    text_of = np.repeat(np.arange(len(texts)), counts)
    found = []
    for size in sorted({min(width, c) for c in counts.tolist()} - {0}):
        hashes = runs(words.hashes, size)
        at = np.arange(len(hashes))
        at = at[(text_of[at] == text_of[at + size - 1]) & ((size == width) | (counts[text_of[at]] == size))]
        at = at[np.lexsort((text_of[at], hashes[at]))]
        new = np.append(True, (hashes[at[1:]] != hashes[at[:-1]]) | (text_of[at[1:]] != text_of[at[:-1]]))
        at = at[new]
        first = np.flatnonzero(np.append(True, hashes[at[1:]] != hashes[at[:-1]]))
        possible = np.zeros(1 << min(26, max(16, (16 * len(first)).bit_length())), bool)
        possible[hashes[at] & np.uint64(len(possible) - 1)] = True
        passages = list(zip(words.starts[at[first]].tolist(), words.ends[at[first] + size - 1].tolist(), strict=True))
        found.append(Windows(size, hashes[at[first]], possible, passages, np.append(first, len(at)), text_of[at]))
    return words.data.tobytes(), found


def _scan(documents: DataFrame, text_column: str, keep: list[str], names: list[str], block, again: bool) -> DataFrame:
    """``keep`` columns and, per row, ``__words``, ``__hit`` (positions of hit words) and ``__items``."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, windows = block.value
        for batch in text_slices(batches, text_column):
            words = split_words(batch.column(text_column), LETTERS)
            counts = words.counts()
            text_of = np.repeat(np.arange(batch.num_rows), counts)
            cover = np.zeros(len(text_of) + 1, np.int64)
            items: dict[int, set[int]] = {}
            for part in windows:
                for i, held in part.find(words, text_of, data):
                    cover[i] += 1
                    cover[i + part.width] -= 1
                    items.setdefault(int(text_of[i]), set()).update(held.tolist())
            at = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
            hit = pa.ListArray.from_arrays(np.searchsorted(at, words.first).astype(np.int32), pa.array((at - words.first[text_of[at]]).astype(np.int32)))
            held = pa.array([sorted({names[k] for k in items[r]}) if r in items else [] for r in range(batch.num_rows)], pa.list_(pa.string()))
            columns = [batch.column(c) for c in keep]
            if again:
                hit = pa.array([sorted({*x, *y}) for x, y in zip(batch.column("__hit").to_pylist(), hit.to_pylist(), strict=True)], pa.list_(pa.int32()))
                held = pa.array([sorted({*x, *y}) for x, y in zip(batch.column("__items").to_pylist(), held.to_pylist(), strict=True)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.astype(np.int64)), hit, held], names=[*keep, "__words", "__hit", "__items"])

    schema = T.StructType([documents.schema[c] for c in keep])
    schema = schema.add("__words", T.LongType()).add("__hit", T.ArrayType(T.IntegerType())).add("__items", T.ArrayType(T.StringType()))
    return documents.mapInArrow(scan, schema)


def overlaps(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, keep: list[str], text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", width: int = 13) -> DataFrame:
    """Per document: columns ``keep``, ``__words`` (its number of words), ``__hit`` (positions of the words that
    lie inside an occurrence of a benchmark window, from 0) and ``__items`` (ids, as strings, of the items whose windows occur).

    Words are runs of digits, letters and characters beyond ASCII, regardless of the case of A-Z. An item of fewer words than
    ``width`` is one window, an item or text without words none; NULL is an empty text. An item without an id is listed as an empty string,
    items that repeat an id count once. Empty tables are allowed on both sides.

    Benchmarks of over 16 MB of text are scanned for in blocks of about that size: what each task holds is bounded, the documents are
    read once per block.
    """
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"), F.col(item_text_column).alias("text")).filter("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    carried = list(dict.fromkeys([*keep, text_column]))
    found = documents.select(*carried)
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        windows = spark.sparkContext.broadcast(_windows([r["text"] for r in rows], width))
        last = k == blocks - 1
        found = _scan(found, text_column, keep if last else carried, [r["item"] for r in rows], windows, k > 0)
        if not last:
            found = materialize(spark, found, "overlaps")
    return found


def is_contaminated(percent: int = 5):
    """A document is contaminated if benchmark passages cover at least ``percent`` of its words, and one word."""
    return (F.size("__hit") > 0) & (100 * F.size("__hit") >= percent * F.col("__words"))


def without_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, percent: int = 5, **columns) -> DataFrame:
    """Drop contaminated documents; all columns and other rows stay as they are."""
    found = overlaps(spark, documents, benchmark, documents.columns, **columns)
    return found.filter(~is_contaminated(percent)).select(*documents.columns)


def without_passages(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **columns) -> DataFrame:
    """Cut the benchmark's passages out of the documents' texts; every document stays, a NULL text stays NULL."""
    names = documents.columns

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            words, texts = split_words(batch.column(text_column), LETTERS), []
            for r, (text, hit) in enumerate(zip(batch.column(text_column).to_pylist(), batch.column("__hit").to_pylist(), strict=True)):
                if hit:
                    data, at = text.encode(), np.asarray(hit) + words.first[r]
                    last = np.append(np.diff(at) > 1, True)
                    runs_of_hits = np.stack([words.starts[at[np.insert(last[:-1], 0, True)]], words.ends[at[last]]], 1)
                    edges = [0, *(runs_of_hits.ravel() - words.offsets[r]).tolist(), len(data)]
                    text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
                texts.append(text)
            arrays = [pa.array(texts, batch.schema.field(c).type) if c == text_column else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    found = overlaps(spark, documents, benchmark, documents.columns, text_column=text_column, **columns)
    return found.mapInArrow(cut, documents.schema)
