"""Token ids in a compact binary table.

Ids are cut into blocks of 65,536. A block's ids, as 32-bit integers, are transposed into four byte planes: all lowest bytes
first, then all second ones, and so on. Each plane is compressed with Zstandard, which finds far more to save in a plane
than in whole ids. A stored row is a chunk of whole documents with its index: their ids, numbers of tokens, and the
chunk's place in the order of documents.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tributary.llm.words import mixed, text_slices

BLOCK = 1 << 16
CHUNK = 1 << 20  # ids; a chunk ends with the document that reaches this number
PART_BITS = 20  # texts are split into pieces a million characters at a time, but for longer single texts
KEPT_PIECES = 2_000_000  # distinct pieces of text whose ids a task remembers, in about 40 bytes each

#: Characters beyond those that are known to be classed as the encoders do.
_RARE = re.compile(r"[^\t-\r -~ -±´-¸º»¿-ɏΈ-ώА-я‐-‧]")
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

_BREAK, _SPACE, _LETTER, _DIGIT, _SIGN = range(5)
#: The kind of every character up to the last one that isn't rare.
_KINDS = np.array([_BREAK, *(_SPACE if c.isspace() else _LETTER if c.isalpha() else _DIGIT if c.isdecimal() else _SIGN for c in map(chr, range(1, 0x2028)))], np.uint8)
_VALUES = mixed(np.arange(1, len(_KINDS) + 1, dtype=np.uint64))
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")  # these follow an apostrophe as a piece of their own


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Where the pieces begin into which byte-level encoders split text before they merge bytes.

    ``codes`` are characters of texts, with a 0 before and after each text. Letters, digits and other signs make pieces, each with a space before it; an apostrophe
    with one of some endings is a piece; so is what else there is of white space, where the last sign before a word stands alone.
    """
    kinds = _KINDS[codes]
    begin = np.append(True, kinds[1:] != kinds[:-1]) | (kinds == _BREAK)
    last = np.append((kinds[:-1] == _SPACE) & (kinds[1:] > _SPACE), False)  # white space right before a word
    begin |= last
    begin[1:] &= ~(last[:-1] & (codes[:-1] == 0x20))
    quotes = np.flatnonzero(begin & (codes == ord("'")))
    for ending in _ENDINGS:
        at = quotes[quotes + len(ending) < len(codes)]
        for k, sign in enumerate(ending):
            at = at[codes[at + k + 1] == ord(sign)]
        begin[at + 1] = False
        begin[at + 1 + len(ending)] = True
    return np.flatnonzero(begin)


def _byte_signs() -> dict[int, int]:
    """The sign by which byte-level vocabularies write each byte: printable Latin-1 as itself, the others in order from 256 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printed]
    return {b: b for b in printed} | {b: 256 + k for k, b in enumerate(others)}


class Encoder:
    """Encodes texts as the tokenizer does; byte-level encoders encode each distinct piece of text once.

    Pieces are known by a 64-bit hash. Past ``KEPT_PIECES``, only those of the texts at hand stay.
    """

    def __init__(self, definition: str):
        told = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        before = told.get("pre_tokenizer") or {}
        self.by_piece = told["model"]["type"] == "BPE" and not told.get("normalizer") and not told["model"].get("dropout") and {k: before.get(k, True) for k in _BYTE_LEVEL} == _BYTE_LEVEL
        self.special = [x["content"] for x in told.get("added_tokens", [])]
        bare = {"pre_tokenizer": None, "post_processor": None, "truncation": None, "padding": None, "added_tokens": []}
        self.merger = Tokenizer.from_str(json.dumps(told | bare)) if self.by_piece else None
        self.signs = _byte_signs()
        self.hashes, self.first, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        signs = [piece.encode().decode("latin-1").translate(self.signs) for piece in pieces]
        found = [x.ids for x in self.merger.encode_batch_fast(signs, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.first = np.insert(self.first, at, (len(self.ids) + np.cumsum(sizes) - sizes)[order])
        self.sizes = np.insert(self.sizes, at, sizes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), "<u4", int(sizes.sum())))

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def _plain(self, texts: list[str]) -> list[bytes]:
        joined = "\0".join(["", *texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        starts = piece_starts(codes)
        lengths = np.diff(starts, append=len(codes))
        powers = np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64)
        powers[0] = 1
        hashes = mixed(np.add.reduceat(_VALUES[codes] * np.cumprod(powers)[np.arange(len(codes)) - np.repeat(starts, lengths)], starts))
        named = pa.array(hashes).dictionary_encode()
        which, distinct = named.indices.to_numpy(), named.dictionary.to_numpy()
        seen = np.zeros(len(distinct), np.int64)
        seen[which[::-1]] = np.arange(len(which))[::-1]  # where each piece comes first
        if len(self.hashes) > KEPT_PIECES:
            self.hashes, self.first, self.sizes, self.ids = self.hashes[:0], self.first[:0], self.sizes[:0], self.ids[:0]
        new = np.flatnonzero(~self._known(distinct))
        begin = starts[seen[new]]
        self._learn(distinct[new], [joined[a:b].strip("\0") for a, b in zip(begin.tolist(), (begin + lengths[seen[new]]).tolist(), strict=True)])
        at = np.searchsorted(self.hashes, distinct)[which]
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.first[at] - ends + sizes, sizes) + np.arange(ends[-1])]
        edges = ends[codes[starts] == 0].tolist()
        return [ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        plain = [self.by_piece and not _RARE.search(text) and not any(x in text for x in self.special) for text in texts]
        part = np.cumsum([len(text) for text in texts]) >> PART_BITS
        groups = groupby(((k, text) for k, text, fine in zip(part.tolist(), texts, plain, strict=True) if fine), itemgetter(0))
        found = chain.from_iterable(self._plain([text for _, text in group]) for _, group in groups)
        return [next(found) if fine else np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text, fine in zip(texts, plain, strict=True)]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return Encoder(definition)


def pack(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of each block of ids, four to a block."""
    press = zstandard.ZstdCompressor(level=1)
    return [press.compress(np.ascontiguousarray(plane)) for k in range(0, len(ids), BLOCK) for plane in ids[k : k + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4).T]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    press = zstandard.ZstdDecompressor()
    blocks = [np.stack([np.frombuffer(press.decompress(x), np.uint8) for x in planes[k : k + 4]], axis=1) for k in range(0, len(planes), 4)]
    return np.concatenate([x.ravel().view("<u4") for x in blocks]) if blocks else np.zeros(0, "<u4")


def write_tokens(spark: SparkSession, documents: DataFrame, path: str, tokenizer_path: str, end_id: int | None = 2, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text whole, in ascending order of id, and store the ids under ``path``.

    ``tokenizer_path`` is a definition file of the tokenizers library, read here and sent to the tasks. ``end_id`` follows each document;
    None adds nothing. A NULL text is empty. A NULL id comes first; rows that share an id each stay a document, in any order among themselves.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else np.asarray([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, total = TaskContext.get().partitionId(), 0, 0
        ids, sizes, held = [], [], []

        def row() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(held), "<u4")
            values = [[part], [chunk], [ids], [sizes], [len(tokens)], [pack(tokens)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, _TYPES, strict=True)], names=_NAMES)

        encoder = encoder_of(definition.value)
        for batch in text_slices(batches, "text"):
            encoded = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            for i, found in zip(batch.column("id").to_pylist(), encoded, strict=True):
                held.append(found + end)
                ids.append(i)
                sizes.append(len(held[-1]) // 4)
                total += sizes[-1]
                if total >= CHUNK:
                    yield row()
                    chunk, total, ids, sizes, held = chunk + 1, 0, [], [], []
        if ids:
            yield row()

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, "part int, chunk int, doc_ids array<long>, sizes array<long>, n_ids long, planes array<binary>").write.parquet(path)


_NAMES = ["part", "chunk", "doc_ids", "sizes", "n_ids", "planes"]
_TYPES = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.binary())]


def read_tokens(spark: SparkSession, path: str, summary: bool = False) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids stored before it), ``n_tokens``, and ``ids`` or, as a ``summary``, ``ids_crc32`` of their little-endian 32-bit form."""
    chunks = spark.read.parquet(path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, chunk, doc_ids, sizes, _, planes = (batch.column(c)[row].as_py() for c in _NAMES)
                ids, ends = unpack(planes), np.cumsum(sizes)
                starts = ends - sizes
                if summary:
                    last = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(np.append(starts, ends[-1:]).astype(np.int32), ids.astype(np.int64))
                n = len(doc_ids)
                yield pa.RecordBatch.from_arrays([pa.array([part] * n, pa.int32()), pa.array([chunk] * n, pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(sizes, pa.int64()), last], names=["part", "chunk", "doc_id", "inner", "n_tokens", "last"])

    documents = chunks.mapInArrow(decode, f"part int, chunk int, doc_id long, inner long, n_tokens long, last {'long' if summary else 'array<long>'}")
    index = chunks.select("part", "chunk", "n_ids")
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))  # one row per file
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n_ids")
    starts = index.withColumn("inside", inside).join(parts, "part").select("part", "chunk", (F.col("base") + F.col("inside")).alias("base"))
    return documents.join(starts, ["part", "chunk"]).select("doc_id", (F.col("base") + F.col("inner")).alias("start"), "n_tokens", F.col("last").alias("ids_crc32" if summary else "ids"))
