"""Pack documents into training sequences of several lengths, without padding.

A document goes to the smallest context size that holds it; what is longer than the largest is first cut into full windows. Each window takes a document
of its own tier, then the longest of the shorter tiers that still fit, and only the last gap cuts a document. Training steps are groups of
sequences with about as many tokens each and a like mix of lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.token_blocks import encoder_of
from tributary.llm.words import text_slices

CONTEXTS = (1024, 512, 256, 128)
STEP_TOKENS = 1 << 16
HELD_TOKENS = 1 << 20  # tokens that are packed together

_PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64()), ("doc_tokens", pa.int64())])
_SEQUENCES = "sequence_id long, step long, context int, ids binary, pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>"


@dataclass(slots=True)
class Piece:
    """Consecutive tokens of one document, in four bytes each."""

    doc_id: int | None
    start: int
    ids: memoryview
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.doc_id, self.start, self.ids[: 4 * at], self.doc_tokens), Piece(self.doc_id, self.start + at, self.ids[4 * at :], self.doc_tokens)


@dataclass
class Shelf:
    """Pieces by length. Which lengths there are is kept as bits, so the best fit is found at once."""

    by_length: dict[int, list[Piece]] = field(default_factory=dict)
    lengths: int = 0

    def put(self, piece: Piece) -> None:
        self.by_length.setdefault(len(piece), []).append(piece)
        self.lengths |= 1 << len(piece)

    def take(self, length: int) -> Piece:
        held = self.by_length[length]
        piece = held.pop()
        if not held:
            self.lengths ^= 1 << length
        return piece

    def longest(self, limit: int) -> int:
        """The greatest length up to ``limit``, or 0."""
        return max(0, (self.lengths & ((2 << limit) - 1)).bit_length() - 1)

    def shortest_over(self, limit: int) -> int:
        """The smallest length over ``limit``, or 0."""
        more = self.lengths >> (limit + 1)
        return limit + (more & -more).bit_length() if more else 0


def packed(shelf: Shelf, contexts: tuple[int, ...], last: bool) -> Iterator[tuple[int, list[Piece]]]:
    """Full windows of the shelf's pieces, as context size and pieces. Pieces that fill none stay on the shelf, or are the ``last`` window."""
    for context, shorter in zip(contexts, (*contexts[1:], 0), strict=True):
        while (length := shelf.longest(context)) > shorter:
            window, gap = [shelf.take(length)], context - length
            while gap and shelf.lengths:
                if length := shelf.longest(gap):
                    window.append(shelf.take(length))
                else:
                    piece, rest = shelf.take(shelf.shortest_over(gap)).cut(gap)
                    window.append(piece)
                    shelf.put(rest)
                gap -= len(window[-1])
            if gap and not last:
                for piece in window:
                    shelf.put(piece)
                return
            yield context, window


def into_steps(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """A step for each window, from 0: long windows are dealt first, each to the step with the fewest tokens."""
    total = sum(context for context, _ in windows)
    loads = [(0, step) for step in range(max(1, round(total / step_tokens)))]
    steps = [0] * len(windows)
    for k in sorted(range(len(windows)), key=lambda k: -windows[k][0]):
        load, steps[k] = heappop(loads)
        heappush(loads, (load + windows[k][0], steps[k]))
    return steps


def sequences(spark: SparkSession, documents: DataFrame, tokenizer_path: str, end_id: int = 0, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text whole, add ``end_id`` to each, and pack all tokens, each once, into sequences.

    Returns ``sequence_id``, ``step``, ``context`` (the sequence's size), ``ids`` (little-endian 32-bit integers) and ``pieces`` in order: their document, the
    number of its tokens before the piece, their length and offset in the sequence, and the document's tokens in all. Every sequence is full, but for one of each task.
    ``contexts`` are sizes in descending order. Tasks pack what they read, about a million tokens at a time, and share nothing.

    A NULL text is empty, so its document is ``end_id`` alone. Rows with a NULL id, or one that others have too, are documents of their own.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = np.asarray([end_id], "<u4").tobytes()
    largest = contexts[0]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, base = encoder_of(definition.value), TaskContext.get().partitionId() << 32
        shelf, full, tokens, sequence, step = Shelf(), [], 0, 0, 0

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal full, sequence, step
            windows = [*full, *packed(shelf, contexts, last)]
            full = []
            if not windows:
                return
            steps = into_steps(windows, step_tokens)
            held = []
            for _, window in windows:
                offset, pieces = 0, []
                for x in window:
                    pieces.append((x.doc_id, x.start, len(x), offset, x.doc_tokens))
                    offset += len(x)
                held.append(pieces)
            columns = [
                pa.array(range(base + sequence, base + sequence + len(windows)), pa.int64()),
                pa.array([base + step + k for k in steps], pa.int64()),
                pa.array([context for context, _ in windows], pa.int32()),
                pa.array([b"".join(x.ids for x in window) for _, window in windows], pa.binary()),
                pa.array(held, pa.list_(_PIECE)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["sequence_id", "step", "context", "ids", "pieces"])
            sequence, step = sequence + len(windows), step + max(steps) + 1

        for batch in text_slices(batches, "text"):
            encoded = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            for doc_id, found in zip(batch.column("id").to_pylist(), encoded, strict=True):
                ids = memoryview(found + end)
                piece = Piece(doc_id, 0, ids, len(ids) // 4)
                tokens += len(piece)
                while len(piece) > largest:
                    window, piece = piece.cut(largest)
                    full.append((largest, [window]))
                    if len(full) * largest >= HELD_TOKENS:
                        yield from rows(last=False)
                        tokens = 0
                shelf.put(piece)
                if tokens >= HELD_TOKENS:
                    yield from rows(last=False)
                    tokens = 0
        yield from rows(last=True)

    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(pack, _SEQUENCES)


def pieces(packed_sequences: DataFrame) -> DataFrame:
    """One row per piece of :func:`sequences`, with ``ids_crc32`` of its tokens as stored."""
    found = packed_sequences.select("sequence_id", "ids", F.explode("pieces").alias("piece")).select("sequence_id", "ids", "piece.*")
    stored = F.substring("ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return found.select("doc_id", "start", "length", F.crc32(stored).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
