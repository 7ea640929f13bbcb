"""Words of UTF-8 text columns as NumPy arrays, and helpers for streams of Arrow batches.

Texts are read straight from Arrow's buffers, whole, in bounded pieces: no Python object is
made per word. A word is named by a 64-bit hash of its bytes, with A-Z folded to a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 17  # bytes of text hashed at once: what fits the processor's cache
ROWS_BYTES = 4 << 20  # bytes of text whose words are held at once, but for longer single texts

_BASE = 0x9E3779B97F4A7C15
_byte = np.arange(256)

#: Bytes inside words: all but space and the controls tab to carriage return.
SPACED = ~((_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D)))
#: Bytes inside words: digits, letters and everything beyond ASCII.
LETTERS = (_byte >= 0x80) | np.isin(_byte, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: A random value per byte, equal for both cases of A-Z.
_VALUES = mixed(np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint64) + np.uint64(977))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        found.append(np.cumprod(factors))
    return found[0], found[1]


@dataclass
class Words:
    """Words of consecutive texts: byte ranges, hashes, and each text's range of bytes and of words."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; NULL is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, inside: np.ndarray) -> Words:
    """Find and hash all words of a text column; ``inside`` tells which bytes belong to words."""
    data, offsets = text_buffers(column)
    n = len(data)
    cut = np.zeros(n + 1, bool)  # a text starts here
    cut[offsets] = True
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    s = 0
    while s < n:
        e = min(n, s + PIECE)
        while e < n and inside[data[e]] and not cut[e]:
            e += 1
        part = data[s:e]
        word = inside[part]
        before, after = np.zeros(e - s, bool), np.zeros(e - s, bool)
        before[1:] = word[:-1] & ~cut[s + 1 : e]
        after[:-1] = word[1:] & ~cut[s + 1 : e]
        begin, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        power, inverse = _powers(PIECE + 4096 if e - s <= PIECE + 4096 else 1 << (e - s).bit_length())
        sums = np.zeros(e - s + 1, np.uint64)
        np.cumsum(_VALUES[part] * power[: e - s], out=sums[1:])
        starts.append(begin + s)
        ends.append(end + s)
        hashes.append(mixed((sums[end] - sums[begin]) * inverse[begin]))
        s = e
    begin = np.concatenate(starts)
    return Words(data, offsets, begin, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(begin, offsets))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, regardless of where texts end."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    found = np.full(n, width, np.uint64)
    for k in range(width):
        found = found * np.uint64(_BASE) + hashes[k : k + n]
    return mixed(found)


def shingles(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, sorted: one for a text of fewer words, none without words."""
    found = runs(words.hashes, width)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= width:
            yield np.unique(found[a : b - width + 1])
        else:
            yield runs(words.hashes[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)


def text_slices(batches: Iterable[pa.RecordBatch], *texts: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their texts hold a few megabytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = sum(np.diff(text_buffers(batch.column(t))[1]) for t in texts)
        piece = np.cumsum(sizes) // ROWS_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch.slice(a, b - a)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """From batches sorted by ``key``, tables that never part the rows of one key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        other = np.flatnonzero(keys != keys[-1])
        at = int(other[-1]) + 1 if len(other) else 0
        if held and (at or keys[0] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, at)])
            held = []
        elif at:
            yield pa.Table.from_batches([batch.slice(0, at)])
        held.append(batch.slice(at))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)
