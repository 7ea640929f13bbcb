"""Packing: every token in exactly one place, full windows, even steps."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm import packing
from tributary.llm.packing import sequences
from tributary.llm.queries import packed_documents


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("held", [packing.HELD_TOKENS, 500])
def test_sequences_hold_every_token_once(spark, tokenizer_path, monkeypatch, held):
    monkeypatch.setattr(packing, "HELD_TOKENS", held)
    rng = np.random.default_rng(2)
    texts = [" ".join(["word"] * int(n)) for n in rng.integers(0, 150, 200)] + [None, "", "many words " * 3000, "é\n" * 40]
    rows = [(None if i == 7 else i % 190, text) for i, text in enumerate(texts)]
    found = sequences(spark, spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), tokenizer_path, contexts=(64, 32, 16), step_tokens=640).collect()
    library, got = Tokenizer.from_file(tokenizer_path), defaultdict(dict)
    assert len({r["sequence_id"] for r in found}) == len(found)
    for r in found:
        ids, end = np.frombuffer(r["ids"], "<u4"), 0
        for p in r["pieces"]:
            assert p["offset"] == end and p["length"] > 0
            end += p["length"]
            got[p["doc_id"], p["doc_tokens"]].setdefault(p["start"], []).append(ids[p["offset"] : end].tolist())
        assert end == len(ids) <= r["context"]
    assert sum(len(r["ids"]) // 4 < r["context"] for r in found) <= 2  # one for each task
    want = defaultdict(list)
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want[i, len(ids)].append(ids)
    assert got.keys() == want.keys()
    for key, documents in want.items():
        if len(documents) == 1:
            assert sum((piece for _, (piece,) in sorted(got[key].items())), []) == documents[0]
        else:
            assert sum(len(x) for pieces in got[key].values() for x in pieces) == sum(map(len, documents))


def test_steps_are_even_and_mix_lengths():
    windows = [(1024, []), *[(128, [])] * 8] * 20
    steps = packing.into_steps(windows, 4096)
    loads, mix = Counter(), defaultdict(Counter)
    for (context, _), step in zip(windows, steps, strict=True):
        loads[step] += context
        mix[step][context] += 1
    assert set(loads.values()) == {4096} and all(m == {1024: 2, 128: 16} for m in mix.values())


def test_stored_documents_are_packed_whole(spark, sf, tokenizer_path):
    found = packed_documents(spark, sf).collect()
    library, got = Tokenizer.from_file(tokenizer_path), defaultdict(list)
    for r in found:
        got[r["doc_id"]].append((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
    documents = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(documents)
    for i, text in documents:
        ids, end = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for start, length, crc, total in sorted(got[i]):
            assert (start, crc, total) == (end, zlib.crc32(ids[end : end + length].tobytes()), len(ids))
            end += length
        assert end == len(ids)
    sizes = Counter()
    for r in found:
        sizes[r["sequence_id"]] += r["length"]
    padded = sum(0 if n & (n - 1) == 0 else 1024 - n for n in sizes.values())
    assert max(sizes.values()) <= 1024 and padded <= 1024 * 8
