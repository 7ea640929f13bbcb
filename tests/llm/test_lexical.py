"""Ranked search against scores of every document for every question."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tributary.llm import lexical
from tributary.llm.lexical import presence_masks, ranked
from tributary.llm.queries import ranked_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_brute_force(documents, questions, count=10):
    terms = lambda text: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(LOWER))
    counted = [(i, Counter(terms(text))) for i, text in documents]
    holding = Counter(t for _, c in counted for t in c)
    n, words = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    asked = {}
    for item, text in questions:
        asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, held in asked.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in held if t in c)
            if score:
                scores.append((-score, i is None, i))
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:count], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("segment,block", [(lexical.SEGMENT, lexical.BLOCK_BYTES), (7, 60)])
def test_best_documents_equal_brute_force(spark, monkeypatch, segment, block):
    monkeypatch.setattr(lexical, "SEGMENT", segment)
    monkeypatch.setattr(lexical, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical, "FIRST_SCORED", 2)
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "The", "of", "é1", f"w{int(rng.paretovariate(0.6)) % 300}"])
    documents = [(i, " ".join(word() for _ in range(rng.randint(0, 60)))) for i in range(300)]
    documents += [(i, documents[5][1]) for i in (5, 900, None, 899)] + [(901, None), (902, ""), (903, " ?! "), (904, "the " * 50_000)]
    questions = [(k, " ".join(word() for _ in range(rng.randint(1, 12)))) for k in range(12)]
    questions += [(3, "w7 of"), (None, "w1 W2"), (50, None), (51, "..."), (52, "nowhere"), (53, " ".join(f"w{k}" for k in range(200)))]
    found = ranked(spark, spark.createDataFrame(documents, "doc_id long, text string").repartition(3), spark.createDataFrame(questions, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == by_brute_force(documents, questions)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, item_id int, text string"), spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id int, text string")
    assert [ranked(spark, a, b).count() for a, b in ((none, none), (none, some), (some, none))] == [0, 0, 0]


def test_masks_have_a_bit_for_each_term():
    assert presence_masks([np.array([0, 2]), np.array([], int), np.array([2])], 3).tolist() == [1, 0, 5]


def test_stored_documents_are_ranked_for_all_items(spark, sf):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{sf}/{name}.parquet").select(key, "text").collect()]
    found = ranked_documents(spark, sf)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == by_brute_force(read("documents", "doc_id"), read("benchmark", "item_id"))
