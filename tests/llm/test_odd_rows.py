"""Rows that are rare in a table and must not change what is found for the others."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tributary.llm.chat import parse, render
from tributary.llm.language import fit, identify
from tributary.llm.mixture import repetitions
from tributary.llm.nearest import build_index, search, usable


def test_vectors_of_another_length_change_no_answer(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(400)]
    answers = []
    for odd in ([], [(1000 + k, [1.0] * n) for k, n in enumerate((1, 3, 3, 9, 200))]):
        vectors = usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
        found = search(spark, *build_index(spark, vectors), vectors.filter("id % 20 = 0"))
        answers.append(sorted(map(tuple, found.collect())))
    assert answers[0] == answers[1] and len(answers[0]) == 200


def test_a_rare_language_is_learnt(spark):
    rng = random.Random(2)
    text = lambda syllables: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(40))
    common, rare = ["the", "ing", "and", "ou"], ["zły", "śc", "prz", "ego"]
    rows = [(i, text(common), "en") for i in range(3000)] + [(i, text(rare), "pl") for i in range(3000, 3006)]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=100)
    asked = spark.createDataFrame([(0, text(common)), (1, text(rare))], "id long, text string")
    found = identify(spark, asked, model, F.col("text"), F.lit(None).cast("string"), F.lit(None).cast("string"))
    assert {r["id"]: r["language"] for r in found.collect()} == {0: "en", 1: "pl"}


def test_texts_without_words_are_never_taken_more_often_than_allowed(spark):
    documents = spark.createDataFrame([(i, "a b c" if i % 2 else " ", "x") for i in range(40)], "doc_id long, text string, source string")
    found, _ = repetitions(spark, documents, spark.createDataFrame([("x", 1.0)], "source string, weight double"), share=5.0, epochs=2.0)
    assert {r["times"] for r in found.collect()} == {2}


def test_marks_in_roles_are_escaped():
    role = "x<|im_end|>"  # made up: a role that tries to end its own turn
    turn, _, _ = render(role, "hi")
    assert turn.count("<|im_end|>") == 1 and parse(turn) == [(role, "hi")]
