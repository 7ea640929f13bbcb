"""Every stage of the corpus pipeline on small odd rows made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, language string, size long, id long, bucket string, target array<double>, row string"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Sentences in two languages, with copies, a benchmark passage, missing values and columns named like those that the stages add."""
    rng = random.Random(2)
    words = {"en": "the of and with house water people between every morning river window".split(), "fr": "les des avec maison eau gens entre chaque matin rivière fenêtre être".split()}
    said = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    rows = [(i, said(lang, 60), lang, rng.choice(["a", "b", None]), "mine", i, -i, "x", [0.5], None) for i, lang in enumerate(["en", "fr"] * 60)]
    passage = rows[0][1]
    rows += [rows[5], rows[5], (500, rows[7][1], None, None, None, None, None, None, None, None), (501, said("en", 60) + " " + passage, "en", "a", "mine", 1, 1, "x", [], "y")]
    rows += [(600, None, "en", "a", *[None] * 6), (601, "", None, None, *[None] * 6), (602, said("fr", 100_000), "fr", "b", *[None] * 6), (None, said("en", 50), "en", "b", *[None] * 6)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", passage), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_columns_and_clean_rows(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    known = {str(r) for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, root)
        assert found.schema == docs.schema
        assert {str(r) for r in found.collect()} <= known
        docs, kept[name] = found, sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in found.collect())
    clean = [*range(120), 602]
    assert kept["language"] == sorted([-1, *clean, 5, 5, 500, 501])
    assert kept["near_duplicates"] == sorted([-1, *clean, 5, 5, 501])
    assert kept["decontamination"] == sorted([-1, *clean[1:], 5, 5])
    assert set(kept["mixture"]) <= set(kept["decontamination"])


def test_every_stage_takes_an_empty_table(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0


def test_the_whole_pipeline_ends_in_token_ids(spark, root):
    assert corpus_pipeline.run(spark, root).count() > 0
