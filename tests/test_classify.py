"""Text classification job: same answers as scoring each text alone, model loaded once per task."""

from __future__ import annotations

import numpy as np

from tributary.operators.classify import NEWS_LABELS, classify_text, prediction_columns, trigram_model


def _brute(texts, labels, loader):
    score = loader()
    out = []
    for t in texts:
        if t is None:
            out.append((None, None))
            continue
        s = np.asarray(score([t], labels), dtype=float)[0]
        p = np.exp(s - s.max())
        i = int(np.argmax(s))
        out.append((labels[i], float(p[i] / p.sum())))
    return out


def test_matches_scoring_each_text_alone(spark):
    # Made-up texts for the test: NULL, empty, shorter than a trigram, non-Latin, repeats, a long one.
    texts = [
        "The parliament voted on the new election law.",
        "Shares and bonds fell as the central bank raised interest rates.",
        "The striker scored twice in the football final.",
        None,
        "",
        "ab",
        "Физика и технологии: новый квантовый компьютер",
        "The parliament voted on the new election law.",
        "sports " * 5000,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING").repartition(3)
    loader = trigram_model()
    got = {
        r["id"]: (r["label"], r["score"])
        for r in classify_text(df, "text", NEWS_LABELS, loader).select("id", *prediction_columns()).collect()
    }
    want = dict(enumerate(_brute(texts, NEWS_LABELS, loader)))
    assert got.keys() == want.keys()
    for k, (label, score) in want.items():
        assert got[k][0] == label
        assert (got[k][1] is None and score is None) or abs(got[k][1] - score) < 1e-12
    assert got[3] == (None, None)
    assert got[8][0] == "sports"


def test_model_loaded_once_per_task(spark):
    calls = spark.sparkContext.accumulator(0)
    base = trigram_model()

    def loader():
        calls.add(1)
        return base()

    df = spark.range(0, 2000, numPartitions=4).selectExpr("id", "concat('finance report ', id) AS text")
    out = classify_text(df, "text", NEWS_LABELS, loader).select("id", *prediction_columns())
    rows = out.collect()
    assert len(rows) == 2000
    assert calls.value == 4
