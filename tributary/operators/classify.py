"""Zero-shot text classification as a Spark job.

``classify_text`` picks, for every text, the best of a set of candidate labels. The
model comes from the caller as a ``loader``: a function of no arguments that returns
a scorer ``(texts, labels) -> array of shape (len(texts), len(labels))``. An iterator
pandas UDF calls ``loader`` once per task and reuses the scorer for every Arrow batch
of that task, so an expensive model is loaded once per task, not once per batch or
row. Texts stay on the executors; the output has one row per input row.

``trigram_model`` is a stand-in scorer that needs no model files: cosine similarity
between hashed character-trigram counts of the whole text and of each label. It
lets the job run anywhere; a real deployment passes a loader for its own model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Scorer = Callable[[Sequence[str], Sequence[str]], np.ndarray]

# The six candidate labels of the news-topic classification job.
NEWS_LABELS = ["politics", "finance", "sports", "science and technology", "pop culture", "breaking news"]


def classify_text(
    df: DataFrame, text_col: str, labels: Sequence[str], loader: Callable[[], Scorer], out: str = "prediction"
) -> DataFrame:
    """``df`` with struct column ``out`` = (``label``, ``score``): the best-scoring
    label (ties go to the earlier label) and its share of the softmax over all labels.
    A NULL text gets a NULL prediction."""
    labels = list(labels)

    @F.pandas_udf("label string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = loader()
        for texts in batches:
            present = texts.notna().to_numpy()
            best = np.full(len(texts), None, dtype=object)
            share = np.full(len(texts), np.nan)
            if present.any():
                scores = np.asarray(scorer(texts[present].tolist(), labels), dtype=float)
                top = scores.argmax(axis=1)
                z = np.exp(scores - scores.max(axis=1, keepdims=True))
                best[present] = [labels[i] for i in top]
                share[present] = z[np.arange(len(top)), top] / z.sum(axis=1)
            yield pd.DataFrame({"label": best, "score": share})

    return df.withColumn(out, F.when(F.col(text_col).isNotNull(), predict(F.col(text_col))))


def trigram_vector(text: str, dim: int) -> np.ndarray:
    """Counts of the hashed character trigrams of the whole lower-cased text (UTF-8 bytes)."""
    b = np.frombuffer(text.lower().encode("utf-8"), dtype=np.uint8).astype(np.int64)
    if len(b) < 3:
        return np.zeros(dim)
    codes = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    return np.bincount((codes * 2654435761) % dim, minlength=dim).astype(float)


def trigram_model(dim: int = 4096, temperature: float = 0.05) -> Callable[[], Scorer]:
    """Loader of the stand-in scorer: cosine similarity of trigram vectors over
    ``temperature`` (a smaller temperature gives a sharper softmax)."""

    def load() -> Scorer:
        cache: dict[str, np.ndarray] = {}

        def unit(text: str) -> np.ndarray:
            v = trigram_vector(text, dim)
            n = np.linalg.norm(v)
            return v / n if n else v

        def score(texts: Sequence[str], labels: Sequence[str]) -> np.ndarray:
            for lab in labels:
                if lab not in cache:
                    cache[lab] = unit(lab)
            lab = np.stack([cache[x] for x in labels])
            return np.array([lab @ unit(t) for t in texts]).reshape(len(texts), len(labels)) / temperature

        return score

    return load


def prediction_columns(out: str = "prediction") -> list[Column]:
    return [F.col(f"{out}.label").alias("label"), F.col(f"{out}.score").alias("score")]
