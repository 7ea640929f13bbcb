"""Document jobs: topic classification of every stored document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.classify import NEWS_LABELS, classify_text, prediction_columns, trigram_model
from tributary.sources.tables import table


def classify_documents(spark: SparkSession, root: str, loader=None) -> DataFrame:
    """Each document's best news topic among the six candidate labels, with its score.

    ``loader`` supplies the model (loaded once per task); the default is the
    trigram-similarity stand-in, which needs no model files.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = classify_text(docs, "text", NEWS_LABELS, loader or trigram_model())
    return scored.select("doc_id", *prediction_columns())
