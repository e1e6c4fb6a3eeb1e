"""Scoring documents for quality with supervised subword embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.subwords import TextClassifier, classify, fit_classifier, sample_labelled
from lexiclass.sources.tables import DOCUMENT_LABELS, DOCUMENTS, read_table

# A document counts as good from this score on.
GOOD_SCORE = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> TextClassifier:
    """Learn quality (0 or 1) from labelled documents that are not held out.

    The model sees a bounded sample of them and nothing but their texts.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out())
    return fit_classifier(sample_labelled(docs, usable, "quality"))


def score_quality(docs: DataFrame, model: TextClassifier, into: str = "score") -> DataFrame:
    """Add the probability that a text is good, from 0 to 1, to its row.

    A null or empty text gets what the model says without any feature. A model
    that never saw a good text scores 0, one that saw nothing 0.5.
    """
    if 1 not in model.classes:
        return docs.withColumn(into, F.lit(0.0 if model.classes else 0.5))
    return (classify(docs, model, into)
            .withColumn(into, F.element_at(into, model.classes.index(1) + 1)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; returns doc_id, held_out, score and predicted (0, 1)."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, data_dir, DOCUMENT_LABELS))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
