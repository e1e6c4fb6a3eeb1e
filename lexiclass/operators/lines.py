"""Labeled-line operators: parsing, quarantine, splits, folds and targets.

All of them are projections and filters over the line table, so they run in
the scan stage without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.functions.lines import (
    fold_number, parsed_label, split_name, text_field, unusable_reason)


def with_label_and_text(lines: DataFrame, value_col: str = "value",
                        truncate: bool = False) -> DataFrame:
    """Add ``label`` (null when unusable) and ``text`` to raw lines."""
    return (lines.withColumn("label", parsed_label(value_col))
                 .withColumn("text", text_field(value_col, truncate)))


def parse_labeled_lines(lines: DataFrame, on_error: str = "quarantine",
                        truncate: bool = False) -> DataFrame:
    """Usable lines as (doc_id, file, label, text); doc_id = line_id.

    ``on_error='fail'`` raises on the first unusable line instead of leaving
    it to :func:`quarantined_lines`. ``truncate`` drops text after a second
    separator.
    """
    parsed = with_label_and_text(lines, truncate=truncate)
    if on_error == "fail":
        parsed = parsed.withColumn(
            "label",
            F.when(parsed["label"].isNull(),
                   F.raise_error(F.concat(F.lit("unusable label in line "),
                                          F.col("line_id").cast("string"))))
            .otherwise(parsed["label"]))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return (parsed.where(F.col("label").isNotNull())
                  .select(F.col("line_id").alias("doc_id"), "file", "label", "text"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines without a usable label: (line_id, file, value, reason)."""
    reason = unusable_reason("value")
    return (lines.select("line_id", "file", "value", reason.alias("reason"))
                 .where(F.col("reason").isNotNull()))


def parse_unlabeled_lines(lines: DataFrame, truncate: bool = False) -> DataFrame:
    """Lines to score: (doc_id, file, text); the label field is ignored."""
    return lines.select(F.col("line_id").alias("doc_id"), "file",
                        text_field("value", truncate).alias("text"))


def train_test_split(df: DataFrame, key: str = "doc_id", seed: int = 42,
                     train_percent: int = 70) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a hash of the key."""
    return df.withColumn("split", split_name(key, seed, train_percent))


def assign_folds(df: DataFrame, key: str = "doc_id", seed: int = 42, folds: int = 3) -> DataFrame:
    """Add ``fold`` (0..folds-1) from a hash of the key."""
    return df.withColumn("fold", fold_number(key, seed, folds))


def binarize_label(df: DataFrame, positive: float = 1.0, label_col: str = "label",
                   target_col: str = "target") -> DataFrame:
    """One-vs-rest target: 1.0 where the label equals ``positive``, else 0.0."""
    return df.withColumn(target_col, F.when(F.col(label_col) == positive, 1.0).otherwise(0.0))
