"""Current moderator labels per post, kept by upserts.

A post's current label is its row with the greatest ``labeled_at``; on equal
times a non-null category beats a withdrawal (null), then the smallest
normalized name wins. That choice is a minimum over one ordering key, so
merging is commutative and idempotent: batches may arrive in any order and
more than once. The table therefore only appends label rows, and reading picks
the current one of every post. Withdrawals are rows like others (an older label
arriving later must not revive the post); the current-label view leaves them out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.streaming.batches import read_batches, write_batch

STATE_SCHEMA = "post_id bigint, category string, labeled_at timestamp, labeler string"


# White space trimmed from both ends of a category name.
TRIMMED = " \t\n\r\f\u000b"


def normalized_category(category: Column | str) -> Column:
    """Category trimmed of surrounding white space and lowercased."""
    col = F.col(category) if isinstance(category, str) else category
    return F.lower(F.trim(col, F.lit(TRIMMED)))


def current_labels(rows: DataFrame) -> DataFrame:
    """The winning row per post (tombstones included), from any label rows."""
    cat = normalized_category("category")
    key = F.struct((-F.unix_micros("labeled_at")).alias("newest"),
                   F.when(cat.isNull(), 1).otherwise(0).alias("withdrawn"),
                   cat.alias("category"), F.col("labeler").alias("labeler"),
                   F.col("labeled_at").alias("labeled_at"))
    return (rows.groupBy("post_id").agg(F.min(key).alias("w"))
                .select("post_id", F.col("w.category").alias("category"),
                        F.col("w.labeled_at").alias("labeled_at"),
                        F.col("w.labeler").alias("labeler")))


class LabelTable:
    """Label rows under ``root_dir``, one partition per batch."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.root_dir = root_dir.rstrip("/")

    def rows(self) -> DataFrame:
        """All label rows received so far, with their batch."""
        return read_batches(self.spark, self.root_dir, STATE_SCHEMA)

    def state(self) -> DataFrame:
        """The current row of every post, withdrawals included."""
        return current_labels(self.rows())

    def upsert(self, rows: DataFrame, batch: str | None = None) -> None:
        """Add label rows: they insert, replace or withdraw labels.

        Rows under the name of an earlier batch replace that batch. Only what is
        left to decide within the batch is stored: one row per post.
        """
        write_batch(current_labels(rows), self.root_dir, batch or uuid.uuid4().hex)

    def current(self, rows: DataFrame | None = None) -> DataFrame:
        """Posts whose current label names a category, from all rows or some posts' rows."""
        return current_labels(self.rows() if rows is None else rows).where(F.col("category").isNotNull())
