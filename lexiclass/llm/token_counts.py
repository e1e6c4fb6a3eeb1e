"""Exact token totals for every context limit, from a histogram of lengths.

Documents are encoded once and reduced to how many have each length. Sums over
the tail of that histogram then answer, for every limit at once, how many
documents fit, how many tokens remain when longer ones are cut there, and at
which length any quantile lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiclass.llm.storage import saved
from lexiclass.llm.tokens import encoder, rank_table
from lexiclass.sources.tables import DOCUMENTS, read_table

# Neighbouring lengths summed together before the tail sums cross blocks.
LENGTHS_PER_BLOCK = 256


def token_lengths(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row (n_tokens) per document; null and empty texts have length 0."""
    ranks = rank_table(tokenizer_dir)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for batch in batches:
            counts = [len(encode(value.as_py())) for value in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select(text).mapInArrow(lengths, "n_tokens long")


def context_limits(lengths: DataFrame) -> DataFrame:
    """Totals for every limit that is some document's length.

    Returns n_tokens (the limit), documents of exactly that length,
    documents_longer, total_tokens of the corpus, truncated_tokens (what is
    left when each document is cut to the limit) and quantile (share of the
    documents that fit). Limits between two rows follow from the lower row:
    truncated_tokens grows by documents_longer per token. Without documents
    there are no rows.
    """
    histogram = (saved(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")), "lengths")
                 .withColumn("block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK)))
    tokens = F.col("n_tokens") * F.col("documents")
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (histogram.groupBy("block")
              .agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
              .select("block",
                      F.coalesce(F.sum("d").over(later_blocks), F.lit(0)).alias("documents_after"),
                      F.coalesce(F.sum("t").over(later_blocks), F.lit(0)).alias("tokens_after"),
                      F.sum("d").over(everything).alias("all_documents"),
                      F.sum("t").over(everything).alias("total_tokens")))
    longer = (Window.partitionBy("block").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    within = histogram.select(
        "block", "n_tokens", "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_within"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_within"))
    return (within.join(blocks, "block")
            .withColumn("documents_longer", F.col("documents_within") + F.col("documents_after"))
            .select("n_tokens", "documents", "documents_longer", "total_tokens",
                    (F.col("total_tokens") - F.col("tokens_within") - F.col("tokens_after")
                     + F.col("n_tokens") * F.col("documents_longer")).alias("truncated_tokens"),
                    (1 - F.col("documents_longer") / F.col("all_documents")).alias("quantile")))


def document_context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the document table for every context limit."""
    return context_limits(token_lengths(read_table(spark, data_dir, DOCUMENTS)))
