"""A corpus table kept current by merging crawls of the listing log.

Every crawl is a partition of plain Parquet with its listings and their path
status. Reading takes the newest listing of each path and leaves out the paths
whose newest one is not kept, so an older listing applied late can't bring a
deleted file back. Crawls may thus be applied in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.text import strip_line_breaks
from lexiclass.sources import corpus
from lexiclass.streaming.batches import read_batches, write_partitions

SCHEMA = ("path string, category string, status string, listed_at timestamp, "
          "modified timestamp, text string")
# The partition of a crawl: its time in microseconds.
CRAWL = "crawl"


class CorpusTable:
    """Listings of all applied crawls under ``root_dir``."""

    def __init__(self, spark: SparkSession, root_dir: str, corpus_root: str = corpus.DEFAULT_ROOT,
                 encoding: str = corpus.DEFAULT_ENCODING):
        self.spark = spark
        self.root_dir = root_dir.rstrip("/")
        self.corpus_root = corpus_root
        self.encoding = encoding

    def listings(self) -> DataFrame:
        """The listings of every crawl; rows that the log repeats are repeated here."""
        return read_batches(self.spark, self.root_dir, SCHEMA, f"{CRAWL} long")

    def state(self) -> DataFrame:
        """All paths with their latest listing, also those that are not kept."""
        fields = ["category", "status", "listed_at", "modified", "text"]
        return (self.listings().groupBy("path").agg(F.max_by(F.struct(*fields), "listed_at").alias("s"))
                    .select("path", *[f"s.{field}" for field in fields]))

    def current(self) -> DataFrame:
        """The corpus: kept paths only."""
        return (self.state().where(F.col("status") == corpus.KEPT)
                    .select("path", "category", "listed_at", "modified", "text"))

    def merge(self, log: DataFrame) -> None:
        """Store all crawls of a listing log; crawls stored before are replaced."""
        listings = corpus.classify_paths(log.withColumn("n_bytes", F.length("content")), self.corpus_root)
        text = strip_line_breaks(corpus.decode_text(F.col("content"), self.encoding), " ")
        write_partitions(listings.select(
            "path", "category", "status", "listed_at", "modified",
            F.when(F.col("status") == corpus.KEPT, text).alias("text"),
            F.unix_micros("listed_at").alias(CRAWL)), self.root_dir, CRAWL)

    def apply_log(self, log: DataFrame) -> None:
        """Store the crawls of the log that the table doesn't have yet."""
        stored = self.listings().select(CRAWL).distinct()
        self.merge(log.join(F.broadcast(stored), F.unix_micros("listed_at") == F.col(CRAWL), "left_anti"))
