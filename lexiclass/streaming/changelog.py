"""An idempotent sink for update-mode streaming aggregates.

Every micro-batch's updated rows are written to their own partition
``batch_id=<n>`` with overwrite, so a batch replayed after a failure
replaces its earlier output instead of adding to it. Reading takes, per
key, the row of the latest batch: a grouping by key with partial
aggregation, not a window over a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangelogSink:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
              .parquet(f"{self.path}/batch_id={batch_id}"))

    def latest(self, spark: SparkSession) -> DataFrame:
        """The current value of every key."""
        rows = spark.read.option("basePath", self.path).parquet(f"{self.path}/batch_id=*")
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        newest = F.max_by(F.struct(*values), "batch_id")
        return (rows.groupBy(*self.keys).agg(newest.alias("v"))
                    .select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values]))
