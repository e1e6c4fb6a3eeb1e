"""Tables that grow by batches: plain Parquet, one partition per batch.

Writing a batch again replaces its partition and nothing else, so a batch that a
stopped run repeats counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiclass.sources.tables import read_if_written


def write_batch(rows: DataFrame, path: str, batch: str | int) -> None:
    """Store all rows as one batch."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def write_partitions(rows: DataFrame, path: str, batch: str) -> None:
    """Store rows as the batches that their ``batch`` column names."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(batch).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str, batch: str = "batch string") -> DataFrame:
    """All batches with the column that names them; no rows before the first one."""
    return read_if_written(spark, path, f"{schema}, {batch}")
