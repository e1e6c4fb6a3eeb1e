"""Intermediate tables in the session's shared scratch folder, and keys into them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclass.session import scratch_path

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: later steps read the files, which outlive any executor,
    and never repeat the work behind them. So the shuffle files of that work
    are dropped at once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> list[Column]:
    """Two hashes that together name a row, also where ids are null or repeat."""
    return [F.xxhash64("doc_id", "text").alias("key_a"),
            F.hash("text", "doc_id").bitwiseAND(0x7FFFFFFF).alias("key_b")]
