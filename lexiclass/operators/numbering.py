"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.session import scratch_path


def number_rows(df: DataFrame, group: str, order: list[str], out: str = "rank") -> DataFrame:
    """Number the rows of every group from 1 in ascending order.

    The rows are dealt out by ranges of (group, order), so a group that holds most
    of them is sorted by many tasks. Each range numbers its own rows and adds
    how many rows of the group the ranges before it have. ``order`` must tell the
    rows of a group apart.
    """
    spark = df.sparkSession
    # Stored, because ranges are cut at sampled places: a second run could differ.
    path = scratch_path(spark, "ranges")
    (df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id())
       .write.parquet(path))
    rows = spark.read.parquet(path)
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
               .select(F.col(group).alias("_group"), F.col("_range").alias("_of"),
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    own = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return (rows.withColumn("_own", own)
            .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
            .withColumn(out, (F.col("_own") + F.col("_offset")).cast("long"))
            .drop("_group", "_of", "_range", "_own", "_offset"))
