"""Plain-text line files: writing labeled lines and reading them back with ids.

Reading gives every line a ``doc_id`` equal to its line number within its
folder (files in path order), which does not depend on how the files are
split into partitions: each split counts its own lines, and one small table
of per-split counts (one row per split) gives the offsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_line_folders(lines: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Write each ``file`` value's lines to ``root/file=<name>/`` in line_id
    order, one line per row followed by a line feed.

    Range partitioning by (file, line_id) orders the part files; each task
    sorts and writes its own range.
    """
    (lines.repartitionByRange("file", "line_id").sortWithinPartitions("file", "line_id")
          .select("file", "value")
          .write.mode(mode).partitionBy("file").text(root))


def read_numbered_lines(spark: SparkSession, root: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Lines of a text folder as (group..., doc_id, value).

    LF, CR and CRLF all end a line. ``doc_id`` is the 0-based line number
    within each group (for example the ``file`` partition), in file path
    order; it is the same on every read whatever the split size.
    """
    # Partition values are read as strings: a file named "007" stays "007".
    schema = ", ".join(["value string"] + [f"`{c}` string" for c in group_cols])
    raw = spark.read.schema(schema).text(root).select(
        *group_cols, "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"))
    splits = (raw.groupBy(*group_cols, "_path", "_start")
                 .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*group_cols).orderBy("_path", "_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(offsets.select(*group_cols, "_path", "_start", "_first", "_offset"),
                        [*group_cols, "_path", "_start"])
    return numbered.select(*group_cols, (F.col("_offset") + F.col("_mid") - F.col("_first"))
                           .cast("long").alias("doc_id"), "value")


def read_labeled_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Text files, or folders of them, as (line_id, file, value) rows.

    ``paths`` maps the name that a job knows a file by to its path. Line ids
    count from 0 within each file.
    """
    files = [read_numbered_lines(spark, path).select(
        F.col("doc_id").alias("line_id"), F.lit(name).alias("file"), "value")
        for name, path in paths.items()]
    return reduce(DataFrame.unionAll, files)
