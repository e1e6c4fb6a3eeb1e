"""Splitting labeled lines into a training and a validation file of exact sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.lines import SEPARATOR
from lexiclass.operators.lines import quarantined_lines, with_label_and_text
from lexiclass.operators.numbering import number_rows
from lexiclass.plans.nb_reports import TRAIN_FILE, VALIDATION_FILE
from lexiclass.session import scratch_path
from lexiclass.sources import tables
from lexiclass.sources.lines import read_labeled_lines, write_line_folders
from lexiclass.streaming.posts import MODEL_FILE

TRAIN_TENTHS = 7


def split_by_text(docs: DataFrame, seed: int = 42, tenths: int = TRAIN_TENTHS) -> DataFrame:
    """Add ``file`` to (doc_id, label, text, ...) rows.

    Seven tenths of the distinct texts of every class, rounded, go to the training
    file: the first ones by a hash of the text. A text belongs to the class of its
    lowest doc_id, and all its lines go where it goes, so none is in both files.
    """
    docs = docs.withColumn("_text", F.md5(F.concat(F.lit(f"{seed}:"), "text")))
    texts = number_rows(docs.groupBy("_text").agg(F.min_by("label", "doc_id").alias("class")), "class", ["_text"])
    sizes = texts.groupBy("class").agg(F.count(F.lit(1)).alias("size"))
    first = F.col("rank") <= F.floor((F.col("size") * tenths + 5) / 10)
    files = texts.join(sizes, "class").select(
        "_text", F.when(first, TRAIN_FILE).otherwise(VALIDATION_FILE).alias("file"))
    return docs.drop("file").join(files, "_text").drop("_text")


def write_training_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write both files and the unusable lines; returns doc_id, label and file.

    ``out_dir/files/file=input`` and ``file=validation`` are what
    ``nb_evaluate_files`` reads.
    """
    quarantined_lines(lines).write.parquet(f"{out_dir}/quarantine")
    # A line that is only a label gets the separator that it lacks.
    whole = F.when(F.col("value").contains(SEPARATOR), F.col("value")).otherwise(F.concat("value", F.lit(SEPARATOR)))
    docs = (with_label_and_text(lines).where("label IS NOT NULL")
            .withColumnRenamed("line_id", "doc_id").withColumn("value", whole))
    split_by_text(docs).select("doc_id", "label", "file", "value").write.parquet(f"{out_dir}/lines")
    split = spark.read.parquet(f"{out_dir}/lines")
    write_line_folders(split.withColumnRenamed("doc_id", "line_id"), f"{out_dir}/files")
    return split.select("doc_id", "label", "file")


def make_training_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the converter's output into the two files that the evaluation reads."""
    lines = tables.labeled_lines(spark, data_dir, [MODEL_FILE])
    return write_training_files(spark, lines, out_dir or scratch_path(spark, "training_files"))


def split_training_file(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The same for a text file of labeled lines."""
    return write_training_files(spark, read_labeled_lines(spark, {MODEL_FILE: path}), out_dir)
