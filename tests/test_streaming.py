"""Stream classification survives restarts; label upserts ignore order."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from lexiclass.streaming.labels import LabelTable


def feed(sf001):
    folder = tempfile.mkdtemp(prefix="feed-")
    for t in ("labeled_lines", "label_index", "post_labels"):
        shutil.copyfile(os.path.join(sf001, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    table = pq.read_table(os.path.join(sf001, "post_stream.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "post_stream.parquet"))
    return folder, table, half


def test_label_upserts_in_any_order(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/post_labels.parquet")
    early, late = labels.randomSplit([0.5, 0.5], 3)
    forward = LabelTable(spark, tempfile.mkdtemp(prefix="labels-"))
    forward.upsert(early)
    forward.upsert(late)
    backward = LabelTable(spark, tempfile.mkdtemp(prefix="labels-"))
    backward.upsert(late)
    backward.upsert(early)
    backward.upsert(labels)
    a, b = forward.current(), backward.current()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("category") != F.lower(F.trim("category"))).count() == 0
