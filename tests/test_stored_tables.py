"""Stored tables and streams must neither lose nor double rows."""

import pytest
from pyspark.sql import functions as F

from lexiclass.plans import corpus_jobs
from lexiclass.sources import tables
from lexiclass.streaming import labels


def test_failed_read_changes_nothing(spark, sf0001, tmp_path):
    table = labels.LabelTable(spark, str(tmp_path))
    rows = spark.read.parquet(f"{sf0001}/post_labels.parquet")
    table.upsert(rows, "first")
    before = table.state().count()
    damaged = tmp_path / "batch=first" / "part-damaged.parquet"
    damaged.write_text("made up for the test: not a Parquet file")
    table.upsert(rows.limit(3), "second")
    with pytest.raises(Exception):
        table.state().count()
    damaged.unlink()
    assert table.state().count() == before


def test_a_repeated_batch_replaces_itself(spark, sf0001, tmp_path):
    table = labels.LabelTable(spark, str(tmp_path))
    rows = spark.read.parquet(f"{sf0001}/post_labels.parquet")
    table.upsert(rows, "1")
    table.upsert(rows.limit(0), "2")
    stored = table.rows().count()
    table.upsert(rows, "1")
    assert table.rows().count() == stored == rows.select("post_id").distinct().count()


def test_append_adds_each_line_once(spark, sf0001, tmp_path):
    first = corpus_jobs.prepare_corpus(spark, sf0001, str(tmp_path)).count()
    again = corpus_jobs.prepare_corpus(spark, sf0001, str(tmp_path), mode="append")
    assert again.count() == first
    assert spark.read.text(f"{tmp_path}/lines").count() == 2 * first


def test_one_row_group_is_shared_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "INPUT_PARTITIONS", "spark.lexiclass.unset")
    rows = spark.range(0, 1_000_000, 1, 1).withColumn("x", F.rand(1))
    dealt = tables.spread(rows).withColumn("task", F.spark_partition_id())
    dealt = dealt.groupBy("task").agg(F.count("*").alias("n"), F.countDistinct("x")).collect()
    assert len(dealt) > 1 and sum(r["n"] for r in dealt) == 1_000_000
