"""Properties that must hold whatever the data or its partitioning."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiclass.functions.text import java_hash_bucket
from lexiclass.operators import ranking
from lexiclass.plans import line_reports, nb_reports

from test_text import java_hash


def test_report_does_not_depend_on_partitioning(spark, sf001):
    before = {tuple(r) for r in nb_reports.evaluation_histogram(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        after = {tuple(r) for r in nb_reports.evaluation_histogram(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert before == after


def test_split_is_disjoint_and_complete(spark, sf001):
    split = line_reports.train_test_split(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/labeled_lines.parquet")
    assert split.count() == lines.count() == split.select("doc_id").distinct().count()
    assert set(r["split"] for r in split.select("split").distinct().collect()) == {"train", "test"}


def test_shares_sum_to_100_for_every_document(spark, sf0001):
    sd = nb_reports.evaluation_documents(spark, sf0001)
    totals = sd.docs.select(F.aggregate("shares", F.lit(0.0), lambda a, x: a + x).alias("t"))
    assert all(math.isclose(r["t"], 100.0, rel_tol=1e-9) for r in totals.collect())


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=20))
def test_java_hash_of_any_text(spark, terms):
    df = spark.createDataFrame([(t,) for t in terms], "t string")
    got = [r[0] for r in df.select(java_hash_bucket("t", 10000)).collect()]
    assert got == [((java_hash(t) % 10000) + 10000) % 10000 for t in terms]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-50, 0), min_size=1, max_size=8))
def test_top_k_is_best_three(spark, scores):
    df = spark.createDataFrame([([float(s) for s in scores],)], "scores array<double>")
    df = df.withColumn("shares", ranking.shares("scores"))
    cands = df.select(ranking.top_k_candidates("scores", "shares").alias("c")).first()["c"]
    expected = sorted(range(len(scores)), key=lambda i: (-scores[i], i))[:3]
    assert [c["idx"] for c in cands] == expected


def test_heavy_terms_meet_error_bounds(spark, sf001):
    got = {r["term"]: r["est_count"] for r in line_reports.approx_top_terms(spark, sf001).collect()}
    docs = line_reports.analyze_ngrams(spark, sf001)
    usable = spark.read.parquet(f"{sf001}/labeled_lines.parquet")
    from lexiclass.operators.lines import parse_labeled_lines
    out_ids = parse_labeled_lines(usable.where(F.col("file") == "out")).select("doc_id")
    exact = (docs.join(out_ids, "doc_id").select(F.explode("terms").alias("term"))
                 .groupBy("term").count().collect())
    total = sum(r["count"] for r in exact)
    for r in exact:
        if r["count"] >= 0.002 * total:
            assert got.get(r["term"]) == r["count"]
        if r["count"] < 0.0005 * total:
            assert r["term"] not in got
    assert all(abs(got[t] - c) <= 0.0005 * total for t, c in
               ((r["term"], r["count"]) for r in exact) if t in got)
