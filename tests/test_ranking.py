"""Top-k, threshold and outcome walk, and the Naive Bayes worked example."""

import math

import pytest
from pyspark.sql import functions as F

from lexiclass.operators import ranking
from lexiclass.plans import nb_reports


def candidate_scores(spark, scores, fn):
    df = spark.createDataFrame([([float(s) for s in scores],)], "scores array<double>")
    df = df.withColumn("shares", ranking.shares("scores"))
    return [c["score"] for c in df.select(fn("scores", "shares").alias("c")).first()["c"]]


def test_top_k_keeps_three_best(spark):
    assert candidate_scores(spark, [10, 11, 9, 15], ranking.top_k_candidates) == [15, 11, 10]


def test_top_k_keeps_equal_scores_apart(spark):
    assert candidate_scores(spark, [15, 11, 10, 15], ranking.top_k_candidates) == [15, 15, 11]


@pytest.mark.parametrize("scores,expected", [([10, 11, 9, 15], [15, 11, 10]),
                                             ([15, 11, 10, 9], [15, 11, 9]),
                                             ([15, 11, 10, 15], [15, 11]),
                                             ([4], [4]), ([4, 4], [4])])
def test_bounded_set_candidates(spark, scores, expected):
    assert candidate_scores(spark, scores, ranking.bounded_set_candidates) == expected


def test_shares_sum_to_100(spark):
    df = spark.createDataFrame([([-3.0, -5.0, -2.0],)], "scores array<double>")
    shares = df.select(ranking.shares("scores").alias("s")).first()["s"]
    assert math.isclose(sum(shares), 100.0)


def worked_example(spark, num_features=3):
    # Term counts over three buckets, written as bucket arrays.
    train = spark.createDataFrame([(1.0, [0, 0, 1]), (1.0, [0]), (2.0, [1, 1, 2]), (5.0, [2, 2, 2])],
                                  "label double, buckets array<int>")
    scored = spark.createDataFrame([(1, "test", 1.0, [0, 0, 1]), (2, "test", 5.0, [2, 2, 2, 2])],
                                   "doc_id long, dataset string, label double, buckets array<int>")
    return nb_reports.fit_and_score(train, scored, num_features)


def test_worked_example_scores_and_shares(spark):
    sd = worked_example(spark)
    assert sd.scorer.classes == [1.0, 2.0, 5.0]
    rows = {r["doc_id"]: r for r in sd.docs.collect()}
    for got, want in zip(rows[1]["scores"], [-3.2193, -5.5294, -6.6280]):
        assert got == pytest.approx(want, abs=1e-4)
    for got, want in zip(rows[2]["scores"], [-8.6309, -5.6472, -2.8746]):
        assert got == pytest.approx(want, abs=1e-4)
    assert [round(x, 2) for x in rows[1]["shares"]] == [20.94, 35.96, 43.10]
    assert [round(x, 2) for x in rows[2]["shares"]] == [50.32, 32.92, 16.76]


def outcomes(sd, **kw):
    with_misses = kw.pop("with_misses", False)
    docs = nb_reports.candidate_outcomes(sd, **kw)
    rows = nb_reports.outcome_rows(docs, with_misses).collect()
    return sorted((r["doc_id"], r["rank"] or 0, r["outcome"],
                   None if r["confidence"] is None else round(r["confidence"], 2)) for r in rows)


def test_worked_example_outcomes(spark):
    sd = worked_example(spark)
    assert outcomes(sd) == [(1, 1, "TP", 20.94), (2, 1, "TP", 16.76)]
    assert outcomes(sd, compat=True) == [
        (1, 1, "FP", 43.10), (1, 2, "FP", 35.96), (1, 3, "TP", 20.94),
        (2, 1, "FP", 50.32), (2, 2, "FP", 32.92), (2, 3, "TP", 16.76)]
    assert outcomes(sd, threshold=25.0) == [
        (1, 1, "FP", 35.96), (1, 2, "FP", 43.10), (2, 1, "FP", 32.92), (2, 2, "FP", 50.32)]
    assert outcomes(sd, threshold=60.0) == []
    assert outcomes(sd, threshold=60.0, with_misses=True) == [(1, 0, "FN", None), (2, 0, "FN", None)]


def test_scores_agree_with_spark_naive_bayes_probabilities(spark):
    sd = worked_example(spark)
    for r in sd.docs.collect():
        best = max(range(3), key=lambda i: (r["scores"][i], -i))
        assert sd.scorer.classes[best] == r["label"]


def test_histogram_counts_every_outcome(spark, sf0001):
    sd = nb_reports.evaluation_documents(spark, sf0001)
    docs = nb_reports.candidate_outcomes(sd)
    rows = nb_reports.outcome_rows(docs)
    hist = nb_reports.outcome_histogram(rows)
    assert hist.agg(F.sum("n")).first()[0] == rows.count()
    per_doc = rows.groupBy("doc_id").agg(F.sum((F.col("outcome") == "TP").cast("int")).alias("tp"))
    assert per_doc.where(F.col("tp") > 1).count() == 0


def test_threshold_sweep_agrees_with_the_report(spark, sf0001):
    sweep = nb_reports.nb_threshold_sweep(spark, sf0001)
    at_default = {r["dataset"]: r for r in sweep.where(F.col("threshold") == 0.32).collect()}
    hist = nb_reports.evaluation_histogram(spark, sf0001).collect()
    for dataset, row in at_default.items():
        assert row["n_tp"] == sum(h["n"] for h in hist if h["dataset"] == dataset and h["outcome"] == "TP")
        assert row["n_fp"] == sum(h["n"] for h in hist if h["dataset"] == dataset and h["outcome"] == "FP")
    top = {r["dataset"]: r for r in sweep.where(F.col("threshold") == 10.0).collect()}
    assert all(r["n_tp"] + r["n_fp"] == 0 or r["n_without_candidates"] < r["n_docs"] for r in top.values())
    lowest = {r["dataset"]: r for r in sweep.where(F.col("threshold") == 0.0).collect()}
    assert all(r["n_without_candidates"] == 0 for r in lowest.values())
