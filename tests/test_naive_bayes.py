"""Scores from the model tables against the broadcast model, and beyond its limit."""

import pytest
from pyspark.sql import functions as F

from lexiclass.operators import naive_bayes as nb


def test_join_gives_the_scores_of_the_broadcast_model(spark):
    train = spark.createDataFrame(
        [(1.0, [1, 1, 2]), (1.0, []), (2.0, [2, 3]), (5.0, [7])], "label double, buckets array<int>")
    docs = spark.createDataFrame([(1, [1, 2, 2, 9]), (2, []), (3, [7])], "doc_id long, buckets array<int>")
    scorer = nb.fit(train, 10)
    expected = nb.score_rows(nb.with_scores(docs, scorer), scorer).collect()
    joined = nb.score_by_join(docs, *nb.fit_tables(train, 10), 10).collect()
    assert len(joined) == len(expected) == 9
    scores = {(r["doc_id"], r["class"]): r["score"] for r in joined}
    for r in expected:
        assert scores[r["doc_id"], r["class"]] == pytest.approx(r["score"])


def test_join_scores_more_classes_than_a_broadcast_model_holds(spark):
    train = spark.range(1200).select(F.col("id").cast("double").alias("label"),
                                     F.array(F.col("id").cast("int")).alias("buckets"))
    with pytest.raises(ValueError, match="score_by_join"):
        nb.fit(train)
    docs = spark.createDataFrame([(1, [1100]), (2, [3])], "doc_id long, buckets array<int>")
    scores = nb.score_by_join(docs, *nb.fit_tables(train))
    best = scores.groupBy("doc_id").agg(F.max_by("class", "score").alias("best"), F.count("*").alias("n"))
    assert sorted(tuple(r) for r in best.collect()) == [(1, 1100.0, 1200), (2, 3.0, 1200)]


def test_sums_of_classes_give_the_model_of_their_documents(spark):
    # Class 2 has one document, class 3 only documents without terms.
    docs = spark.createDataFrame([(1.0, [1, 1, 4]), (1.0, [4]), (1.0, []), (2.0, [0, 3]), (3.0, []), (3.0, [])],
                                 "label double, buckets array<int>")
    model, summed = nb.fit(docs, 5).model, nb.fit(nb.class_sums(docs, 5), 5).model
    assert summed.pi.toArray() == pytest.approx(model.pi.toArray(), abs=1e-12)
    assert summed.theta.toArray() == pytest.approx(model.theta.toArray(), abs=1e-12)
