"""Learning from unlabeled posts and comparing classifiers, against hand-made values."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from lexiclass.operators import self_training
from lexiclass.plans.classifier_jobs import class_comparison


def test_learning_from_unlabeled(spark):
    rng = np.random.default_rng(4)
    counts = rng.poisson(0.4, (40, 6)).astype(float)
    counts[39] = 0
    labels = [0, 1, 2, 1] + [None] * 36
    likelihood = prior = None
    shares = np.zeros((40, 3))
    shares[range(4), labels[:4]] = 1
    for _ in range(5):
        n_docs, n_terms = shares.sum(0), shares.T @ counts
        prior = np.log((n_docs + 1) / (n_docs.sum() + 3))
        likelihood = np.log((n_terms + 1) / (n_terms.sum(1, keepdims=True) + 6))
        scores = np.exp(prior + counts @ likelihood.T)
        shares[4:] = (scores / scores.sum(1, keepdims=True))[4:]
    docs = spark.createDataFrame([(i, label, c.tolist()) for i, (label, c) in enumerate(zip(labels, counts))],
                                 "id int, class_index int, counts array<double>")
    docs = docs.select("id", "class_index", array_to_vector("counts").alias("features"))
    model = self_training.fit_with_unlabeled(docs, rounds=4)
    found = self_training.with_probabilities(docs.where("class_index is null"), model).orderBy("id").collect()
    assert np.allclose([r.probabilities for r in found], shares[4:], atol=1e-9)
    assert np.allclose(model.pi.toArray(), prior) and np.allclose(model.theta.toArray(), likelihood)


def test_class_comparison(spark):
    predictions = spark.createDataFrame(
        [(1.0, 1.0, 2.0), (1.0, 2.0, 1.0), (2.0, 2.0, 2.0), (1.0, 1.0, 1.0)], "label double, nb double, lr double")
    index = spark.createDataFrame([(1, "a"), (2, "b"), (3, "untested")], "label long, category string")
    rows = {r.category: tuple(r)[1:] for r in class_comparison(predictions, index).collect()}
    assert rows["a"] == (3, 2, 2, pytest.approx(0.8), 2, 2, pytest.approx(0.8))
    assert rows["b"] == (1, 2, 1, pytest.approx(2 / 3), 2, 1, pytest.approx(2 / 3))
    assert rows["untested"] == (0, 0, 0, None, 0, 0, None)
