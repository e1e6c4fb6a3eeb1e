"""Naive Bayes that learns from unlabeled documents too.

Each round gives every unlabeled document a probability per class and fits the
model again, with the document counted in each class by that fraction. A round is
one pass over the stored vectors: nothing but the model (classes x buckets) is
carried from one to the next.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10


def with_probabilities(docs: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add ``probabilities``: one per class, in the order of the class numbers."""
    scored = model.transform(docs.select("*", F.col("features").alias("_features")))
    return (scored.withColumn("probabilities", vector_to_array("_probability"))
            .drop("_features", "_raw", "_probability", "_prediction"))


def fit_with_unlabeled(docs: DataFrame, rounds: int = ROUNDS, smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit on (class_index, features); a null class marks an unlabeled document.

    ``class_index`` counts from 0 without gaps. ``docs`` is read once per round, so
    pass a stored table.
    """
    estimator = NaiveBayes(featuresCol="_features", labelCol="class_index", weightCol="weight", smoothing=smoothing,
                           rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction")
    labeled = docs.where(F.col("class_index").isNotNull()).select(
        F.col("class_index").cast("double"), F.lit(1.0).alias("weight"), F.col("features").alias("_features"))
    unlabeled = docs.where(F.col("class_index").isNull()).select("features")
    model = estimator.fit(labeled)
    for _ in range(rounds):
        shares = with_probabilities(unlabeled, model).select(
            F.posexplode("probabilities").alias("class_index", "weight"), F.col("features").alias("_features"))
        model = estimator.fit(labeled.unionByName(shares.withColumn("class_index", F.col("class_index").cast("double"))))
    return model
