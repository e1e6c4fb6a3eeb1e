"""Topics of unlabeled texts.

Texts are first clustered by their weighted words. A Naive Bayes model of the
clusters then takes turns with them: it assigns every text anew and is fitted
again, which sharpens the topics and gives the model that new texts need.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPICS = 20
# The most frequent words tell topics apart, but for those that this share of the
# texts use (or this number, in a small collection).
VOCABULARY = 20_000
COMMON_SHARE, COMMON_TEXTS = 0.05, 20
# Words that fewer texts use say nothing about what texts have in common.
FEWEST_TEXTS = 5
# Starts of the clustering, of which the tightest wins, and turns of the model.
STARTS = 4
TURNS = 10
TYPICAL_WORDS = 10


def fit_topics(texts: DataFrame, n_topics: int = TOPICS, vocabulary: int = VOCABULARY) -> PipelineModel:
    """Learn at most ``n_topics`` topics from the column ``words`` (array of strings).

    Equal texts count once, so a text that is posted again and again is no topic.
    """
    texts = texts.select("words").distinct().cache()
    common = max(COMMON_TEXTS, COMMON_SHARE * texts.count())
    counter = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=vocabulary, maxDF=common).fit(texts)
    counts = counter.transform(texts).select("counts")
    weighting = IDF(inputCol="counts", outputCol="weighted", minDocFreq=FEWEST_TEXTS).fit(counts)
    points = (Normalizer(inputCol="weighted", outputCol="unit").transform(weighting.transform(counts))
              .select("weighted", "unit").cache())
    clusters = min((KMeans(featuresCol="unit", predictionCol="cluster", k=n_topics, seed=seed).fit(points)
                    for seed in range(STARTS)), key=lambda fit: fit.summary.trainingCost)
    assigned = clusters.transform(points).select("weighted", F.col("cluster").cast("double").alias("cluster"))
    for _ in range(TURNS):
        model = NaiveBayes(featuresCol="weighted", labelCol="cluster", predictionCol="topic", smoothing=0.1).fit(assigned)
        assigned = model.transform(points).select("weighted", F.col("topic").alias("cluster"))
    points.unpersist()
    texts.unpersist()
    return PipelineModel([counter, weighting, model])


def assign_topics(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add ``topic``, a number from 0, to texts with a column ``words``."""
    return (model.transform(texts).withColumn("topic", F.col("topic").cast("int"))
            .drop("counts", "weighted", "rawPrediction", "probability"))


def typical_words(spark: SparkSession, model: PipelineModel, n: int = TYPICAL_WORDS) -> DataFrame:
    """(topic, rank, word): the words that set each topic apart most.

    A word's weight is its share of the topic's words times the logarithm of how
    far that exceeds its average share over all topics.
    """
    words, logs = model.stages[0].vocabulary, model.stages[-1].theta.toArray()
    shares = np.exp(logs)
    weights = shares * (logs - logs.mean(0))
    rows = [(topic, rank, words[at]) for topic, own in enumerate(weights)
            for rank, at in enumerate((-own).argsort(kind="stable")[:n].tolist(), 1)]
    return spark.createDataFrame(rows, "topic int, rank int, word string")
