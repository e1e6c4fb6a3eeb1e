"""Multinomial Naive Bayes on hashed term counts.

Fitting is counting, so the model tables come from two aggregations with
partial (map-side) combining: documents and terms per class, and term
counts per class and bucket. For scoring, the same counts are fitted by
``pyspark.ml``'s ``NaiveBayes``; its model is broadcast to the tasks and
every document gets all of its K class scores in one row, without a
shuffle. The model has K x V cells; :data:`MAX_MODEL_CELLS` bounds it. With
more classes, :func:`score_by_join` scores from the model tables instead.

With smoothing lambda, N training documents and K classes::

    log_prior[c]  = ln((n_docs[c] + lambda) / (N + K * lambda))
    theta[c][b]   = ln((n[c][b] + lambda) / (n_terms[c] + V * lambda))
    score[d][c]   = log_prior[c] + sum_b tf[d][b] * theta[c][b]
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.classification import NaiveBayesModel as SparkNaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiclass.operators.features import NB_FEATURES, explode_bucket_counts

# Upper bound on classes x buckets of a model that is broadcast for scoring.
MAX_MODEL_CELLS = 10_000_000


def count_tables(train: DataFrame, by: tuple[str, ...] = (), label_col: str = "label",
                 buckets_col: str = "buckets") -> tuple[DataFrame, DataFrame]:
    """What a model is made of: sums that can be added up or taken back.

    Returns ``(by..., class, n_docs, n_terms)`` and ``(by..., class, bucket, n)``
    with a row only where n > 0. Documents without terms count as documents but
    add no terms.
    """
    label = F.col(label_col).alias("class")
    classes = (train.groupBy(*by, label)
               .agg(F.count(F.lit(1)).alias("n_docs"),
                    F.sum(F.greatest(F.size(buckets_col), F.lit(0))).cast("long").alias("n_terms")))
    counts = (train.select(*by, label, F.explode_outer(buckets_col).alias("bucket"))
              .where(F.col("bucket").isNotNull())
              .groupBy(*by, "class", "bucket").agg(F.count(F.lit(1)).alias("n")))
    return classes, counts


def smoothed_tables(classes: DataFrame, counts: DataFrame, num_features: int = NB_FEATURES,
                    smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Add ``log_prior`` to the classes and ``log_likelihood`` to the counts."""
    everything = Window.partitionBy()  # K rows, one per class
    classes = classes.withColumn(
        "log_prior",
        F.log((F.col("n_docs") + smoothing)
              / (F.sum("n_docs").over(everything) + F.count(F.lit(1)).over(everything) * smoothing)))
    counts = (counts.join(classes.select("class", "n_terms"), "class")
              .select("class", "bucket", "n",
                      F.log((F.col("n") + smoothing)
                            / (F.col("n_terms") + num_features * smoothing)).alias("log_likelihood")))
    return classes, counts


def fit_tables(train: DataFrame, num_features: int = NB_FEATURES, smoothing: float = 1.0,
               label_col: str = "label", buckets_col: str = "buckets"
               ) -> tuple[DataFrame, DataFrame]:
    """Model tables from training rows (label, buckets).

    Returns ``classes(class, n_docs, n_terms, log_prior)`` and
    ``counts(class, bucket, n, log_likelihood)`` with a row only where n > 0.
    """
    return smoothed_tables(*count_tables(train, (), label_col, buckets_col), num_features, smoothing)


@dataclass
class NaiveBayesScorer:
    """A fitted model: class labels in ascending order and the Spark model."""

    classes: list[float]
    num_features: int
    model: SparkNaiveBayesModel

    def class_array(self) -> Column:
        return F.array(*[F.lit(float(c)) for c in self.classes])

    def class_index(self, label: Column | str) -> Column:
        """Position of a label among the classes, or -1 if the model lacks it."""
        lab = F.col(label) if isinstance(label, str) else label
        return (F.array_position(self.class_array(), lab) - 1).cast("int")

    def class_at(self, index: Column) -> Column:
        return self.class_array()[index]


_VECTORIZERS: dict[tuple[int, int], CountVectorizerModel] = {}


def _vocabulary_vectorizer(num_features: int, input_col: str, output_col: str) -> CountVectorizerModel:
    """Bucket numbers as a fixed vocabulary, so bucket b lands at index b.

    The vocabulary is built once per Spark context and bucket count.
    """
    from pyspark import SparkContext
    key = (id(SparkContext._active_spark_context), num_features)
    if key not in _VECTORIZERS:
        _VECTORIZERS[key] = CountVectorizerModel.from_vocabulary(
            [str(i) for i in range(num_features)], inputCol="_bucket_names", outputCol="_vector")
    return _VECTORIZERS[key].copy({}).setInputCol(input_col).setOutputCol(output_col)


def with_feature_vector(df: DataFrame, num_features: int, buckets_col: str = "buckets",
                        out: str = "features") -> DataFrame:
    """Sparse term-count vector of the bucket array (JVM-side).

    A column that already holds such vectors is taken over as it is.
    """
    if isinstance(df.schema[buckets_col].dataType, VectorUDT):
        return df.withColumn(out, F.col(buckets_col))
    tmp = "_bucket_names"
    named = df.withColumn(tmp, F.col(buckets_col).cast("array<string>"))
    return _vocabulary_vectorizer(num_features, tmp, out).transform(named).drop(tmp)


def class_sums(docs: DataFrame, num_features: int = NB_FEATURES, label_col: str = "label",
               buckets_col: str = "buckets") -> DataFrame:
    """What :func:`fit` needs to know of the documents (label, buckets).

    Returns (label, buckets, n_docs), where ``buckets`` is the sum of the count
    vectors of ``n_docs`` documents.
    """
    vectors = with_feature_vector(docs.select(label_col, buckets_col), num_features, buckets_col)
    return vectors.groupBy(label_col).agg(Summarizer.sum(F.col("features")).alias(buckets_col),
                                          F.count(F.lit(1)).alias("n_docs"))


def _weighted_documents(sums: DataFrame, num_features: int, label_col: str, buckets_col: str) -> DataFrame:
    """Each row of :func:`class_sums` as a document with all the terms and an
    empty one that weighs as much as the other documents."""
    others = sums.select(label_col, (F.col("n_docs") - 1.0).alias("weight"), F.array().cast("array<int>").alias("_none"))
    return (sums.select(label_col, F.lit(1.0).alias("weight"), buckets_col)
            .unionAll(with_feature_vector(others, num_features, "_none", buckets_col).drop("_none")))


def fit(train: DataFrame, num_features: int = NB_FEATURES, smoothing: float = 1.0,
        label_col: str = "label", buckets_col: str = "buckets") -> NaiveBayesScorer:
    """Fit the scoring model on training rows (label, buckets).

    Rows with ``n_docs`` are taken for sums of that many documents, as
    :func:`class_sums` gives them. The class labels (K values) are read to the
    driver; everything that grows with the documents stays distributed.
    """
    classes = [r[0] for r in train.select(label_col).distinct().orderBy(label_col).collect()]
    if not classes:
        raise ValueError("Naive Bayes needs at least one training document")
    if len(classes) * num_features > MAX_MODEL_CELLS:
        raise ValueError(f"{len(classes)} classes x {num_features} buckets exceed "
                         f"{MAX_MODEL_CELLS} model cells; score_by_join has no such limit")
    scorer = NaiveBayesScorer([float(c) for c in classes], num_features, None)  # type: ignore[arg-type]
    nb = NaiveBayes(featuresCol="features", labelCol="class_index", smoothing=smoothing,
                    modelType="multinomial")
    columns = [scorer.class_index(label_col).cast("double").alias("class_index"), F.col(buckets_col)]
    if "n_docs" in train.columns:
        train = _weighted_documents(train, num_features, label_col, buckets_col)
        columns.append(F.col("weight"))
        nb.setWeightCol("weight")
    scorer.model = nb.fit(with_feature_vector(train.select(*columns), num_features, buckets_col))
    return scorer


def save(spark: SparkSession, scorer: NaiveBayesScorer, path: str) -> None:
    """Save a fitted model with its class labels in a new folder."""
    scorer.model.save(f"{path}/model")
    spark.createDataFrame([(c,) for c in scorer.classes], "class double").write.parquet(f"{path}/labels")


def load(spark: SparkSession, path: str) -> NaiveBayesScorer:
    """A model saved by :func:`save`; it scores as it did before."""
    model = SparkNaiveBayesModel.load(f"{path}/model")
    classes = [r[0] for r in spark.read.parquet(f"{path}/labels").orderBy("class").collect()]
    return NaiveBayesScorer(classes, model.numFeatures, model)


def with_scores(df: DataFrame, scorer: NaiveBayesScorer, buckets_col: str = "buckets",
                out: str = "scores") -> DataFrame:
    """Add ``scores``: array of the K class scores in ascending class order."""
    vectors = with_feature_vector(df, scorer.num_features, buckets_col, "_nb_features")
    model = scorer.model.copy()
    model.setFeaturesCol("_nb_features").setRawPredictionCol("_nb_raw")
    model.setProbabilityCol("").setPredictionCol("")
    scored = model.transform(vectors)
    return (scored.withColumn(out, vector_to_array("_nb_raw"))
                  .drop("_nb_features", "_nb_raw"))


def score_rows(scored: DataFrame, scorer: NaiveBayesScorer, keep: tuple[str, ...] = ("doc_id",),
               scores_col: str = "scores") -> DataFrame:
    """(keep..., class, score) rows, one per document and class."""
    return (scored.select(*keep, F.posexplode_outer(scores_col).alias("i", "score"))
                  .where(F.col("i").isNotNull())
                  .select(*keep, scorer.class_at(F.col("i")).alias("class"), "score"))


def score_by_join(docs: DataFrame, classes: DataFrame, counts: DataFrame,
                  num_features: int = NB_FEATURES, smoothing: float = 1.0,
                  keep: tuple[str, ...] = ("doc_id",), buckets_col: str = "buckets") -> DataFrame:
    """(keep..., class, score) rows from the tables of :func:`fit_tables`.

    Gives the scores of :func:`with_scores` for any number of classes, at the
    price of a shuffle. Every term first counts as unseen in every class; the
    join on the bucket adds what the classes that have seen it differ by.
    ``keep`` must name a document uniquely.
    """
    unseen = F.log(smoothing / (F.col("n_terms") + num_features * smoothing))
    classes = classes.select("class", "log_prior", unseen.alias("unseen"))
    gains = (counts.join(classes, "class")
             .select("class", "bucket", (F.col("log_likelihood") - F.col("unseen")).alias("gain")))
    seen = (explode_bucket_counts(docs, buckets_col, keep).join(gains, "bucket")
            .groupBy(*keep, "class").agg(F.sum(F.col("tf") * F.col("gain")).alias("seen")))
    n_terms = F.greatest(F.size(buckets_col), F.lit(0)).alias("n_terms")
    everything = docs.select(*keep, n_terms).crossJoin(classes)  # the rows asked for
    score = F.col("log_prior") + F.col("n_terms") * F.col("unseen") + F.coalesce("seen", F.lit(0.0))
    return (everything.join(seen, [*keep, "class"], "left")
            .select(*keep, "class", score.alias("score")))


def best_class(scores: Column | str) -> Column:
    """0-based index of the highest score; the lowest index wins ties."""
    s = F.col(scores) if isinstance(scores, str) else scores
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")
