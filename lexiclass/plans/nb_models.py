"""Choosing, explaining and calibrating Naive Bayes models of labeled lines."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiclass.functions.lines import fold_number, split_name
from lexiclass.functions.text import with_ngram_buckets, with_ngram_terms
from lexiclass.operators import naive_bayes as nb
from lexiclass.operators.features import NB_FEATURES
from lexiclass.operators.nb_tuning import cross_validated_hits
from lexiclass.plans import nb_reports
from lexiclass.session import scratch_path
from lexiclass.sources import tables

# Tried in this order; on equal hits the first one wins.
SETTINGS = [(num_features, smoothing) for num_features in (50000, 10000, 5000)
            for smoothing in (0.1, 1.0, 10.0)]
FOLDS = 3
TERMS_PER_MISS = 5


def nb_tune(spark: SparkSession, data_dir: str, out_dir: str | None = None,
            settings: list[tuple[int, float]] = SETTINGS) -> DataFrame:
    """Hits of every (bucket count, smoothing) in 3-fold cross-validation.

    Uses the training lines of ``input``. The best setting is fitted again on all
    of them and saved under ``out_dir/model``; without lines there is no model.
    """
    out_dir = out_dir or scratch_path(spark, "nb_tune")
    most = max(v for v, _ in settings)
    lines = tables.labeled_lines(spark, data_dir, [nb_reports.TRAIN_FILE])
    docs = nb_reports.usable_documents(lines, num_features=most).where(split_name("doc_id") == "train")
    # Stored, as the counts, the predictions and the last fit all read the terms.
    (docs.select(fold_number("doc_id", folds=FOLDS).alias("fold"), "label", "buckets")
         .write.parquet(f"{out_dir}/documents"))
    docs = spark.read.parquet(f"{out_dir}/documents")
    found = {r.setting: (r.n_docs, r.n_correct) for r in cross_validated_hits(docs, FOLDS, settings).collect()}
    rows = [(i, v, s, *found.get(i, (0, 0))) for i, (v, s) in enumerate(settings)]
    best, num_features, smoothing, n_docs, _ = max(rows, key=lambda row: (row[4], -row[0]))
    if n_docs:
        smaller = docs.withColumn("buckets", F.transform("buckets", lambda b: b % num_features))
        nb.save(spark, nb.fit(smaller, num_features, smoothing), f"{out_dir}/model")
    return (spark.createDataFrame(rows, "setting int, num_features int, smoothing double, n_docs long, n_correct long")
            .select("num_features", "smoothing", "n_docs", "n_correct",
                    F.try_divide("n_correct", "n_docs").alias("accuracy"),
                    (F.col("setting") == best).alias("best")))


def explain_misses(spark: SparkSession, data_dir: str, n_terms: int = TERMS_PER_MISS) -> DataFrame:
    """The terms that spoke most for the wrong class, per wrongly predicted document.

    A term's weight is what its occurrences add to the score of the predicted
    class beyond that of the true one. Terms that share a hash bucket share its
    likelihood. Documents whose label the model doesn't know are left out.
    """
    lines = tables.labeled_lines(spark, data_dir, [nb_reports.TRAIN_FILE, nb_reports.VALIDATION_FILE])
    sd = nb_reports.split_and_score(lines, keep=("source",))
    misses = (sd.docs.select("doc_id", "dataset", "label", "label_idx", "source", "buckets",
                             sd.scorer.class_at(nb.best_class("scores")).alias("prediction"))
              .where((F.col("label_idx") >= 0) & (F.col("prediction") != F.col("label"))))
    train = nb_reports.usable_documents(lines.where(F.col("file") == nb_reports.TRAIN_FILE))
    return explained_terms(misses, *nb.fit_tables(train.where(split_name("doc_id") == "train")), n_terms=n_terms)


def term_weights(misses: DataFrame, classes: DataFrame, counts: DataFrame,
                 num_features: int = NB_FEATURES, smoothing: float = 1.0) -> DataFrame:
    """Every distinct term of the misses with its occurrences n and its weight.

    ``misses`` has doc_id, dataset, label, prediction, source and buckets.
    """
    keys = ["doc_id", "dataset", "label", "prediction"]
    terms = (with_ngram_terms(misses, "source")
             .select(*keys, F.explode(F.arrays_zip("terms", "buckets")).alias("t"))
             .groupBy(*keys, F.col("t.terms").alias("term"), F.col("t.buckets").alias("bucket"))
             .agg(F.count(F.lit(1)).alias("n")))
    unseen = classes.select("class", F.log(smoothing / (F.col("n_terms") + num_features * smoothing)).alias("unseen"))
    for of in ("prediction", "label"):
        seen = counts.select(F.col("class").alias(of), "bucket", F.col("log_likelihood").alias("seen"))
        terms = (terms.join(seen, [of, "bucket"], "left").join(unseen.withColumnRenamed("class", of), of)
                 .withColumn(f"{of}_theta", F.coalesce("seen", "unseen")).drop("seen", "unseen"))
    return terms.select(*keys, "term", "n",
                        (F.col("n") * (F.col("prediction_theta") - F.col("label_theta"))).alias("weight"))


def explained_terms(misses: DataFrame, classes: DataFrame, counts: DataFrame,
                    num_features: int = NB_FEATURES, smoothing: float = 1.0,
                    n_terms: int = TERMS_PER_MISS) -> DataFrame:
    """The ``n_terms`` heaviest terms above 0 per document, ranked from 1."""
    weights = (term_weights(misses, classes, counts, num_features, smoothing)
               .withColumn("weight", F.round("weight", 6)).where("weight > 0"))
    rank = F.row_number().over(Window.partitionBy("doc_id", "dataset").orderBy(F.desc("weight"), "term"))
    return (weights.withColumn("rank", rank).where(F.col("rank") <= n_terms)
            .select("doc_id", "dataset", "label", "prediction", "rank", "term", "n", "weight"))


def margin(scores: str = "scores") -> Column:
    """How far the best class score leads the second, to 6 decimals; 0 with one class."""
    ordered = F.sort_array(scores, asc=False)
    return F.round(F.coalesce(ordered[0] - F.get(ordered, F.lit(1)), F.lit(0.0)), 6)


def fit_calibration(outcomes: DataFrame) -> IsotonicRegressionModel:
    """The rising function of ``margin`` that is nearest to the outcomes ``hit`` (0 or 1)."""
    return IsotonicRegression(featuresCol="margin", labelCol="hit").fit(outcomes.select("margin", "hit"))


def with_confidence(df: DataFrame, calibration: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``confidence``: the calibration's value at the nearest margin below.

    Margins below all that it knows get its first value. Without a calibration
    the column is null.
    """
    if calibration is None:
        return df.withColumn("confidence", F.lit(None).cast("double"))
    levels = calibration.boundaries.toArray().tolist()
    values = calibration.predictions.toArray().tolist()
    cut = Bucketizer(splits=[-math.inf, *levels, math.inf], inputCol="margin", outputCol="_level").transform(df)
    known = F.array(*[F.lit(v) for v in [values[0], *values]])
    return cut.withColumn("confidence", F.get(known, F.col("_level").cast("int"))).drop("_level")


def calibrated_confidence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of the validation lines with the probability that they are right.

    The probability is learned from the held-out lines of ``input``: the hit rate
    as a function that never falls while the margin grows. Model and calibration
    are saved under ``out_dir`` for use on further files.
    """
    out_dir = out_dir or scratch_path(spark, "calibrated")
    sd = nb_reports.evaluation_documents(spark, data_dir)
    prediction = sd.scorer.class_at(nb.best_class("scores"))
    (sd.docs.select("doc_id", "dataset", prediction.alias("prediction"), margin().alias("margin"),
                    (prediction == F.col("label")).cast("double").alias("hit")).write.parquet(f"{out_dir}/margins"))
    scored = spark.read.parquet(f"{out_dir}/margins")
    tested = scored.where("dataset = 'test'")
    calibration = None if tested.isEmpty() else fit_calibration(tested)
    nb.save(spark, sd.scorer, f"{out_dir}/classifier")
    if calibration:
        calibration.save(f"{out_dir}/calibration")
    return (with_confidence(scored.where("dataset = 'validation'"), calibration)
            .select("doc_id", "prediction", "margin", "confidence"))


def classify_with_confidence(spark: SparkSession, saved_dir: str, docs: DataFrame, text: str = "text") -> DataFrame:
    """Add prediction, margin and confidence to texts with what a job saved."""
    scorer = nb.load(spark, f"{saved_dir}/classifier")
    scored = nb.with_scores(with_ngram_buckets(docs, text, scorer.num_features), scorer)
    scored = (scored.withColumn("prediction", scorer.class_at(nb.best_class("scores")))
              .withColumn("margin", margin()).drop("scores", "buckets"))
    return with_confidence(scored, IsotonicRegressionModel.load(f"{saved_dir}/calibration"))
