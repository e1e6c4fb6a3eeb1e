"""Naive Bayes and logistic regression side by side on one corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.lines import split_name, text_field
from lexiclass.functions.text import with_ngram_buckets
from lexiclass.operators import logistic
from lexiclass.operators import naive_bayes as nb
from lexiclass.operators.features import NB_FEATURES
from lexiclass.plans import corpus_jobs, lr_jobs
from lexiclass.session import scratch_path
from lexiclass.sources import corpus, tables

MODELS = ("nb", "lr")


def class_comparison(predictions: DataFrame, index: DataFrame) -> DataFrame:
    """Per category of ``index`` (label, category): documents, predictions, hits and F1.

    ``predictions`` has label, nb and lr (the predicted labels). Each document adds
    one to its own class and to the two predicted ones, so three small rows per
    document are summed by class.
    """
    def vote(label: str, **counted: object) -> Column:
        names = ["n_docs", *(f"{m}_{what}" for m in MODELS for what in ("predicted", "correct"))]
        return F.struct(F.col(label).cast("double").alias("label"),
                        *[F.lit(counted.get(name, 0)).cast("long").alias(name) for name in names])

    votes = [vote("label", n_docs=1)] + [
        vote(m, **{f"{m}_predicted": 1, f"{m}_correct": F.col(m) == F.col("label")}) for m in MODELS]
    counts = predictions.select(F.explode(F.array(*votes)).alias("v")).select("v.*")
    names = counts.columns[1:]
    sums = counts.groupBy("label").agg(*[F.sum(name).alias(name) for name in names])
    found = (index.select(F.col("label").cast("double").alias("label"), "category").join(sums, "label", "left")
             .fillna(0, names))
    f1 = {m: F.try_divide(2.0 * F.col(f"{m}_correct"), F.col("n_docs") + F.col(f"{m}_predicted")) for m in MODELS}
    return found.select("category", "n_docs", *[
        column for m in MODELS for column in (f"{m}_predicted", f"{m}_correct", f1[m].alias(f"{m}_f1"))])


def compare_on_log(spark: SparkSession, log: DataFrame, out_dir: str, root: str, seed: int = 42) -> DataFrame:
    """Train both models on 70% of the kept files and compare them on the rest."""
    docs = corpus_jobs.prepare_corpus_to(spark, log, f"{out_dir}/corpus", root)
    index = docs.select("label", "category").distinct()
    rows = tables.spread(docs.select("path", F.col("label").cast("double").alias("label"),
                                     text_field("line").alias("text")))
    train, test = (rows.where(split_name("path", seed) == part) for part in ("train", "test"))
    if train.isEmpty():
        raise ValueError("no document to train on")
    scorer = nb.fit(with_ngram_buckets(train, "text", NB_FEATURES))
    nb.save(spark, scorer, f"{out_dir}/nb")
    model, mapping = logistic.fit_multiclass(train)
    lr_jobs.save_model(spark, model, mapping, f"{out_dir}/lr")
    scored = nb.with_scores(with_ngram_buckets(test, "text", NB_FEATURES), scorer)
    scored = scored.withColumn("nb", scorer.class_at(nb.best_class("scores")))
    predictions = logistic.predict_classes(model, mapping, scored, ("label", "nb"))
    return class_comparison(predictions.withColumnRenamed("prediction", "lr"), index)


def compare_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        root: str = corpus.DEFAULT_ROOT) -> DataFrame:
    """Both classifiers per class, on the same held-out documents of the corpus.

    ``out_dir`` gets both models (``nb``, ``lr``) and, in ``corpus``, the label index.
    """
    return compare_on_log(spark, corpus_jobs.listing_log(spark, data_dir),
                          out_dir or scratch_path(spark, "compare_classifiers"), root)


def compare_on_folder(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The same for a real folder tree, ``<root>/<category>/<file>``."""
    return compare_on_log(spark, corpus.read_corpus_folder(spark, root), out_dir, root)
