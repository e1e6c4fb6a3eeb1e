"""Logistic regression jobs on the converter's ``out`` lines and on the
shared documents table."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.lines import fold_number, split_name
from lexiclass.operators import lines as line_ops
from lexiclass.operators import logistic
from lexiclass.operators.evaluation import auc_by_group
from lexiclass.session import scratch_path
from lexiclass.sources import sinks, tables
from lexiclass.sources.lines import read_labeled_lines

LR_FILE = "out"


def _out_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.labeled_lines(spark, data_dir, [LR_FILE])


def train_model(spark: SparkSession, lines: DataFrame, model_dir: str,
                quarantine_dir: str | None = None) -> tuple[PipelineModel, logistic.ClassMapping]:
    """Fit on every usable line and save the model and its class labels."""
    if quarantine_dir:
        line_ops.quarantined_lines(lines).write.parquet(quarantine_dir)
    usable = tables.spread(line_ops.parse_labeled_lines(lines))
    model, mapping = logistic.fit_multiclass(usable)
    save_model(spark, model, mapping, model_dir)
    return model, mapping


def save_model(spark: SparkSession, model: PipelineModel, mapping: logistic.ClassMapping, model_dir: str) -> None:
    """Save a fitted pipeline with its class labels in a new folder."""
    model.save(f"{model_dir}/pipeline")
    spark.createDataFrame([(x,) for x in mapping.labels], "label double") \
        .write.parquet(f"{model_dir}/classes")


def load_model(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, logistic.ClassMapping]:
    """A saved pipeline and its class labels."""
    model = PipelineModel.load(f"{model_dir}/pipeline")
    labels = [r[0] for r in spark.read.parquet(f"{model_dir}/classes").orderBy("label").collect()]
    return model, logistic.ClassMapping(labels)


def lr_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit multiclass LR on all usable ``out`` lines; returns its coefficients."""
    model_dir = model_dir or scratch_path(spark, "lr_model")
    model, mapping = train_model(spark, _out_lines(spark, data_dir), model_dir,
                                 f"{model_dir}/quarantine")
    return logistic.coefficient_rows(spark, model, mapping)


def lr_train_file(spark: SparkSession, path: str, model_dir: str) -> DataFrame:
    """The same for a text file of labeled lines."""
    lines = read_labeled_lines(spark, {LR_FILE: path})
    model, mapping = train_model(spark, lines, model_dir, f"{model_dir}/quarantine")
    return logistic.coefficient_rows(spark, model, mapping)


def lr_predict(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every ``out`` line (label ignored) with the saved model.

    Without ``model_dir`` the model is first fitted on the same lines and saved.
    The words of each line are then counted once, for the fit and the scores.
    """
    lines = _out_lines(spark, data_dir)
    if model_dir is not None:
        model, mapping = load_model(spark, model_dir)
        texts = tables.spread(line_ops.parse_unlabeled_lines(lines))
        return logistic.predict_classes(model, mapping, texts.select("doc_id", "text"))
    model_dir = scratch_path(spark, "lr_model")
    parsed = line_ops.with_label_and_text(lines).select(F.col("line_id").alias("doc_id"), "label", "text")
    logistic.with_features(tables.spread(parsed)).drop("text").write.parquet(f"{model_dir}/features")
    features = spark.read.parquet(f"{model_dir}/features")
    save_model(spark, *logistic.fit_features(features.where(F.col("label").isNotNull())), model_dir)
    model, mapping = load_model(spark, model_dir)
    return logistic.predict_classes(model.stages[-1], mapping, features.select("doc_id", "features"))


def _tuning_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    usable = line_ops.parse_labeled_lines(_out_lines(spark, data_dir))
    train = usable.where(split_name("doc_id", seed) == "train")
    return line_ops.binarize_label(train).withColumn("fold", fold_number("doc_id", seed))


def cross_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 9-setting grid on the training lines; saves the refitted best model."""
    out_dir = out_dir or scratch_path(spark, "lr_tuning")
    result = logistic.cross_validate(spark, tables.spread(_tuning_rows(spark, data_dir)))
    result.model.save(f"{out_dir}/best_model")
    result.metrics.write.parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def tune_and_predict(spark: SparkSession, data_dir: str, out_dir: str, seed: int = 42) -> DataFrame:
    """Tune on the train split, score the test split as unlabeled text.

    Writes ``metrics``, ``best_model`` and ``predictions`` under ``out_dir``
    and returns the predictions read back.
    """
    result = logistic.cross_validate(spark, tables.spread(_tuning_rows(spark, data_dir, seed)))
    result.metrics.write.parquet(f"{out_dir}/metrics")
    result.model.save(f"{out_dir}/best_model")
    lines = line_ops.parse_unlabeled_lines(_out_lines(spark, data_dir))
    held_out = tables.spread(lines.where(split_name("doc_id", seed) == "test"))
    scored = logistic.binary_probability(result.model, held_out.select("doc_id", "text"),
                                         ("doc_id", "text"))
    sinks.write_predictions(scored, f"{out_dir}/predictions")
    return sinks.read_predictions(spark, f"{out_dir}/predictions")


def lr_tune_and_predict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune on 70% of the ``out`` lines and score the other 30% as text."""
    return tune_and_predict(spark, data_dir, out_dir or scratch_path(spark, "lr_tune_and_predict"))


def write_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out predictions saved to a folder and read back."""
    return tune_and_predict(spark, data_dir, out_dir or scratch_path(spark, "lr_predictions"))


def lr_holdout_auc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """AUC of the tuned model's p on the held-out lines with a usable label."""
    pred = tune_and_predict(spark, data_dir, out_dir or scratch_path(spark, "lr_holdout"))
    usable = line_ops.binarize_label(line_ops.parse_labeled_lines(_out_lines(spark, data_dir)))
    rows = pred.join(usable.select("doc_id", "target"), "doc_id").select(
        F.col("probability")[1].alias("p"), "target")
    return auc_by_group(rows, [], "p", F.col("target") == 1.0).select("n_pos", "n_neg", "auc")


def _quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = tables.read_table(spark, data_dir, tables.DOCUMENTS).select("doc_id", "text")
    labels = (tables.read_table(spark, data_dir, tables.DOCUMENT_LABELS)
              .select("doc_id", "quality"))
    return docs.join(labels, "doc_id")


def quality_lr(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Quality flag of held-out documents from tokenize -> hash -> LR."""
    rows = _quality_documents(spark, data_dir).withColumn("split", split_name("doc_id", seed))
    known = F.col("quality").isNotNull()
    train = tables.spread(rows.where((F.col("split") == "train") & known).select(
        "text", logistic.with_class_count(F.col("quality").cast("double"), "target", 2)))
    hashing, lr = logistic.regression("target", logistic.DEFAULT_FEATURES, logistic.DEFAULT_REG,
                                      logistic.DEFAULT_MAX_ITER, "binomial")
    model = Pipeline(stages=[logistic.tokenizer_stage(), hashing, lr]).fit(train)
    test = rows.where(F.col("split") == "test").select("doc_id", "quality", "text")
    scored = logistic.binary_probability(model, test, ("doc_id", "quality"))
    return scored.select("doc_id", "quality", "p", F.col("prediction").cast("int").alias("prediction"))


def quality_tuning(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The 9-setting grid for the quality flag on the training documents."""
    rows = _quality_documents(spark, data_dir)
    train = (rows.where((split_name("doc_id", seed) == "train") & F.col("quality").isNotNull())
                 .select("text", F.col("quality").cast("double").alias("target"),
                         fold_number("doc_id", seed).alias("fold")))
    return logistic.cross_validate(spark, tables.spread(train)).metrics
