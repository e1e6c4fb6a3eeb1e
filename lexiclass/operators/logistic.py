"""Logistic regression on hashed whitespace words, with ``pyspark.ml``.

The pipeline is tokenize (a SQL stage, so it saves and reloads with the
model) -> ``HashingTF`` (MurmurHash3 buckets) -> ``LogisticRegression``
without intercept and with an L2 penalty. Class labels are mapped to
0..K-1 in ascending order and back, so any set of numeric labels works.

Grid search tokenizes once and hashes once per bucket count: the features are
checkpointed to the session's checkpoint folder, and the search chooses among
them and the penalties, in parallel, on fold columns fixed by a hash of the
document id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.text import WORD_PATTERN
from lexiclass.session import checkpoint_root

DEFAULT_FEATURES = 1000
DEFAULT_REG = 0.01
DEFAULT_MAX_ITER = 10
GRID_FEATURES = (50000, 10000, 5000)
GRID_REG = (0.01, 0.1, 1.0)

# Coefficient tables are built from the fitted model on the driver; this
# bounds classes x buckets.
MAX_COEFFICIENTS = 10_000_000


def tokenizer_stage(text_col: str = "text", words_col: str = "words") -> SQLTransformer:
    """Lowercase, split at white space (see ``whitespace_words``); a null
    text has no words."""
    pattern = WORD_PATTERN.replace("\\", "\\\\")
    return SQLTransformer(statement=(
        f"SELECT *, regexp_extract_all(lower(coalesce({text_col}, '')), '{pattern}', 0) "
        f"AS {words_col} "
        "FROM __THIS__"))


def hashing_stage(num_features: int, output_col: str = "features") -> HashingTF:
    """Counts of the words in hash buckets."""
    return HashingTF(inputCol="words", outputCol=output_col, numFeatures=num_features)


def regression(label_col: str, num_features: int, reg: float, max_iter: int,
               family: str = "auto") -> tuple[HashingTF, LogisticRegression]:
    """The hashing and logistic regression stages (no intercept, L2 penalty)."""
    hashing = hashing_stage(num_features)
    lr = LogisticRegression(featuresCol="features", labelCol=label_col, fitIntercept=False,
                            regParam=reg, elasticNetParam=0.0, maxIter=max_iter, family=family)
    return hashing, lr


def with_class_count(col: Column, name: str, num_classes: int) -> Column:
    """Declare the number of classes in the column's ML metadata, so a fit on
    data that happens to hold only some of them keeps all K outputs."""
    return col.alias(name, metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes,
                                                 "name": name}})


@dataclass
class ClassMapping:
    """Class labels in ascending order; index i is label ``labels[i]``."""

    labels: list[float]

    def array(self) -> Column:
        return F.array(*[F.lit(float(x)) for x in self.labels])

    def index_of(self, label: Column | str) -> Column:
        col = F.col(label) if isinstance(label, str) else label
        return (F.array_position(self.array(), col) - 1).cast("double")

    def label_at(self, index: Column) -> Column:
        return self.array()[index.cast("int")]


def class_mapping(df: DataFrame, label_col: str = "label") -> ClassMapping:
    """The distinct labels in ascending order (K values, read to the driver)."""
    labels = [float(r[0]) for r in df.select(label_col).distinct().orderBy(label_col).collect()]
    if not labels:
        raise ValueError("logistic regression needs at least one labeled row")
    return ClassMapping(labels)


def with_features(df: DataFrame, num_features: int = DEFAULT_FEATURES, text_col: str = "text") -> DataFrame:
    """Add ``features``, the counts of the text's words in hash buckets."""
    return hashing_stage(num_features).transform(tokenizer_stage(text_col).transform(df)).drop("words")


def fit_multiclass(train: DataFrame, num_features: int = DEFAULT_FEATURES,
                   reg: float = DEFAULT_REG, max_iter: int = DEFAULT_MAX_ITER,
                   label_col: str = "label", text_col: str = "text",
                   most_coefficients: int = MAX_COEFFICIENTS) -> tuple[PipelineModel, ClassMapping]:
    """Fit text -> class; multinomial with more than two classes.

    ``most_coefficients`` bounds classes x buckets, which every task and Spark's
    driver hold at 8 bytes each. Raise it with their memory, or use fewer buckets.
    """
    # The fit reads its rows more than once; the text is taken apart only once.
    features = with_features(train.select(label_col, text_col), num_features, text_col).drop(text_col).persist()
    try:
        return fit_features(features, num_features, reg, max_iter, label_col, text_col, most_coefficients)
    finally:
        features.unpersist()


def fit_features(train: DataFrame, num_features: int = DEFAULT_FEATURES,
                 reg: float = DEFAULT_REG, max_iter: int = DEFAULT_MAX_ITER,
                 label_col: str = "label", text_col: str = "text",
                 most_coefficients: int = MAX_COEFFICIENTS) -> tuple[PipelineModel, ClassMapping]:
    """:func:`fit_multiclass` on the stored rows of :func:`with_features`.

    The model still takes texts; its last stage alone takes ``features``.
    """
    mapping = class_mapping(train, label_col)
    if len(mapping.labels) * num_features > most_coefficients:
        raise ValueError(f"{len(mapping.labels)} classes x {num_features} buckets exceed "
                         f"most_coefficients = {most_coefficients}")
    family = "multinomial" if len(mapping.labels) > 2 else "binomial"
    hashing, lr = regression("class_index", num_features, reg, max_iter, family)
    data = train.select("features", with_class_count(mapping.index_of(label_col), "class_index",
                                                     len(mapping.labels)))
    return PipelineModel(stages=[tokenizer_stage(text_col), hashing, lr.fit(data)]), mapping


def coefficient_rows(spark: SparkSession, model: PipelineModel, mapping: ClassMapping) -> DataFrame:
    """(label, bucket, coefficient), one row per class and bucket.

    A binary model stores one vector for the second class; the first class
    then has coefficients 0, which gives the same probabilities.
    """
    import numpy as np
    import pandas as pd

    lr = model.stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    if matrix.shape[0] == 1 and len(mapping.labels) == 2:
        matrix = np.vstack([np.zeros_like(matrix[0]), matrix[0]])
    k, v = matrix.shape
    table = pd.DataFrame({
        "label": np.repeat(np.asarray(mapping.labels[:k], dtype="float64"), v),
        "bucket": np.tile(np.arange(v, dtype="int32"), k),
        "coefficient": matrix.reshape(-1).astype("float64"),
    })
    return spark.createDataFrame(table, "label double, bucket int, coefficient double")


def predict_classes(model: Model, mapping: ClassMapping, df: DataFrame,
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(keep..., probability array in class order, prediction label)."""
    scored = model.transform(df)
    probs = vector_to_array("probability")
    out = scored.select(*keep, probs.alias("probability"))
    best = (F.array_position(F.col("probability"), F.array_max("probability")) - 1)
    return out.withColumn("prediction", mapping.label_at(best))


def binary_probability(model: PipelineModel, df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """(keep..., probability [1 - p, p], p, prediction 1.0 if p > 0.5)."""
    scored = model.transform(df)
    probs = vector_to_array("probability")
    return (scored.select(*keep, probs.alias("probability"))
                  .withColumn("p", F.col("probability")[1])
                  .withColumn("prediction", F.when(F.col("p") > 0.5, 1.0).otherwise(0.0)))


@dataclass
class TuningResult:
    metrics: DataFrame
    model: PipelineModel


def cross_validate(spark: SparkSession, train: DataFrame, target_col: str = "target",
                   fold_col: str = "fold", text_col: str = "text",
                   grid_features: tuple[int, ...] = GRID_FEATURES,
                   grid_reg: tuple[float, ...] = GRID_REG, max_iter: int = DEFAULT_MAX_ITER,
                   parallelism: int = 9) -> TuningResult:
    """Grid-search bucket count and penalty by AUC over the given folds.

    Returns the metrics table (num_features, reg_param, avg_auc, best) and
    the best setting refitted on all rows, as a text-to-prediction pipeline.
    The best setting is the highest mean AUC, the first listed on ties.
    """
    checkpoint_root(spark)
    tokenizer = tokenizer_stage(text_col)
    hashed = tokenizer.transform(train)
    # Every fit of the search reads features; they are the same for all penalties and folds.
    for n in grid_features:
        hashed = hashing_stage(n, f"features_{n}").transform(hashed)
    features = (hashed.select(*[f"features_{n}" for n in grid_features],
                              with_class_count(F.col(target_col).cast("double"), "target", 2),
                              F.col(fold_col).cast("int").alias("fold"))
                .checkpoint(eager=True))
    _, lr = regression("target", grid_features[0], grid_reg[0], max_iter, "binomial")
    grid = (ParamGridBuilder().addGrid(lr.featuresCol, [f"features_{n}" for n in grid_features])
            .addGrid(lr.regParam, list(grid_reg)).build())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="target",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid,
                        evaluator=evaluator, foldCol="fold", parallelism=parallelism)
    cv_model = cv.fit(features)
    settings = [(n, float(reg)) for n in grid_features for reg in grid_reg]
    # A fold without both classes has no AUC; such a setting cannot win.
    scores = [None if math.isnan(a) else float(a) for a in cv_model.avgMetrics]
    best_i = max(range(len(scores)), key=lambda i: (scores[i] is not None, scores[i] or 0.0, -i))
    rows = [(f, r, a, i == best_i) for i, ((f, r), a) in enumerate(zip(settings, scores))]
    metrics = spark.createDataFrame(
        rows, "num_features int, reg_param double, avg_auc double, best boolean")
    best = cv_model.bestModel.setFeaturesCol("features")
    full = PipelineModel(stages=[tokenizer, hashing_stage(best.numFeatures), best])
    return TuningResult(metrics, full)
