"""Naive Bayes on labeled lines: fit, score, rank and report.

The evaluation follows one plan: usable lines of the ``input`` file are split
by a hash of their id; the training 70% fits the model; the held-out 30%
(dataset ``test``) and every usable line of the ``validation`` file (dataset
``validation``) are scored. Each scored document keeps its K class scores in
one row, so shares, top-k, the confidence threshold and the TP/FP walk are
array expressions, and the only shuffle after scoring is the small
histogram aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.lines import parsed_label, text_field
from lexiclass.functions.text import with_ngram_buckets
from lexiclass.operators import naive_bayes as nb
from lexiclass.operators import ranking
from lexiclass.operators.evaluation import (
    auc_by_group, class_metrics, confusion_counts, outcome_histogram)
from lexiclass.operators.features import NB_FEATURES
from lexiclass.operators.lines import parse_labeled_lines, parse_unlabeled_lines, quarantined_lines
from lexiclass.functions.lines import fold_number, split_name
from lexiclass.session import scratch_path
from lexiclass.sources import tables
from lexiclass.sources.lines import read_labeled_lines
from lexiclass.sources.sinks import write_histogram_folders

TRAIN_FILE = "input"
VALIDATION_FILE = "validation"


@dataclass
class ScoredDocuments:
    """Scored documents with the model that scored them.

    ``docs`` has doc_id, dataset, label, label_idx, scores and shares; the
    arrays are in ascending class order (``scorer.classes``).
    """

    scorer: nb.NaiveBayesScorer
    docs: DataFrame


def usable_documents(lines: DataFrame, leak_label: bool = False,
                     num_features: int = NB_FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable lines as (doc_id, file, label, buckets, keep...).

    The features are the n-gram terms of the text, or of the whole line,
    label included, when ``leak_label`` is set. ``keep`` may name ``source``,
    which is what the features were made of.
    """
    source = F.col("value") if leak_label else text_field("value")
    docs = (lines.select(F.col("line_id").alias("doc_id"), "file",
                         parsed_label("value").alias("label"), source.alias("source"))
                 .where(F.col("label").isNotNull()))
    docs = with_ngram_buckets(tables.spread(docs), "source", num_features)
    return docs.select("doc_id", "file", "label", "buckets", *keep)


def fit_and_score_by_join(train: DataFrame, scored: DataFrame, num_features: int = NB_FEATURES,
                          smoothing: float = 1.0) -> ScoredDocuments:
    """As :func:`fit_and_score`, for more classes than a broadcast model holds.

    Takes ``scored`` as (doc_id, dataset, label, buckets) and shuffles a row per
    document and class.
    """
    classes, counts = nb.fit_tables(train, num_features, smoothing)
    rows = nb.score_by_join(scored, classes, counts, num_features, smoothing)
    by_class = rows.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("class", "score"))).alias("_by_class"))
    docs = (scored.join(by_class, "doc_id")
            .withColumn("scores", F.col("_by_class.score"))
            .withColumn("label_idx", (F.array_position("_by_class.class", F.col("label")) - 1).cast("int"))
            .withColumn("shares", ranking.shares("scores")).drop("_by_class"))
    names = [r[0] for r in classes.select("class").orderBy("class").collect()]
    return ScoredDocuments(nb.NaiveBayesScorer(names, num_features, None), docs)


def fit_and_score(train: DataFrame, scored: DataFrame, num_features: int = NB_FEATURES,
                  smoothing: float = 1.0) -> ScoredDocuments:
    """Fit on ``train`` (label, buckets) and score ``scored`` (…, label, buckets).

    ``train`` may also hold the sums of :func:`naive_bayes.class_sums`.
    """
    scorer = nb.fit(train, num_features, smoothing)
    docs = nb.with_scores(scored, scorer)
    docs = (docs.withColumn("label_idx", scorer.class_index("label"))
                .withColumn("shares", ranking.shares("scores")))
    return ScoredDocuments(scorer, docs)


def evaluation_documents(spark: SparkSession, data_dir: str, leak_label: bool = False,
                         num_features: int = NB_FEATURES, smoothing: float = 1.0,
                         seed: int = 42) -> ScoredDocuments:
    """Fit on the train split of ``input``; score its test split and ``validation``."""
    return split_and_score(tables.labeled_lines(spark, data_dir, [TRAIN_FILE, VALIDATION_FILE]),
                           leak_label, num_features, smoothing, seed)


def split_and_score(lines: DataFrame, leak_label: bool = False, num_features: int = NB_FEATURES,
                    smoothing: float = 1.0, seed: int = 42, many_classes: bool = False,
                    keep: tuple[str, ...] = ()) -> ScoredDocuments:
    """The same for any lines whose ``file`` is ``input`` or ``validation``.

    ``many_classes`` scores by a join, which has no limit on the classes.
    """
    docs = usable_documents(lines, leak_label, num_features, keep)
    split = split_name("doc_id", seed)
    train = docs.where((F.col("file") == TRAIN_FILE) & (split == "train"))
    dataset = (F.when(F.col("file") == VALIDATION_FILE, F.lit("validation"))
                .when(split == "test", F.lit("test")))
    scored = (docs.withColumn("dataset", dataset).where(F.col("dataset").isNotNull())
                  .select("doc_id", "dataset", "label", "buckets", *keep))
    fit = fit_and_score_by_join if many_classes else fit_and_score
    return fit(train, scored, num_features, smoothing)


def candidate_outcomes(sd: ScoredDocuments, k: int = ranking.DEFAULT_K,
                       threshold: float | None = ranking.DEFAULT_THRESHOLD,
                       compat: bool = False) -> DataFrame:
    """Adds ``cands`` (top k), ``kept`` (above threshold) and ``outcomes``.

    ``compat`` reproduces the bounded-set candidates and walks the largest
    share first.
    """
    docs = sd.docs
    if compat:
        cands = ranking.bounded_set_candidates("scores", "shares", k)
        order = "share"
    else:
        cands = ranking.top_k_candidates("scores", "shares", k)
        order = "score"
    docs = docs.withColumn("cands", cands)
    docs = docs.withColumn("kept", ranking.above_threshold("cands", threshold, order))
    return docs.withColumn("outcomes", ranking.walk_outcomes("kept", "label_idx"))


def outcome_rows(docs: DataFrame, with_misses: bool = False) -> DataFrame:
    """(doc_id, dataset, rank, outcome, confidence) per emitted outcome.

    With ``with_misses`` a document without any candidate gives one FN row.
    ``explode_outer`` keeps such documents; the filter runs on its output
    so the array expressions are not pushed below their projection.
    """
    rows = docs.select("doc_id", "dataset", F.explode_outer("outcomes").alias("o"))
    if not with_misses:
        rows = rows.where(F.col("o").isNotNull())
    return rows.select("doc_id", "dataset", F.col("o.rank").alias("rank"),
                       F.coalesce(F.col("o.outcome"), F.lit("FN")).alias("outcome"),
                       F.col("o.confidence").alias("confidence"))


def evaluation_histogram(spark: SparkSession, data_dir: str, compat: bool = False,
                         num_features: int = NB_FEATURES) -> DataFrame:
    """The hit-and-miss histogram of the evaluation, without writing it."""
    sd = evaluation_documents(spark, data_dir, leak_label=compat, num_features=num_features)
    docs = candidate_outcomes(sd, compat=compat)
    return outcome_histogram(outcome_rows(docs)).select("dataset", "outcome", "confidence", "n")


def nb_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                many_classes: bool = False) -> DataFrame:
    """Hit-and-miss histogram of the held-out and validation documents.

    Set ``many_classes`` where the model is too large to broadcast.

    Writes each dataset's histogram to its own folder (typed table and the
    ``(TP 4.98,12)`` text lines) and the quarantined lines, then returns
    the histogram read back from the typed tables.
    """
    lines = tables.labeled_lines(spark, data_dir, [TRAIN_FILE, VALIDATION_FILE])
    return evaluate_lines(spark, lines, out_dir or scratch_path(spark, "nb_evaluate"), many_classes)


def nb_evaluate_files(spark: SparkSession, input_path: str, validation_path: str,
                      out_dir: str, many_classes: bool = False) -> DataFrame:
    """The report of :func:`nb_evaluate` for two text files of labeled lines."""
    lines = read_labeled_lines(spark, {TRAIN_FILE: input_path, VALIDATION_FILE: validation_path})
    return evaluate_lines(spark, lines, out_dir, many_classes)


def evaluate_lines(spark: SparkSession, lines: DataFrame, out_dir: str,
                   many_classes: bool = False) -> DataFrame:
    """Write the quarantined lines and the histograms; return the histograms."""
    quarantined_lines(lines).write.parquet(f"{out_dir}/quarantine")
    scored = split_and_score(lines, many_classes=many_classes)
    hist = outcome_histogram(outcome_rows(candidate_outcomes(scored)))
    return write_histogram_folders(spark, hist.select("dataset", "outcome", "confidence", "n"), out_dir)


def nb_evaluate_compat(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The evaluation as the original job ran it: label in the features,
    bounded-set candidates and the least likely candidate walked first."""
    out_dir = out_dir or scratch_path(spark, "nb_evaluate_compat")
    hist = evaluation_histogram(spark, data_dir, compat=True)
    return write_histogram_folders(spark, hist, out_dir)


def _training_documents(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    lines = tables.labeled_lines(spark, data_dir, [TRAIN_FILE])
    docs = usable_documents(lines)
    return docs.where(split_name("doc_id", seed) == "train")


def nb_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per class and bucket: n and the smoothed log likelihood; saves the model.

    The model is saved as two tables, ``classes`` and ``counts``.
    """
    out_dir = out_dir or scratch_path(spark, "nb_model")
    classes, counts = nb.fit_tables(_training_documents(spark, data_dir))
    classes.write.parquet(f"{out_dir}/classes")
    counts.write.parquet(f"{out_dir}/counts")
    return spark.read.parquet(f"{out_dir}/counts")


def nb_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: documents, terms and the smoothed log prior."""
    classes, _ = nb.fit_tables(_training_documents(spark, data_dir))
    return classes.select("class", "n_docs", "n_terms", "log_prior")


def nb_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every held-out and validation document for every class."""
    sd = evaluation_documents(spark, data_dir)
    return nb.score_rows(sd.docs, sd.scorer, keep=("doc_id", "dataset"))


def predictions(sd: ScoredDocuments) -> DataFrame:
    """(doc_id, dataset, label, prediction, share) with the best class."""
    best = nb.best_class("scores")
    return sd.docs.select("doc_id", "dataset", "label",
                          sd.scorer.class_at(best).alias("prediction"),
                          F.col("shares")[best].alias("share"))


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best class and its share for every held-out and validation document."""
    return predictions(evaluation_documents(spark, data_dir))


def class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """label_index as (label double, category): one row per number, the name
    when the number has exactly one, else null. Repeated rows count once."""
    index = tables.read_table(spark, data_dir, tables.LABEL_INDEX)
    return (index.groupBy(F.col("label").cast("double").alias("label"))
                 .agg(F.count_distinct("category").alias("n_names"),
                      F.min("category").alias("first_name"))
                 .select("label", F.when(F.col("n_names") == 1, F.col("first_name"))
                         .alias("category")))


def nb_predict_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions and true labels by class name."""
    pred = nb_predict(spark, data_dir)
    names = class_names(spark, data_dir)
    label_names = names.select(F.col("label"), F.col("category").alias("label_category"))
    pred_names = names.select(F.col("label").alias("prediction"),
                              F.col("category").alias("predicted_category"))
    return (pred.join(label_names, "label", "left").join(pred_names, "prediction", "left")
                .select("doc_id", "dataset", "label_category", "predicted_category",
                        (F.col("prediction") == F.col("label")).alias("correct")))


def score_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class score as a percentage of the document total."""
    sd = evaluation_documents(spark, data_dir)
    rows = (sd.docs.select("doc_id", F.posexplode_outer("shares").alias("i", "share"))
                  .where(F.col("i").isNotNull()))
    return rows.select("doc_id", sd.scorer.class_at(F.col("i")).alias("class"), "share")


def _candidate_rows(sd: ScoredDocuments, cands: str, docs: DataFrame,
                    fields: list[str]) -> DataFrame:
    rows = ranking.explode_ranked(docs, cands, ("doc_id",), fields)
    if "idx" in fields:
        rows = rows.withColumn("class", sd.scorer.class_at(F.col("idx"))).drop("idx")
    return rows


def top_k_classes(spark: SparkSession, data_dir: str, k: int = ranking.DEFAULT_K) -> DataFrame:
    """The k best classes of every scored document."""
    sd = evaluation_documents(spark, data_dir)
    docs = sd.docs.withColumn("cands", ranking.top_k_candidates("scores", "shares", k))
    return _candidate_rows(sd, "cands", docs, ["idx", "score", "share"]).select(
        "doc_id", "rank", "class", "score", "share")


def top_k_classes_compat(spark: SparkSession, data_dir: str, k: int = ranking.DEFAULT_K) -> DataFrame:
    """Candidates of the bounded set that evicts before comparing."""
    sd = evaluation_documents(spark, data_dir)
    docs = sd.docs.withColumn("cands", ranking.bounded_set_candidates("scores", "shares", k))
    return _candidate_rows(sd, "cands", docs, ["idx", "score", "share"]).select(
        "doc_id", "rank", "class", "score", "share")


def filter_by_confidence(spark: SparkSession, data_dir: str,
                         threshold: float | None = ranking.DEFAULT_THRESHOLD) -> DataFrame:
    """Top-k candidates with a share above the threshold, ranked again."""
    sd = evaluation_documents(spark, data_dir)
    docs = candidate_outcomes(sd, threshold=threshold)
    return _candidate_rows(sd, "kept", docs, ["idx", "confidence"]).select(
        "doc_id", "rank", "class", "confidence")


def ranked_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """FP and TP rows of every document, walking its candidates best first."""
    docs = candidate_outcomes(evaluation_documents(spark, data_dir))
    return outcome_rows(docs)


def ranked_outcomes_with_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rows plus an FN row for documents without candidates."""
    docs = candidate_outcomes(evaluation_documents(spark, data_dir))
    return outcome_rows(docs, with_misses=True)


def outcome_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per dataset and rounded share."""
    return evaluation_histogram(spark, data_dir)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: how well its score separates its test documents from the rest."""
    sd = evaluation_documents(spark, data_dir)
    rows = (sd.docs.where(F.col("dataset") == "test")
                   .select("label", F.posexplode_outer("scores").alias("i", "score"))
                   .where(F.col("i").isNotNull())
                   .select(sd.scorer.class_at(F.col("i")).alias("class"), "label", "score"))
    auc = auc_by_group(rows, ["class"], "score", F.col("label") == F.col("class"))
    return auc.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))


def nb_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per dataset, true label and predicted class."""
    return confusion_counts(nb_predict(spark, data_dir)).select(
        "dataset", "label", "prediction", "n")


def nb_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per dataset and class."""
    return class_metrics(nb_predict(spark, data_dir))


def top_k_accuracy(spark: SparkSession, data_dir: str, k: int = ranking.DEFAULT_K) -> DataFrame:
    """Share of documents whose label is the best class, and among the k best."""
    sd = evaluation_documents(spark, data_dir)
    docs = sd.docs.withColumn("cands", ranking.top_k_candidates("scores", "shares", k))
    best = nb.best_class("scores")
    top1 = (best == F.col("label_idx")).cast("long")
    topk = F.exists("cands", lambda c: c["idx"] == F.col("label_idx")).cast("long")
    agg = docs.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_docs"),
                                      F.sum(top1).alias("n_top1"), F.sum(topk).alias("n_top3"))
    return agg.select("dataset", "n_docs", "n_top1", "n_top3",
                      (F.col("n_top1") / F.col("n_docs")).alias("accuracy_top1"),
                      (F.col("n_top3") / F.col("n_docs")).alias("accuracy_top3"))


def write_histogram(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the evaluation histograms as tables and text lines; read the text back."""
    out_dir = out_dir or scratch_path(spark, "histograms")
    write_histogram_folders(spark, evaluation_histogram(spark, data_dir), out_dir)
    return (spark.read.text(f"{out_dir}/text")
                 .select(F.regexp_extract(F.input_file_name(), r"dataset=([^/]+)/", 1)
                         .alias("dataset"), F.col("value").alias("line")))


def reference_split_evaluation(spark: SparkSession, data_dir: str, seed: int = 42,
                               out_dir: str | None = None) -> DataFrame:
    """The original job's reports with its own random 70/30 split.

    ``randomSplit`` samples each partition, so membership depends on how the
    input is partitioned; the hash split of :func:`nb_evaluate` does not. The
    rest follows the original job: label in the features, bounded-set
    candidates, largest share walked first.
    """
    out_dir = out_dir or scratch_path(spark, "reference_split_evaluation")
    lines = tables.labeled_lines(spark, data_dir, [TRAIN_FILE, VALIDATION_FILE])
    docs = usable_documents(lines, leak_label=True)
    train_part, test_part = docs.where(F.col("file") == TRAIN_FILE).randomSplit([0.7, 0.3], seed)
    scored = (test_part.withColumn("dataset", F.lit("test"))
              .unionByName(docs.where(F.col("file") == VALIDATION_FILE)
                               .withColumn("dataset", F.lit("validation")))
              .select("doc_id", "dataset", "label", "buckets"))
    sd = fit_and_score(train_part, scored)
    hist = outcome_histogram(outcome_rows(candidate_outcomes(sd, compat=True)))
    return write_histogram_folders(spark, hist.select("dataset", "outcome", "confidence", "n"),
                                   out_dir)


# Share thresholds (percent of the document's total score) tried by the sweep;
# with K classes shares average 100/K.
SWEEP_THRESHOLDS = (0.0, 0.32, 1.0, 2.0, 3.0, 4.0, 4.5, 5.0, 5.5, 6.0, 10.0)


def nb_threshold_sweep(spark: SparkSession, data_dir: str,
                       thresholds: tuple[float, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Hits and misses of the evaluation for several share thresholds.

    Per dataset and threshold: scored documents, TP and FP rows of the walk
    over the surviving top-3 candidates, and documents left without any
    candidate. Each document is scored once; the thresholds fan out inside
    the row, and one small aggregation sums them.
    """
    sd = evaluation_documents(spark, data_dir)
    docs = sd.docs.withColumn("cands", ranking.top_k_candidates("scores", "shares"))
    levels = F.array(*[F.lit(float(t)) for t in thresholds])
    per_level = docs.select("dataset", "label_idx", "cands",
                            F.explode(levels).alias("threshold"))
    kept = F.transform(
        F.filter("cands", lambda c: F.coalesce(c["share"] > F.col("threshold"), F.lit(False))),
        lambda c: c.withField("confidence", c["share"]))
    walked = per_level.withColumn("kept", kept).withColumn(
        "outcomes", ranking.walk_outcomes("kept", "label_idx"))
    tp = F.size(F.filter("outcomes", lambda o: o["outcome"] == "TP"))
    fp = F.size(F.filter("outcomes", lambda o: o["outcome"] == "FP"))
    return (walked.groupBy("dataset", "threshold")
                  .agg(F.count(F.lit(1)).alias("n_docs"),
                       F.sum(tp).cast("long").alias("n_tp"),
                       F.sum(fp).cast("long").alias("n_fp"),
                       F.sum((F.size("kept") == 0).cast("long")).alias("n_without_candidates")))


def train_on_file(spark: SparkSession, path: str, model_dir: str) -> None:
    """Fit on every usable line of a text file and save the model.

    Lines without a usable label go to ``quarantine`` in the model's folder.
    """
    lines = read_labeled_lines(spark, {TRAIN_FILE: path})
    quarantined_lines(lines).write.parquet(f"{model_dir}/quarantine")
    nb.save(spark, nb.fit(usable_documents(lines)), model_dir)


def classify_file(spark: SparkSession, model_dir: str, path: str, out_dir: str) -> DataFrame:
    """Classify every line of a text file with a saved model; labels are ignored.

    Writes and returns doc_id (line number), text, prediction and share.
    """
    scorer = nb.load(spark, model_dir)
    lines = parse_unlabeled_lines(read_labeled_lines(spark, {VALIDATION_FILE: path}))
    docs = with_ngram_buckets(tables.spread(lines), "text", scorer.num_features)
    scored = nb.with_scores(docs, scorer).withColumn("shares", ranking.shares("scores"))
    best = nb.best_class("scores")
    (scored.select("doc_id", "text", scorer.class_at(best).alias("prediction"),
                   F.col("shares")[best].alias("share")).write.parquet(out_dir))
    return spark.read.parquet(out_dir)


def suspect_labels(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 3) -> DataFrame:
    """Lines that a model which has not seen their text files under another class.

    Equal texts share a fold, and each fold is scored by a model of the others.
    ``margin`` is how far the suggested class leads the label, null where the
    other folds lack the label. Lines without terms are never suspect.
    """
    lines = parse_labeled_lines(tables.labeled_lines(spark, data_dir))
    docs = with_ngram_buckets(tables.spread(lines), "text", NB_FEATURES)
    path = scratch_path(spark, "folded_lines")
    docs.select("doc_id", "label", "buckets", fold_number("text", seed, folds).alias("fold")).write.parquet(path)
    docs = spark.read.parquet(path)
    # Each fold is summed up once; the model for a fold is made of the sums of the others.
    path = scratch_path(spark, "fold_sums")
    for fold in range(folds):
        nb.class_sums(docs.where(F.col("fold") == fold)).write.parquet(f"{path}/fold={fold}")
    sums = spark.read.parquet(path)
    best, suspects = nb.best_class("scores"), None
    for fold in range(folds):
        own = docs.where((F.col("fold") == fold) & (F.size("buckets") > 0))
        sd = fit_and_score(sums.where(F.col("fold") != fold), own)
        suggested = sd.scorer.class_at(best)
        margin = F.col("scores")[best] - F.get("scores", F.col("label_idx"))
        # As in outcome_rows: a filter on the suggested class itself would score each line again.
        other = F.when(F.col("label") != suggested, F.array(F.struct(suggested.alias("suggested"), margin.alias("margin"))))
        rows = sd.docs.select("doc_id", "label", F.explode_outer(other).alias("other"))
        suspects = rows if suspects is None else suspects.unionAll(rows)
    return suspects.where(F.col("other").isNotNull()).select("doc_id", "label", "other.suggested", "other.margin")
