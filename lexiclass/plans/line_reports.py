"""Jobs over the labeled-lines table: parsing, text features and data checks.

Per-line work (parsing, tokenizing, hashing, counting buckets inside a
line) is a projection of the scan. Work across lines groups on a key with
partial aggregation first, so a hot key (one text or class holding a large
share of the lines) is combined map-side before it is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiclass.functions.text import (
    java_hash_bucket, pairs_with_next, whitespace_words, with_ngram_buckets, with_ngram_terms,
    word_parts)
from lexiclass.operators import features, lines as line_ops
from lexiclass.session import scratch_path
from lexiclass.sources import tables

NB_BUCKETS = features.NB_FEATURES
LR_BUCKETS = features.LR_FEATURES


def _lines(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    return tables.labeled_lines(spark, data_dir, files)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text) of every line, spread over all cores."""
    return tables.spread(line_ops.parse_unlabeled_lines(_lines(spark, data_dir))
                         .select("doc_id", "text"))


def _usable(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    return tables.spread(line_ops.parse_labeled_lines(_lines(spark, data_dir, files)))


def parse_labeled_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        on_error: str = "quarantine") -> DataFrame:
    """Usable lines (doc_id, file, label, text); unusable ones are quarantined.

    The quarantine (line_id, file, value, reason) is written under
    ``out_dir``; ``on_error='fail'`` stops at the first unusable line.
    """
    lines = _lines(spark, data_dir)
    if on_error == "quarantine":
        out_dir = out_dir or scratch_path(spark, "quarantine")
        line_ops.quarantined_lines(lines).write.parquet(out_dir)
    return line_ops.parse_labeled_lines(lines, on_error)


def parse_unlabeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as text to score; the label field is ignored."""
    return line_ops.parse_unlabeled_lines(_lines(spark, data_dir))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased words of every line, cut at white space."""
    return _texts(spark, data_dir).select("doc_id", whitespace_words("text").alias("words"))


def split_word_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased word and number parts of every line."""
    return _texts(spark, data_dir).select("doc_id", word_parts("text").alias("parts"))


def analyze_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered unigram and bigram terms of every line (the Naive Bayes features)."""
    return with_ngram_terms(_texts(spark, data_dir), "text").select("doc_id", "terms")


def analyze_ngrams_leaked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of the whole raw line, label and separators included."""
    raw = tables.spread(_lines(spark, data_dir).select(F.col("line_id").alias("doc_id"), "value"))
    return with_ngram_terms(raw, "value").select("doc_id", "terms")


def _positional_terms(df: DataFrame, parts_col: str = "parts") -> DataFrame:
    """(doc_id, pos, terms): the unigram and bigram that begin at each of the parts."""
    positions = df.select("doc_id", F.posexplode_outer(pairs_with_next(F.col(parts_col))).alias("pos", "pair"))
    part, following = F.col("pair.x"), F.col("pair.nxt")
    return positions.select("doc_id", "pos", F.when(following.isNull(), F.array(part)).otherwise(
        F.array(part, F.concat(part, F.lit(" "), following))).alias("terms"))


def shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram terms of every line with their positions."""
    docs = _positional_terms(_texts(spark, data_dir).select("doc_id", word_parts("text").alias("parts")))
    return docs.select("doc_id", "pos", F.explode_outer("terms").alias("term")).where(F.col("term").isNotNull())


def dedup_positional_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional terms with same-position repeats removed.

    Only the terms of one position are compared with each other, so they are
    not shuffled.
    """
    docs = _positional_terms(_texts(spark, data_dir).select("doc_id", word_parts("text").alias("parts")))
    return (docs.select("doc_id", "pos", F.explode_outer(F.array_distinct("terms")).alias("term"))
                .where(F.col("term").isNotNull()))


def hashing_tf(spark: SparkSession, data_dir: str, num_features: int = NB_BUCKETS) -> DataFrame:
    """Term counts per line and Java-hash bucket (counted inside each line)."""
    docs = with_ngram_buckets(_texts(spark, data_dir), "text", num_features)
    return features.explode_bucket_counts(docs, "buckets", ("doc_id",))


def hashing_tf_lr(spark: SparkSession, data_dir: str, num_features: int = LR_BUCKETS) -> DataFrame:
    """Word counts per line and MurmurHash3 bucket, as the regression features."""
    docs = _texts(spark, data_dir).select("doc_id", whitespace_words("text").alias("words"))
    return features.murmur_bucket_counts(docs, "words", num_features, ("doc_id",))


def bucket_collisions(spark: SparkSession, data_dir: str, num_features: int = NB_BUCKETS) -> DataFrame:
    """Buckets holding two or more distinct terms, with their occurrences.

    ``explode`` would have Spark look for lines without terms before the texts
    are dealt out, which splits every text a second time. ``explode_outer``
    keeps such lines, and their null term is dropped instead.
    """
    per_term = (with_ngram_terms(_texts(spark, data_dir), "text")
                .select(F.explode_outer("terms").alias("term"))
                .where(F.col("term").isNotNull())
                .groupBy("term").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("bucket", java_hash_bucket("term", num_features)))
    return (per_term.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_terms"),
                                           F.sum("n").cast("long").alias("n_occurrences"))
                    .where(F.col("n_terms") >= 2))


def binarize_label(spark: SparkSession, data_dir: str, positive: float = 1.0) -> DataFrame:
    """One-vs-rest target of the usable ``out`` lines."""
    usable = line_ops.parse_labeled_lines(_lines(spark, data_dir, ["out"]))
    return line_ops.binarize_label(usable, positive).select("doc_id", "label", "target")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash split of every line into train (70%) and test."""
    rows = _lines(spark, data_dir).select(F.col("line_id").alias("doc_id"), "file")
    return line_ops.train_test_split(rows)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hash folds of the usable ``out`` training lines."""
    usable = line_ops.parse_labeled_lines(_lines(spark, data_dir, ["out"]))
    train = line_ops.train_test_split(usable).where(F.col("split") == "train")
    return line_ops.assign_folds(train).select("doc_id", "fold")


def _text_key(col: str = "text"):
    """A fixed-size key for grouping by exact text: SHA-256 and the length.

    Grouping by the key shuffles 40 bytes per row instead of the whole text.
    """
    return F.concat(F.sha2(F.col(col), 256), F.lit(":"), F.length(col).cast("string"))


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lines whose exact text also occurs among the training lines."""
    usable = line_ops.train_test_split(line_ops.parse_labeled_lines(_lines(spark, data_dir, ["input"])))
    keyed = usable.withColumn("key", _text_key())
    train = (keyed.where(F.col("split") == "train").groupBy("key")
                  .agg(F.count(F.lit(1)).alias("n_train"),
                       F.collect_set("label").alias("train_labels")))
    test = keyed.where(F.col("split") == "test").select("doc_id", "key", "label")
    return (test.join(train, "key")
                .select("doc_id", "n_train",
                        F.array_contains("train_labels", F.col("label")).alias("same_label")))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts carried by two or more different labels."""
    usable = line_ops.parse_labeled_lines(_lines(spark, data_dir)).where(F.col("text") != "")
    grouped = (usable.groupBy(_text_key().alias("key"))
                     .agg(F.min("doc_id").alias("first_doc_id"),
                          F.count(F.lit(1)).alias("n_lines"),
                          F.array_sort(F.collect_set("label")).alias("labels")))
    return grouped.where(F.size("labels") >= 2).select("first_doc_id", "n_lines", "labels")


def dedupe_labeled_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct (file, value) with its first line id and copies;
    written as a table and read back."""
    out_dir = out_dir or scratch_path(spark, "deduplicated_lines")
    deduped = (_lines(spark, data_dir).groupBy("file", "value")
               .agg(F.min("line_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")))
    deduped.select("doc_id", "file", "value", "copies").write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def check_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label index against the labels used by the lines."""
    index = (tables.read_table(spark, data_dir, tables.LABEL_INDEX)
             .groupBy(F.col("label").cast("double").alias("label"))
             .agg(F.count(F.lit(1)).alias("index_rows"),
                  F.count_distinct("category").alias("n_names"),
                  F.min("category").alias("some_name")))
    used = (line_ops.parse_labeled_lines(_lines(spark, data_dir))
            .groupBy("label").agg(F.count(F.lit(1)).alias("n_lines")))
    joined = index.join(used, "label", "full_outer")
    return joined.select(
        "label", F.coalesce("index_rows", F.lit(0)).cast("long").alias("index_rows"),
        F.coalesce("n_names", F.lit(0)).cast("long").alias("n_names"),
        F.when(F.col("n_names") == 1, F.col("some_name")).alias("category"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


def top_terms_per_class(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent n-gram terms of each class, ties by term.

    Counts are combined map-side per (label, term). The rank filter lets
    Spark keep only the k best rows per class in every task before the
    shuffle by class (a partial window group limit), so a class holding most
    of the lines does not send all its terms to one task.
    """
    docs = with_ngram_terms(_usable(spark, data_dir), "text")
    counts = (docs.select("label", F.explode_outer("terms").alias("term"))
                  .where(F.col("term").isNotNull())
                  .groupBy("label", "term").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("label").orderBy(F.desc("n"), F.asc("term"))
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                  .select("label", F.col("rank").cast("int").alias("rank"), "term", "n"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Lines, term occurrences and an estimate of distinct terms per file and class.

    HyperLogLog++ with relative standard deviation ``rsd`` (1% keeps the
    estimate well inside 5% of the exact count).
    """
    docs = with_ngram_terms(_usable(spark, data_dir), "text")
    rows = docs.select("file", "label", F.posexplode_outer("terms").alias("pos", "term"))
    return (rows.groupBy("file", "label")
                .agg(F.sum(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1).otherwise(0))
                     .cast("long").alias("n_docs"),
                     F.count("term").alias("n_terms"),
                     F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms")))


def approx_top_terms(spark: SparkSession, data_dir: str, min_share: float = 0.001,
                     tracked: int = 100_000) -> DataFrame:
    """Terms of the ``out`` lines with about ``min_share`` of all term
    occurrences or more, with estimated counts, in one pass.

    Each task keeps a sketch of ``tracked`` terms, so the vocabulary is never
    shuffled. Counts are off by at most about 3.5 / ``tracked`` of all
    occurrences.
    """
    terms = (with_ngram_terms(_usable(spark, data_dir, ["out"]), "text")
             .select(F.explode("terms").alias("term")))
    most = math.ceil(1 / min_share)
    sketch = terms.agg(F.count("term").alias("total"),
                       F.expr(f"approx_top_k(term, {most}, {tracked})").alias("top"))
    return (sketch.select("total", F.explode("top").alias("t"))
                  .where(F.col("t.count") >= F.col("total") * min_share)
                  .select("t.item", "t.count").toDF("term", "est_count"))


def approx_doc_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Lines per file and estimated 50th, 90th and 99th percentiles of their
    term counts (rank error about 1/accuracy)."""
    usable = _usable(spark, data_dir)
    n_parts = F.size(word_parts("text"))
    length = F.when(n_parts > 0, n_parts * 2 - 1).otherwise(0)
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return (usable.groupBy("file").agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q"))
                  .select("file", "n_docs", F.col("q")[0].cast("long").alias("p50"),
                          F.col("q")[1].cast("long").alias("p90"),
                          F.col("q")[2].cast("long").alias("p99")))


def read_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each labeled-lines file as text, read it back with stable ids."""
    from lexiclass.sources.lines import read_numbered_lines, write_line_folders
    out_dir = out_dir or scratch_path(spark, "line_files")
    write_line_folders(_lines(spark, data_dir), out_dir)
    return read_numbered_lines(spark, out_dir, ("file",)).select("doc_id", "file", "value")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable lines per file and class, with the class's share of the file
    (percent), to see how skewed the training data is before fitting.

    One aggregation per (file, label); the per-file totals are a window
    over those few rows, partitioned by file.
    """
    usable = line_ops.parse_labeled_lines(_lines(spark, data_dir))
    counts = usable.groupBy("file", "label").agg(F.count(F.lit(1)).alias("n_lines"))
    per_file = Window.partitionBy("file")
    return counts.select("file", "label", "n_lines",
                         (F.col("n_lines") * 100.0 / F.sum("n_lines").over(per_file)).alias("share"))
