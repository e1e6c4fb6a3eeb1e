"""Corpus preparation: from the folder-per-class listing log to labeled lines.

Steps: each path's latest listing is kept or skipped by the path rules,
decoded as ISO-8859-1, numbered by class name, and written as
``label|||text`` lines with a ``label,category`` index. Everything is
per-path work or a grouping by path; the class numbering is a window over
the K distinct class names only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiclass.functions.lines import split_name, text_field
from lexiclass.functions.text import strip_line_breaks as strip_breaks
from lexiclass.functions.text import with_ngram_buckets
from lexiclass.operators.evaluation import outcome_histogram
from lexiclass.plans import nb_reports
from lexiclass.session import scratch_path
from lexiclass.sources import corpus, sinks, tables
from lexiclass.streaming.corpus_table import CorpusTable

ROOT = corpus.DEFAULT_ROOT
ENCODING = corpus.DEFAULT_ENCODING


def listing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus listing log: one row per file per crawl."""
    return tables.read_table(spark, data_dir, tables.CORPUS_FILES)


def read_corpus_dir(spark: SparkSession, data_dir: str, root: str = ROOT,
                    encoding: str = ENCODING) -> DataFrame:
    """Kept files as (path, category, text), decoded, line breaks kept."""
    return corpus.kept_documents(listing_log(spark, data_dir), root, encoding)


def corpus_inventory(spark: SparkSession, data_dir: str, root: str = ROOT) -> DataFrame:
    """Paths kept or skipped, and why, per class folder.

    One grouping by path gives each path's latest listing and its crawl
    times; n_versions counts distinct crawl times per (category, status)
    from those, so no group collects its paths.
    """
    log = listing_log(spark, data_dir)
    paths = corpus.classify_paths(corpus.latest_listings(log, with_crawls=True, with_content=False), root)
    per_group = (paths.groupBy("category", "status")
                      .agg(F.count(F.lit(1)).alias("n_paths"),
                           F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("n_bytes")))
    versions = (paths.select("category", "status", F.explode("crawls").alias("listed_at"))
                     .groupBy("category", "status", "listed_at").agg(F.lit(1).alias("one"))
                     .groupBy("category", "status").agg(F.count(F.lit(1)).alias("n_versions")))
    # Loose files have no category; match groups null-safely.
    same_group = (per_group["category"].eqNullSafe(versions["category"])
                  & (per_group["status"] == versions["status"]))
    return (per_group.join(versions, same_group, "left")
                     .select(per_group["category"], per_group["status"], "n_paths", "n_bytes",
                             F.coalesce("n_versions", F.lit(0)).cast("long").alias("n_versions")))


def label_index(kept: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Classes with at least one kept file, numbered 1..K in code-point order.

    Classes that ``known`` (label, category) already numbers keep their number,
    and new ones come after its highest. The window runs over the K distinct
    class names only.
    """
    names = kept.select("category").distinct()
    number = F.row_number().over(Window.orderBy("category")).cast("long")
    if known is None:
        return names.select(number.alias("label"), "category")
    last = known.agg(F.coalesce(F.max("label"), F.lit(0)).alias("last"))
    new = (names.join(known, "category", "left_anti").withColumn("number", number)
           .join(F.broadcast(last)).select((F.col("number") + F.col("last")).alias("label"), "category"))
    return known.join(names, "category", "left_semi").select("label", "category").unionAll(new)


def encode_labels(kept: DataFrame, index: DataFrame) -> DataFrame:
    """Each kept file with its class number (the index is small; adaptive
    execution broadcasts it)."""
    return kept.join(index, "category").select("path", "category", "label")


def build_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes with a kept file, numbered 1..K by name."""
    return label_index(corpus.kept_paths(listing_log(spark, data_dir)))


def encode_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept file with its class number."""
    kept = corpus.kept_paths(listing_log(spark, data_dir))
    return encode_labels(kept, label_index(kept))


def strip_line_breaks(spark: SparkSession, data_dir: str, replacement: str = " ") -> DataFrame:
    """Kept files with each run of CR and LF replaced, one line per document."""
    kept = read_corpus_dir(spark, data_dir)
    return kept.select("path", strip_breaks("text", replacement).alias("text"))


def labeled_corpus(kept: DataFrame, replacement: str = " ",
                   known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(path, category, label, line) rows and the label index."""
    index = label_index(kept, known)
    docs = (kept.join(index, "category")
                .withColumn("flat", strip_breaks("text", replacement))
                .select("path", "category", "label",
                        sinks.labeled_line("label", "flat").alias("line")))
    return docs, index


def prepare_corpus_to(spark: SparkSession, log: DataFrame, out_dir: str, root: str = ROOT,
                      encoding: str = ENCODING, mode: str = "overwrite") -> DataFrame:
    """Write the prepared corpus under ``out_dir`` and return its rows.

    ``documents`` (typed rows), ``lines`` (text, one ``label|||text`` line per
    kept file), ``label_index`` (``label,category`` without header) and
    ``skipped`` (path and reason). ``mode='append'`` adds to earlier output,
    whose class numbers stay as they are; the returned rows are those of this call.
    """
    kept = corpus.kept_documents(log, root, encoding)
    known = (tables.read_if_written(spark, f"{out_dir}/documents", "label long, category string").distinct()
             if mode == "append" else None)
    docs, _ = labeled_corpus(kept, known=known)
    fresh = scratch_path(spark, "prepared_documents")
    docs.write.parquet(fresh)
    written = spark.read.parquet(fresh)
    index = written.select("label", "category").distinct()
    if known is not None:
        index = index.join(known, "category", "left_anti").select("label", "category")
    sinks.write_label_index(index, f"{out_dir}/label_index", mode)
    written.write.mode(mode).parquet(f"{out_dir}/documents")
    sinks.write_text_lines(written, f"{out_dir}/lines", "line", mode)
    skipped = (corpus.classify_paths(corpus.latest_listings(log, with_content=False), root)
               .where(F.col("status") != corpus.KEPT)
               .select("path", F.col("status").alias("reason")))
    skipped.write.mode(mode).parquet(f"{out_dir}/skipped")
    return written


def prepare_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   root: str = ROOT, mode: str = "overwrite") -> DataFrame:
    """Numbered classes and one labeled line per kept file, written under
    ``out_dir`` (see :func:`prepare_corpus_to`)."""
    out_dir = out_dir or scratch_path(spark, "prepared_corpus")
    return prepare_corpus_to(spark, listing_log(spark, data_dir), out_dir, root, mode=mode)


def prepare_corpus_folder(spark: SparkSession, root: str, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """The same for a real folder tree, ``<root>/<category>/<file>``."""
    return prepare_corpus_to(spark, corpus.read_corpus_folder(spark, root), out_dir, root, mode=mode)


def write_labeled_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        mode: str = "overwrite") -> DataFrame:
    """Prepared lines written as a text folder and read back."""
    out_dir = out_dir or scratch_path(spark, "labeled_lines")
    docs, _ = labeled_corpus(read_corpus_dir(spark, data_dir))
    sinks.write_text_lines(docs, out_dir, "line", mode)
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


def write_label_index(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      mode: str = "overwrite") -> DataFrame:
    """The class numbering written as header-less CSV and read back."""
    out_dir = out_dir or scratch_path(spark, "label_index")
    sinks.write_label_index(build_label_index(spark, data_dir), out_dir, mode)
    return sinks.read_label_index(spark, out_dir)


def corpus_nb_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       seed: int = 42) -> DataFrame:
    """From the listing log to the Naive Bayes hit-and-miss histogram.

    Prepares the corpus (written as lines and index), splits it by a hash of
    the path, trains on 70% and reports the held-out 30%.
    """
    out_dir = out_dir or scratch_path(spark, "corpus_nb_evaluate")
    docs = prepare_corpus_to(spark, listing_log(spark, data_dir), f"{out_dir}/corpus")
    text = text_field("line")
    rows = tables.spread(docs.select("path", F.col("label").cast("double").alias("label"),
                                     text.alias("text")))
    rows = with_ngram_buckets(rows, "text", nb_reports.NB_FEATURES)
    split = split_name("path", seed)
    train = rows.where(split == "train")
    test = (rows.where(split == "test")
                .select(F.col("path").alias("doc_id"), F.lit("test").alias("dataset"),
                        "label", "buckets"))
    sd = nb_reports.fit_and_score(train, test)
    outcomes = nb_reports.outcome_rows(nb_reports.candidate_outcomes(sd))
    hist = outcome_histogram(outcomes)
    written = sinks.write_histogram_folders(spark, hist, f"{out_dir}/histogram")
    return written.select("outcome", "confidence", "n")


def refresh_corpus(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                   root: str = ROOT, encoding: str = ENCODING) -> DataFrame:
    """Merge every crawl of the listing log into a corpus table keyed by path."""
    table = CorpusTable(spark, table_dir or scratch_path(spark, "corpus_table"), root, encoding)
    table.apply_log(listing_log(spark, data_dir))
    return table.current()


def recode_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  root: str = ROOT) -> DataFrame:
    """Bring the kept files to UTF-8; returns path, encoding (found) and text.

    A file that is well-formed UTF-8 throughout is taken as such, any other as
    ISO-8859-1. The recoded files are stored as a listing log of their own below
    ``out_dir``, which :func:`read_corpus_dir` reads with ``encoding='UTF-8'``;
    the original log stays as it is.
    """
    out_dir = out_dir or scratch_path(spark, "recoded_corpus")
    files = (corpus.classify_paths(corpus.latest_listings(listing_log(spark, data_dir)), root)
             .where(F.col("status") == corpus.KEPT))
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    text = (F.when(valid, F.col("content").cast("string"))
             .otherwise(corpus.decode_text(F.col("content"), "ISO-8859-1")))
    path = tables.table_path(out_dir, tables.CORPUS_FILES)
    (files.select("path", "listed_at", "modified", F.octet_length(text).cast("long").alias("length"),
                  text.cast("binary").alias("content"),
                  F.when(valid, "UTF-8").otherwise("ISO-8859-1").alias("encoding"))
          .write.parquet(path))
    return spark.read.parquet(path).select("path", "encoding", F.col("content").cast("string").alias("text"))
