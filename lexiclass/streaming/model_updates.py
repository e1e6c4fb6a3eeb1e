"""A Naive Bayes model that follows the moderators' labels.

Fitting is counting, so a label can be added to a model and taken back again.
Each micro-batch of labels becomes one batch of counts: those of the posts that
gained a class, minus those of the posts that lost theirs. The model is the sum of
all batches. What every post counts as is stored the same way, so a batch that is
repeated after a stop finds what it found before and replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.text import with_ngram_buckets
from lexiclass.operators.features import NB_FEATURES
from lexiclass.operators.naive_bayes import smoothed_tables
from lexiclass.plans.nb_reports import usable_documents
from lexiclass.session import scratch_path
from lexiclass.sources import tables
from lexiclass.streaming.batches import read_batches, write_batch
from lexiclass.streaming.labels import LabelTable
from lexiclass.streaming.posts import MODEL_FILE, table_stream

# The batch of the lines that the model starts from.
START = -1
# Counted under this bucket: the documents of a class.
DOCUMENTS = -1
COUNTS = "class double, bucket int, n long"
POSTS = "post_id long, class double, waiting boolean"


def signed_counts(changes: DataFrame) -> DataFrame:
    """Counts per class and bucket of (class, sign, buckets) rows, documents included."""
    bucket = F.explode(F.concat(F.array(F.lit(DOCUMENTS)), F.coalesce("buckets", F.array().cast("array<int>"))))
    return (changes.select("class", "sign", bucket.alias("bucket"))
            .groupBy("class", "bucket").agg(F.sum("sign").cast("long").alias("n")).where("n != 0"))


class FollowingModel:
    """Counts, labels and counted posts under ``root_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, root_dir: str, num_features: int = NB_FEATURES):
        self.spark, self.data_dir, self.root_dir = spark, data_dir, root_dir.rstrip("/")
        self.num_features = num_features
        self.labels = LabelTable(spark, f"{self.root_dir}/labels")

    def start(self) -> None:
        """Count the lines that the model starts from, unless that was done before."""
        if read_batches(self.spark, f"{self.root_dir}/counts", COUNTS, "batch long").where(
                F.col("batch") == START).isEmpty():
            docs = usable_documents(tables.labeled_lines(self.spark, self.data_dir, [MODEL_FILE]),
                                    num_features=self.num_features)
            counts = signed_counts(docs.select(F.col("label").alias("class"), F.lit(1).alias("sign"), "buckets"))
            write_batch(counts, f"{self.root_dir}/counts", START)

    def update(self, labels: DataFrame, batch: int) -> None:
        """Apply a batch of label rows; labels whose post is not there yet wait for it."""
        self.labels.upsert(labels, str(batch))
        counted = read_batches(self.spark, f"{self.root_dir}/posts", POSTS, "batch long").where(F.col("batch") < batch)
        touched = labels.select("post_id").unionAll(counted.where("waiting").select("post_id")).distinct()
        numbers = (tables.read_table(self.spark, self.data_dir, tables.LABEL_INDEX)
                   .groupBy("category").agg(F.count_distinct("label").alias("n"), F.min("label").alias("wanted"))
                   .where("n = 1").select("category", F.col("wanted").cast("double")))
        wanted = (self.labels.rows().join(touched, "post_id", "left_semi"))
        wanted = self.labels.current(wanted).join(numbers, "category").select("post_id", "wanted")
        posts = (tables.read_table(self.spark, self.data_dir, tables.POST_STREAM)
                 .join(touched, "post_id", "left_semi")
                 .groupBy("post_id").agg(F.min_by(F.struct("body"), "received_at").alias("post")))
        before = (counted.join(touched, "post_id", "left_semi")
                  .groupBy("post_id").agg(F.max_by(F.struct("class", "waiting"), "batch").alias("before")))
        there = F.col("post").isNotNull()
        changed = (touched.join(wanted, "post_id", "left").join(posts, "post_id", "left")
                   .join(before, "post_id", "left")
                   .select("post_id", F.coalesce("post.body", F.lit("")).alias("text"),
                           F.when(there, F.col("wanted")).alias("class"),
                           (F.col("wanted").isNotNull() & ~there).alias("waiting"),
                           F.col("before.class").alias("old_class"),
                           F.coalesce("before.waiting", F.lit(False)).alias("waited"))
                   .where(~F.col("class").eqNullSafe(F.col("old_class")) | (F.col("waiting") != F.col("waited"))))
        signs = F.filter(F.array(F.struct(F.col("old_class").alias("class"), F.lit(-1).alias("sign")),
                                 F.struct("class", F.lit(1).alias("sign"))), lambda c: c["class"].isNotNull())
        counts = signed_counts(with_ngram_buckets(changed, "text", self.num_features)
                               .select("buckets", F.explode(signs).alias("c")).select("buckets", "c.*"))
        write_batch(counts, f"{self.root_dir}/counts", batch)
        write_batch(changed.select("post_id", "class", "waiting"), f"{self.root_dir}/posts", batch)
        write_batch(self.model()[0], f"{self.root_dir}/priors", batch)

    def model(self) -> tuple[DataFrame, DataFrame]:
        """The tables of a fresh fit on everything that counts now."""
        sums = (read_batches(self.spark, f"{self.root_dir}/counts", COUNTS, "batch long")
                .groupBy("class", "bucket").agg(F.sum("n").alias("n")).where("n > 0"))
        document = F.col("bucket") == DOCUMENTS
        classes = (sums.groupBy("class")
                   .agg(F.sum(F.when(document, F.col("n"))).alias("n_docs"),
                        F.coalesce(F.sum(F.when(~document, F.col("n"))), F.lit(0)).alias("n_terms")))
        return smoothed_tables(classes, sums.where(~document), self.num_features)


def update_nb_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring a model up to date with the labels of streamed posts.

    It starts from the usable lines of ``out``. Posts count under the class that
    their current label names, if the label index has one number for it. Run it
    again with the same ``out_dir`` when new files have arrived: only their labels
    are processed. Returns class, bucket, n and log_likelihood; ``out_dir`` also
    has the counts and class priors of every update.
    """
    out_dir = out_dir or scratch_path(spark, "following_model")
    model = FollowingModel(spark, data_dir, out_dir)
    model.start()
    (table_stream(spark, data_dir, tables.POST_LABELS, max_files_per_trigger)
     .writeStream.foreachBatch(model.update).option("checkpointLocation", f"{out_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return model.model()[1]
