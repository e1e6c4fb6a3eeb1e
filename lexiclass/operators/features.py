"""Feature tables: terms, words and hashed term counts.

Term counts per document are built inside each row (sort the bucket array,
then run-length encode it), so ``hashing_tf`` is a map-only job: no shuffle
of the (doc, bucket) pairs is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclass.functions.text import (
    term_buckets, whitespace_words, with_ngram_terms, word_parts)

NB_FEATURES = 10000
LR_FEATURES = 1000


def with_terms(df: DataFrame, text_col: str = "text", out: str = "terms") -> DataFrame:
    """Add the n-gram terms (unigrams and bigrams of word parts)."""
    return with_ngram_terms(df, text_col, out)


def with_parts(df: DataFrame, text_col: str = "text", out: str = "parts") -> DataFrame:
    """Add the lowercased word and number parts of the text."""
    return df.withColumn(out, word_parts(text_col))


def with_words(df: DataFrame, text_col: str = "text", out: str = "words") -> DataFrame:
    """Add the lowercased whitespace words of the text."""
    return df.withColumn(out, whitespace_words(text_col))


def with_buckets(df: DataFrame, terms_col: str = "terms", num_features: int = NB_FEATURES,
                 out: str = "buckets") -> DataFrame:
    """Add the Java-hash bucket of every term, in term order."""
    return df.withColumn(out, term_buckets(terms_col, num_features))


def computed_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def bucket_counts(buckets: Column | str) -> Column:
    """Run-length counts of a bucket array: array<struct<bucket:int, tf:bigint>>.

    Sorting puts equal buckets next to each other. Each element is paired
    with its successor; the element that ends a run carries the run length,
    which is its position minus the end of the previous run.
    """
    def run_ends(b: Column) -> Column:
        following = F.slice(b, 2, F.greatest(F.size(b), F.lit(1)))
        return F.filter(
            F.zip_with(F.zip_with(b, following, lambda x, nxt: F.when(nxt.isNull() | (nxt != x), x)),
                       F.sequence(F.lit(1), F.size(b)),
                       lambda x, end: F.struct(x.alias("bucket"), end.alias("end"))),
            lambda e: e["bucket"].isNotNull())

    def runs(ends: Column) -> Column:
        previous = F.slice(F.concat(F.array(F.lit(0)), ends["end"]), 1, F.size(ends))
        return F.zip_with(ends, previous, lambda e, p: F.struct(
            e["bucket"].alias("bucket"), (e["end"] - p).cast("long").alias("tf")))

    b = F.col(buckets) if isinstance(buckets, str) else buckets
    return computed_once(F.sort_array(F.array_compact(b)), lambda s: computed_once(run_ends(s), runs))


def explode_bucket_counts(df: DataFrame, buckets_col: str = "buckets",
                          keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(keep..., bucket, tf) rows, one per document and non-empty bucket.

    The counting happens inside each row, so there is no shuffle.
    """
    return (df.select(*keep, F.explode_outer(bucket_counts(buckets_col)).alias("bt"))
              .where(F.col("bt").isNotNull())
              .select(*keep, F.col("bt.bucket").alias("bucket"), F.col("bt.tf").alias("tf")))


def murmur_bucket_counts(df: DataFrame, words_col: str = "words",
                         num_features: int = LR_FEATURES,
                         keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(keep..., bucket, tf) from Spark ML's ``HashingTF`` (MurmurHash3, seed 42).

    The sparse vector is read back through its JSON form, which exposes the
    indices and values arrays without leaving the JVM.
    """
    hashed = HashingTF(inputCol=words_col, outputCol="_tf_vec",
                       numFeatures=num_features).transform(df)
    schema = "struct<v:struct<type:tinyint,size:int,indices:array<int>,values:array<double>>>"
    parsed = hashed.select(*keep, F.from_json(F.to_json(F.struct(F.col("_tf_vec").alias("v"))),
                                              schema).alias("j"))
    pairs = F.arrays_zip(F.col("j.v.indices").alias("bucket"), F.col("j.v.values").alias("tf"))
    return (parsed.select(*keep, F.explode_outer(pairs).alias("p"))
                  .where(F.col("p").isNotNull())
                  .select(*keep, F.col("p.bucket").alias("bucket"),
                          F.col("p.tf").cast("long").alias("tf")))
