"""Tokenizers, n-grams and hash buckets on hand-made rows."""

import random

import pytest
from pyspark.sql import functions as F

from lexiclass.functions.text import (
    java_hash_bucket, ngram_buckets, ngram_terms, whitespace_words,
    with_ngram_buckets, with_ngram_terms, word_parts)
from lexiclass.operators.features import explode_bucket_counts, murmur_bucket_counts


def java_hash(s: str) -> int:
    """String.hashCode, computed in Python over UTF-16 code units."""
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "t string").select(expr("t").alias("r")).first()["r"]


def test_whitespace_words(spark):
    assert one(spark, "  A\t\tb,  C\n", whitespace_words) == ["a", "b,", "c"]
    assert one(spark, "a b c", whitespace_words) == ["a b", "c"]
    assert one(spark, "x" * 300, whitespace_words) == ["x" * 255, "x" * 45]
    assert one(spark, "", whitespace_words) == []


def test_word_parts(spark):
    assert one(spark, "O'Neil's PowerShot Wi-Fi -- 3.14 don't", word_parts) == [
        "o", "neil", "powershot", "wi", "fi", "3", "14", "don", "t"]
    assert one(spark, "Größe café_x 1990's", word_parts) == ["größe", "café", "x", "1990", "s"]
    assert one(spark, "e5430", word_parts) == ["e", "5430"]


def test_ngram_terms(spark):
    title = "EQUIVALENT DELL PSU FOR DELL LATITUDE E5430"
    assert one(spark, title, ngram_terms) == [
        "equivalent", "equivalent dell", "dell", "dell psu", "psu", "psu for", "for",
        "for dell", "dell", "dell latitude", "latitude", "latitude e", "e", "e 5430", "5430"]
    assert one(spark, "a a a", ngram_terms) == ["a", "a a", "a", "a a", "a"]
    assert one(spark, "", ngram_terms) == []
    assert one(spark, "7|||Hello world", ngram_terms) == [
        "7", "7 hello", "hello", "hello world", "world"]


@pytest.mark.parametrize("term,bucket", [("psu", 1314), ("dell", 9617), ("e 5430", 151),
                                         ("größe", 2257)])
def test_java_hash_bucket(spark, term, bucket):
    assert one(spark, term, lambda c: java_hash_bucket(c, 10000)) == bucket


def test_fast_bucket_path_equals_hashing_each_term(spark):
    rng = random.Random(7)
    alphabet = ["a", "z", "é", "ß", "İ", "Σ", "中", "𝐀", "𝔸", "1", "9", " ", "-", "'s "]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    df = with_ngram_buckets(with_ngram_terms(df, "text"), "text", 10000)
    rows = df.select("terms", "buckets").collect()
    for r in rows:
        assert r["buckets"] == [((java_hash(t) % 10000) + 10000) % 10000 for t in r["terms"]]


def test_buckets_of_odd_part_arrays(spark):
    rows = [["ab", "𝐀x", ""], [], None, ["x" * 5000], ["ab"]]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, p array<string>").coalesce(1)
    got = {r["i"]: r["b"] for r in df.select("i", ngram_buckets("p", 10000).alias("b")).collect()}
    terms = ["ab", "ab 𝐀x", "𝐀x", "𝐀x ", ""]
    assert got == {0: [java_hash(t) % 10000 for t in terms], 1: [], 2: None,
                   3: [java_hash("x" * 5000) % 10000], 4: [java_hash("ab") % 10000]}


def test_bucket_counts_sum_to_term_count(spark, sf0001):
    from lexiclass.plans import line_reports
    tf = line_reports.hashing_tf(spark, sf0001)
    terms = line_reports.analyze_ngrams(spark, sf0001)
    sums = tf.groupBy("doc_id").agg(F.sum("tf").alias("s"))
    check = terms.select("doc_id", F.size("terms").alias("n")).join(sums, "doc_id", "left")
    assert check.where(F.coalesce("s", F.lit(0)) != F.col("n")).count() == 0


def test_bucket_counts_of_made_up_arrays(spark):
    df = spark.createDataFrame([(1, [3, 1, 3, 3, 7]), (2, []), (3, [0])],
                               "doc_id long, buckets array<int>")
    rows = sorted(tuple(r) for r in explode_bucket_counts(df).collect())
    assert rows == [(1, 1, 1), (1, 3, 3), (1, 7, 1), (3, 0, 1)]


def test_murmur_buckets(spark):
    df = spark.createDataFrame([(1, ["psu"]), (2, ["dell", "dell"])], "doc_id long, words array<string>")
    rows = sorted(tuple(r) for r in murmur_bucket_counts(df, "words", 10000).collect())
    assert rows == [(1, 6510, 1), (2, 649, 2)]


def test_hashing_some_documents_at_a_time(spark):
    rows = [("a b c d e f g h",), (None,), ("",), ("a b",), ("one",), ("b c d " * 9,), (None,)]
    docs = spark.createDataFrame(rows, "text string").coalesce(1).select(word_parts("text").alias("parts"))
    found = docs.select(ngram_buckets("parts", 1000, 4), ngram_buckets("parts", 1000)).collect()
    assert [a for a, _ in found] == [b for _, b in found]
    assert [a and len(a) for a, _ in found] == [15, None, [], 3, 1, 53, None]


def test_counting_buckets_hashes_each_text_once(spark):
    docs = spark.createDataFrame([(1, "b a b a b"), (2, ""), (3, None)], "doc_id long, text string")
    counts = explode_bucket_counts(with_ngram_buckets(docs, "text", 10000))
    assert sum(r.tf for r in counts.collect()) == 9
    assert counts._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
