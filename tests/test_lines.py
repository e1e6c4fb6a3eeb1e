"""Parsing labeled lines, splits and folds on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from lexiclass.operators import lines as line_ops
from lexiclass.plans import line_reports

CASES = [
    # value, label, text
    ("1|||Hello world", 1.0, "Hello world"),
    ("12|||foo", 12.0, "foo"),
    ("1|||", 1.0, ""),
    ("1", 1.0, ""),
    ("1||||a", 1.0, "|a"),
    ("1|||a|||b", 1.0, "a|||b"),
    ("04|||x", 4.0, "x"),
    (" 4|||x", 4.0, "x"),
    ("4.0|||x", 4.0, "x"),
    ("-0|||x", 0.0, "x"),
    ("\t7\r|||y\r", 7.0, "y\r"),
    ("1e1|||z", 10.0, "z"),
    (".5|||z", 0.5, "z"),
]
UNUSABLE = ["x|||foo", "", "NaN|||a", "Infinity|||a", "1e400|||a", "|||a", "4d|||a", "0x1|||a"]


def frame(spark, values):
    return spark.createDataFrame([(i, "input", v) for i, v in enumerate(values)],
                                 "line_id long, file string, value string")


def test_usable_labels(spark):
    rows = line_ops.parse_labeled_lines(frame(spark, [c[0] for c in CASES])).orderBy("doc_id").collect()
    assert [(r["label"], r["text"]) for r in rows] == [(c[1], c[2]) for c in CASES]
    assert all(str(r["label"]) != "-0.0" for r in rows)


def test_unusable_lines_are_quarantined_once(spark):
    df = frame(spark, [c[0] for c in CASES] + UNUSABLE)
    usable = line_ops.parse_labeled_lines(df).select("doc_id")
    quarantined = line_ops.quarantined_lines(df)
    assert quarantined.count() == len(UNUSABLE)
    assert usable.join(quarantined.select(F.col("line_id").alias("doc_id")), "doc_id").count() == 0
    assert usable.count() + quarantined.count() == df.count()


def test_fail_on_first_unusable_line(spark):
    with pytest.raises(Exception):
        line_ops.parse_labeled_lines(frame(spark, ["1|||a", "x|||b"]), on_error="fail").collect()


def test_unlabeled_text(spark):
    rows = line_ops.parse_unlabeled_lines(frame(spark, ["x|||foo", "", "no separator", "1|||a|||b"]))
    assert [r["text"] for r in rows.orderBy("doc_id").collect()] == ["foo", "", "", "a|||b"]


def test_split_and_folds_depend_on_id_only(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id")
    split = line_ops.train_test_split(docs)
    train = split.where(F.col("split") == "train").agg(F.count("*"), F.sum("doc_id")).first()
    assert tuple(train) == (700, 338830)
    again = line_ops.train_test_split(docs.repartition(7))
    assert split.exceptAll(again).count() == 0
    folds = line_ops.assign_folds(split.where(F.col("split") == "train"))
    counts = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2} and sum(counts.values()) == 700


def test_binarize(spark):
    df = line_ops.parse_labeled_lines(frame(spark, ["1|||a", "01|||b", "1.0|||c", " 1|||d", "2|||e"]))
    targets = [r["target"] for r in line_ops.binarize_label(df).orderBy("doc_id").collect()]
    assert targets == [1.0, 1.0, 1.0, 1.0, 0.0]


def test_truncate_drops_text_after_second_separator(spark):
    df = frame(spark, ["1|||a|||b", "2|||c", "3"])
    labeled = line_ops.parse_labeled_lines(df, truncate=True).orderBy("doc_id").collect()
    assert [r["text"] for r in labeled] == ["a", "c", ""]
    unlabeled = line_ops.parse_unlabeled_lines(df, truncate=True).orderBy("doc_id").collect()
    assert [r["text"] for r in unlabeled] == ["a", "c", ""]


def stored_lines(spark, folder, values):
    """A data folder with these lines, of which the second and third share their id."""
    rows = [(1 if i == 2 else i, "out", v) for i, v in enumerate(values)]
    (spark.createDataFrame(rows, "line_id long, file string, value string")
     .write.parquet(f"{folder}/labeled_lines.parquet"))
    return str(folder)


def test_bucket_collisions_split_each_text_once(spark, tmp_path):
    folder = stored_lines(spark, tmp_path, ["1|||Aa b", "2|||aa", "2|||aa", "1|||", "1|||?!", "no text", None])
    found = line_reports.bucket_collisions(spark, folder, 10)
    # aa (three times) and 'aa b' share bucket 4; b is alone in bucket 8.
    assert [tuple(r) for r in found.collect()] == [(4, 2, 4)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("regexp_extract_all") == 1


def test_positional_terms_of_odd_lines(spark, tmp_path, monkeypatch):
    folder = stored_lines(spark, tmp_path, ["1|||A b a", "2|||x", "2|||x", "1|||", "1|||?!", "no text", None])
    found = line_reports.dedup_positional_terms(spark, folder)
    rows = sorted(tuple(r) for r in found.collect())
    assert rows == [(0, 0, "a"), (0, 0, "a b"), (0, 1, "b"), (0, 1, "b a"), (0, 2, "a"), (1, 0, "x"), (1, 0, "x")]
    assert rows == sorted(tuple(r) for r in line_reports.shingles(spark, folder).collect())
    # No lambda runs for every term of a line.
    assert "transform(" not in found._jdf.queryExecution().sparkPlan().toString()

    repeats = spark.createDataFrame([(1, 0, ["a", "a b", "a"]), (1, 1, ["a"]), (2, 0, None)],
                                    "doc_id long, pos int, terms array<string>")
    monkeypatch.setattr(line_reports, "_positional_terms", lambda docs: repeats)
    assert sorted(tuple(r) for r in line_reports.dedup_positional_terms(spark, folder).collect()) == [
        (1, 0, "a"), (1, 0, "a b"), (1, 1, "a")]
