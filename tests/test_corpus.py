"""Corpus listing rules, preparation, refresh and sinks on made-up files."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lexiclass.plans import corpus_jobs
from lexiclass.sources.lines import read_numbered_lines, write_line_folders
from lexiclass.streaming.corpus_table import CorpusTable

SCHEMA = "path string, listed_at timestamp, modified timestamp, length long, content binary"
T1, T2, T3 = dt.datetime(2025, 9, 1), dt.datetime(2025, 10, 1), dt.datetime(2025, 11, 1)
OLD = dt.datetime(2020, 1, 1)


def log(spark, rows):
    return spark.createDataFrame(
        [(p, t, m, None if c is None else len(c), None if c is None else bytearray(c))
         for p, t, m, c in rows], SCHEMA)


def made_up_tree(spark):
    # File names and bytes are invented for the test.
    return log(spark, [
        ("/r/g.a/1", T1, OLD, b"caf\xe9\nx\r\n"),
        ("/r/g.b/2", T1, OLD, b"one"),
        ("/r/g.b/sub/3", T1, OLD, b"deep"),
        ("/r/g.a/.d", T1, OLD, b"dot"),
        ("/r/g.a/_h", T1, OLD, b"underscore"),
        ("/r/g.a/empty", T1, OLD, b""),
        ("/r/g.a/broken", T1, OLD, None),
        ("/r/loose", T1, OLD, b"loose"),
        ("/r/g.b/2", T1, OLD, b"one"),
    ])


def test_refresh_is_order_independent_and_idempotent(spark):
    rows = log(spark, [
        ("/r/c/a", T1, OLD, b"v1"),
        ("/r/c/b", T1, OLD, b"keep"),
        ("/r/c/a", T2, dt.datetime(2021, 1, 1), b"v2 longer"),
        ("/r/c/b", T2, OLD, None),
        ("/r/c/a", T3, dt.datetime(2019, 1, 1), b"backup\r\nline"),
    ])
    first = CorpusTable(spark, tempfile.mkdtemp(prefix="corpus-"), "/r")
    first.apply_log(rows)
    first.apply_log(rows)
    result = {r["path"]: (r["text"], r["listed_at"]) for r in first.current().collect()}
    assert result == {"/r/c/a": ("backup line", T3)}
    second = CorpusTable(spark, tempfile.mkdtemp(prefix="corpus-"), "/r")
    for t in (T3, T1, T2, T1):
        second.merge(rows.where(F.col("listed_at") == t))
    assert {r["path"]: r["text"] for r in second.current().collect()} == {"/r/c/a": "backup line"}


def test_numbered_lines_do_not_depend_on_splits(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="lines-"), "files")
    values = [f"{i}|||text {i} " + "w" * (i % 50) for i in range(3000)] + ["", "dup", "dup", "cr\r"]
    df = spark.createDataFrame([(i, "input", v) for i, v in enumerate(values)] + [(0, "007", "x")],
                               "line_id long, file string, value string")
    write_line_folders(df, out)
    rows = read_numbered_lines(spark, out, ("file",)).collect()
    assert [(r["file"], r["doc_id"], r["value"]) for r in rows if r["file"] == "007"] == [("007", 0, "x")]
    whole = {(r["doc_id"], r["value"]) for r in rows if r["file"] == "input"}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = {(r["doc_id"], r["value"]) for r in read_numbered_lines(spark, out, ("file",)).collect()
                 if r["file"] == "input"}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert whole == split
    assert sorted(d for d, _ in whole) == list(range(len(values)))
    assert ("cr" in {v for _, v in whole}) and ("cr\r" not in {v for _, v in whole})


def test_path_jobs_shuffle_no_file_contents(spark, sf0001):
    from lexiclass.plans import corpus_jobs
    for job in (corpus_jobs.corpus_inventory, corpus_jobs.build_label_index):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        grouped = [line for line in plan.splitlines() if "Aggregate [path" in line]
        assert grouped and not any("content" in line for line in grouped)


def test_recoding_takes_only_well_formed_utf8_as_such(spark, tmp_path):
    contents = {
        "ascii": b"plain\r\ntext", "utf8": "\ufeffna\u00efve \U0001f642".encode(), "latin": b"caf\xe9",
        "cut": "caf\u00e9".encode()[:-1], "overlong": b"\xc0\x80", "surrogate": b"\xed\xa0\x80",
        "beyond": b"\xf4\x90\x80\x80", "nul": b"a\x00b"}
    rows = [(f"/data/groups/c/{name}", T1, OLD, data) for name, data in contents.items()]
    log(spark, rows).write.parquet(f"{tmp_path}/in/corpus_files.parquet")
    found = corpus_jobs.recode_corpus(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    valid = {"ascii", "utf8", "nul"}
    assert {r["path"].split("/")[-1]: (r["encoding"], r["text"]) for r in found} == {
        name: ("UTF-8", data.decode()) if name in valid else ("ISO-8859-1", data.decode("latin-1"))
        for name, data in contents.items()}
    read = corpus_jobs.read_corpus_dir(spark, f"{tmp_path}/out", encoding="UTF-8").collect()
    assert {(r["path"], r["text"]) for r in read} == {(r["path"], r["text"]) for r in found}
    again = corpus_jobs.recode_corpus(spark, f"{tmp_path}/out", f"{tmp_path}/again").collect()
    assert {(r["path"], r["text"]) for r in again} == {(r["path"], r["text"]) for r in found}
    assert {r["encoding"] for r in again} == {"UTF-8"}
