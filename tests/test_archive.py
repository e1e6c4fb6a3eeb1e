"""Archived posts: their parts, topics, similar members. All posts are made up for the tests."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from lexiclass.operators import topics

POSTS = [
    "From: a@x.example\nSubject:  Hello \t\n\nOwn words\n> quoted\nmore\n-- \nname\nphone",
    "FROM:b@x.example\r\nsubject: \r\n\r\n\r\nfirst\r\n\r\nlast\r\n\r\n",
    "Lines: 3\nfrom : no\nFrom: \nFrom: second\n\nbegin 644 a.bin\nM123\n> in the file\n-- \nend\nafter\n--  \nnot a signature",
    "No header: here\n\nFrom: body@x.example\n>all\n>quoted",
    "Subject: only a header\nFrom: c@x.example",
    "X-1: y\n\nbegin 644 open.bin\nnever closed\n--\nend of it",
    "Z: 1\n\nbegin 644 a b\n\nend\nbegin 6444 no\nend\nbegin 755 c\nend",
    "Z: 1\n\nkeep\x85> this -- \nend\r> drop\rbegin 644  two spaces\nend",
    "", "\n\nFrom: late\n", "word", "A: b\n\n" + "line of text\n" * 30_000 + "begin 644 long\n" + "M" * 60 + "\n" + "x\n" * 30_000 + "end",
]


def parts_by_line(post: str) -> tuple:
    lines = re.split("\r\n|\r|\n", post)
    header = []
    if re.match(r"[A-Za-z0-9-]+:", lines[0]):
        end = lines.index("") if "" in lines else len(lines)
        header, lines = lines[:end], lines[end:]

    def field(name):
        values = [line[len(name) + 1:].strip(" \t") for line in header if line.lower().startswith(name + ":")]
        return values[0] or None if values else None

    kept, at = [], 0
    while at < len(lines):
        if re.match(r"begin [0-9]{3} [^ ]", lines[at]) and "end" in lines[at + 1:]:
            at = lines.index("end", at + 1)
        else:
            kept.append(lines[at])
        at += 1
    kept = kept[:kept.index("-- ")] if "-- " in kept else kept
    return field("from"), field("subject"), "\n".join(x for x in kept if not x.startswith(">")).strip("\n")


def test_topics_follow_the_words(spark, tmp_path):
    rng = random.Random(1)
    texts = [(f"{group}-{i}", [f"{group}{j}" for j in rng.sample(range(60), 18)] + ["the"])
             for group in ("sea", "sky", "soil") for i in range(1, 40)]
    df = spark.createDataFrame(texts + [("again", texts[0][1]), ("new", ["unheard"])], "path string, words array<string>")
    model = topics.fit_topics(df, 3)
    model.save(str(tmp_path / "model"))
    topic = {r.path: r.topic for r in topics.assign_topics(type(model).load(str(tmp_path / "model")), df).collect()}
    by_group = [{topic[path] for path, _ in texts if path.startswith(group)} for group in ("sea", "sky", "soil")]
    assert all(len(own) == 1 for own in by_group) and len(set.union(*by_group)) == 3
    assert topic["again"] == topic["sea-1"] and 0 <= topic["new"] < 3
    words = topics.typical_words(spark, model).where(F.col("topic") == topic["sky-1"]).collect()
    assert len(words) == 10 and all(r.word.startswith("sky") for r in words)
