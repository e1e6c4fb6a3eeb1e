"""Dropping lines that follow a template found across many documents.

Lines are sorted into a tree of fixed depth, as log parsers do: first by their
number of tokens, then by their leading tokens, in which variable fields
(numbers, addresses, ids) are generalised. All lines that reach the same leaf
follow one template, unless they are long and the rest of their words differs.
Site menus, licences and signatures are templates that recur in many different
documents; they are dropped from every document.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.storage import row_key, saved
from lexiclass.sources.tables import DOCUMENTS, read_table

# Depth of the tree below the token count.
LEADING_TOKENS = 8
# So much of a line must be the same as in other documents. What follows the
# leading tokens is compared in up to so many parts.
FIXED_SHARE = 0.75
PARTS = 4
# A template recurs when it stands in this many documents that are no copies of
# one another. Lines shared by copies of one document only are not this
# operator's business: it would empty the copies and their original.
LEAST_DOCUMENTS = 10
# A document is told by hashes of its longest line. Copies with small changes
# still share most of them.
MIXERS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0xD6E8FEB86659FD93]], np.uint64)
MARKS = ["mark_1", "mark_2", "mark_3"]
# Runs of a long line hashed at a time, which bounds a task's memory.
RUNS_AT_ONCE = 1 << 16
# Documents parsed at a time, which bounds a task's memory.
DOCUMENTS_AT_ONCE = 1000
# Tokens that hold a digit, an address or a link vary from line to line.
VARIABLE = re.compile(r"\S*[\d@]\S*|\S*://\S*")


def line_leaf(tokens: list[str]) -> int | None:
    """The leaf of a line, or None for a blank one.

    Lines of variable fields only, such as rows of numbers, follow no template:
    each is one of its own.
    """
    if not tokens:
        return None
    path = VARIABLE.sub("*", " ".join(tokens[:LEADING_TOKENS]))
    if not path.strip("* "):
        path = " ".join(tokens)
    return text_hash(f"{len(tokens)} {path}")


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


def line_rest(tokens: list[str]) -> tuple[int, list[int]]:
    """How many parts after the leading tokens must recur, and a hash of each."""
    n_rest = len(tokens) - LEADING_TOKENS
    if n_rest <= 0 or FIXED_SHARE * len(tokens) <= LEADING_TOKENS:
        return 0, []
    n_parts = min(PARTS, n_rest)
    cuts = [LEADING_TOKENS + n_rest * i // n_parts for i in range(n_parts + 1)]
    return (math.ceil(n_parts * (FIXED_SHARE * len(tokens) - LEADING_TOKENS) / n_rest),
            [text_hash(" ".join(tokens[begin:end])) for begin, end in zip(cuts, cuts[1:])])


def line_marks(line: str) -> list[int]:
    """The smallest hashes of a line's runs of eight bytes, one for each mixer."""
    data = line.encode("utf-8", "replace").ljust(8)
    runs = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    smallest = [(runs[at:at + RUNS_AT_ONCE] * MIXERS).min(axis=1) for at in range(0, len(runs), RUNS_AT_ONCE)]
    return (np.min(smallest, axis=0) >> np.uint64(1)).tolist()


def document_leaves(text: str | None) -> Iterator[tuple[int, list[int], list[tuple[int, list[int]]], list[int]]]:
    """Every leaf of a document, the numbers and rests of its lines, and the document's marks.

    The marks are those of the longest line that does not follow the leaf itself.
    """
    lines = (text or "").split("\n")
    leaves, numbers, rests = [], defaultdict(list), defaultdict(list)
    for number, line in enumerate(lines):
        tokens = line.split()
        leaf = line_leaf(tokens)
        leaves.append(leaf)
        if leaf is not None:
            numbers[leaf].append(number)
            rests[leaf].append(line_rest(tokens))
    if numbers:
        _, longest, its_leaf = max((len(line), line, leaf or 0) for line, leaf in zip(lines, leaves))
        marks = line_marks(longest)
        for leaf, own in numbers.items():
            others = (line for line, other in zip(lines, leaves) if other != leaf)
            yield leaf, own, rests[leaf], marks if leaf != its_leaf else line_marks(
                max(others, key=lambda line: (len(line), line), default=""))


def parse_lines(docs: DataFrame) -> DataFrame:
    """One row per document and leaf: the row's key, the lines and the document's marks.

    ``needed`` and ``rests`` tell for every line what :func:`line_rest` says.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                yield leaf_rows(batch.slice(at, DOCUMENTS_AT_ONCE))

    def leaf_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys_a, keys_b, leaves, numbers, needed, rests, marks = [], [], [], [], [], [], []
        for key_a, key_b, text in zip(*(column.to_pylist() for column in batch.columns)):
            for leaf, own, parts_needed, document in document_leaves(text):
                keys_a.append(key_a)
                keys_b.append(key_b)
                leaves.append(leaf)
                numbers.append(own)
                least, parts = zip(*parts_needed)
                needed.append(least)
                rests.append(parts)
                marks.append(document)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys_a, pa.int64()), pa.array(keys_b, pa.int32()), pa.array(leaves, pa.int64()),
             pa.array(numbers, pa.list_(pa.int32())), pa.array(needed, pa.list_(pa.int32())),
             pa.array(rests, pa.list_(pa.list_(pa.int64()))),
             *(pa.array(column, pa.int64()) for column in np.array(marks, np.int64).reshape(-1, len(MARKS)).T)],
            ["key_a", "key_b", "leaf", "lines", "needed", "rests", *MARKS])

    return docs.select(*row_key(), "text").mapInArrow(
        parsed, "key_a long, key_b int, leaf long, lines array<int>, needed array<int>, rests array<array<long>>, "
                + ", ".join(f"{m} long" for m in MARKS))


def recurring(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that recur across documents that are no copies of one another.

    Documents that agree in any mark are joined, mark by mark, before counting.
    """
    documents = rows.select(*keys, *MARKS)
    for at, mark in enumerate(MARKS):
        # The last step needs a value too, though nothing reads it.
        rest = MARKS[at + 1:] or [mark]
        documents = documents.groupBy(*keys, F.col(mark).alias("shared")).agg(
            *(F.min(other).alias(other) for other in rest)).drop("shared")
    return documents.groupBy(*keys).count().where(F.col("count") >= LEAST_DOCUMENTS).select(*keys)


def template_lines(docs: DataFrame) -> DataFrame:
    """The numbers of the lines to drop, per document that has any."""
    leaves = saved(parse_lines(docs), "lines")
    lines = (leaves.join(recurring(leaves, ["leaf"]), "leaf")
             .select("key_a", "key_b", "leaf", *MARKS, F.explode(F.arrays_zip("lines", "needed", "rests")).alias("l"))
             .select("key_a", "key_b", "leaf", *MARKS, F.col("l.lines").alias("line"), "l.needed", "l.rests"))
    parts = lines.where("needed > 0").select(
        "key_a", "key_b", "leaf", "line", "needed", *MARKS, F.posexplode("rests").alias("at", "part"))
    same = ["leaf", "at", "part"]
    fixed = (parts.join(recurring(parts, same), same)
             .groupBy("key_a", "key_b", "line").agg(F.count_distinct("at").alias("n"), F.min("needed").alias("needed"))
             .where("n >= needed"))
    own = ["key_a", "key_b", "line"]
    return (lines.where("needed = 0").select(*own).unionAll(fixed.select(*own))
            .groupBy("key_a", "key_b").agg(F.collect_set("line").alias("dropped")))


def drop_template_lines(docs: DataFrame) -> DataFrame:
    """Remove recurring template lines from the ``text`` of every document.

    All rows and columns stay; lines_dropped is added (a column of that name
    is replaced). Null texts stay null, and a text of which nothing is left
    becomes empty.
    """
    dropped = template_lines(docs)
    kept = F.filter(F.split("row.text", "\n"), lambda line, number: ~F.array_contains("dropped", number))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    own = docs.drop("lines_dropped").columns
    return (docs.select(F.struct(*own).alias("row"), *row_key()).join(dropped, ["key_a", "key_b"], "left")
            .select(*(text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in own),
                    F.coalesce(F.size("dropped"), F.lit(0)).alias("lines_dropped")))


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its template lines: doc_id, lines_dropped, text."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return drop_template_lines(docs).select("doc_id", "lines_dropped", "text")
