"""Removing long byte strings that occur more than once in a corpus.

Suffixes are indexed where the text itself says so: every window of a few
hundred bytes has one anchor, the position with the smallest hash, so equal
passages have equal anchors. Since only matches of a fixed length matter,
suffixes are ordered by a fingerprint of their beginning. Each batch of
documents becomes such a sorted suffix array. The arrays form a family of
levels: two of equal size are merged by one scan, in which equal suffixes
meet, so every entry is rewritten only a logarithmic number of times.

An anchor answers for all windows whose smallest hash it is. If the whole
stretch of text under these windows occurs elsewhere, all of them repeat. If
only the anchor's beginning does, an edge of a match runs through them, and
the windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiclass.llm.storage import row_key, saved
from lexiclass.sources.tables import DOCUMENTS, read_table

# Bytes of a repeated string.
MATCH_BYTES = 400
# Batches that a whole table is indexed in.
BATCHES = 4
# Positions that compete to be an anchor, as a share of the match length; the
# rest is the part of the suffix that the fingerprint covers.
ANCHOR_SHARE = 0.6
HASHED_BYTES = 12
# Window starts of a long text handled at a time, which bounds a task's memory.
BLOCK = 1 << 18


class Fingerprints:
    """Fingerprints of all substrings of a text block, by a polynomial in 64 bits."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, longest: int):
        self.values = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
        self.powers = np.ones(longest + 1, np.uint64)
        self.powers[1:] = self.BASE
        self.inverses = np.ones(longest + 1, np.uint64)
        self.inverses[1:] = pow(self.BASE, -1, 2**64)
        np.cumprod(self.powers, out=self.powers)
        np.cumprod(self.inverses, out=self.inverses)

    def load(self, text: np.ndarray) -> None:
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.values[text] * self.powers[:len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverses[start]
        value ^= value >> np.uint64(32)
        return value * np.uint64(0xBF58476D1CE4E5B9)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:])


def blocks(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping parts of a text that hold each window of ``length`` once."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, BLOCK):
        yield at, data[at:at + BLOCK + length - 1]


def suffix_entries(text: bytes, prints: Fingerprints, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchored suffixes of a text, block by block.

    Yields first and end (the window starts an anchor answers for), suffix
    (fingerprint of the text from the anchor on) and stretch (fingerprint of
    all text under these windows).
    """
    width = int(length * ANCHOR_SHARE)
    for at, data in blocks(text, length):
        prints.load(data)
        n = len(data) - length + 1
        places = np.arange(n + width - 1)
        hashes = prints.of(places, places + HASHED_BYTES) >> np.uint64(24) << np.uint64(24)
        anchors = (window_minimum(hashes | places.astype(np.uint64), width) & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        end = np.append(first[1:], n)
        anchor = anchors[first]
        yield (at + first, at + end, prints.of(anchor, anchor + length - width),
               prints.of(first, end + length - 1) + (end - first).astype(np.uint64))


def index_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """Entries of all documents: row key, windows, suffix and stretch."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(BLOCK + length)
        for batch in batches:
            for key_a, key_b, text in zip(*batch.columns):
                for first, end, suffix, stretch in suffix_entries(
                        (text.as_py() or "").encode("utf-8", "replace"), prints, length):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(key_a, len(first)), pa.repeat(key_b, len(first)),
                         pa.array(first << 32 | end), pa.array(suffix.view(np.int64)),
                         pa.array(stretch.view(np.int64))],
                        ["key_a", "key_b", "windows", "suffix", "stretch"])

    return docs.select(*row_key(), "text").mapInArrow(
        merge_small(entries), "key_a long, key_b int, windows long, suffix long, stretch long")


def merge_small(function, rows: int = 20_000):
    """Join the small record batches that a function yields into larger ones."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in function(batches):
            held.append(batch)
            n += batch.num_rows
            if n >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return merged


class SuffixLevels:
    """A family of suffix arrays whose sizes grow by powers of two."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    @staticmethod
    def sorted_array(entries: DataFrame) -> DataFrame:
        """Equal suffixes meet and are counted."""
        return saved(entries.groupBy("suffix", "stretch").agg(F.sum("n").alias("n"))
                     .sortWithinPartitions("suffix", "stretch"), "suffix-array")

    def add(self, entries: DataFrame) -> None:
        """Index a batch, then merge levels as long as two have the same size."""
        size, array = 1, self.sorted_array(entries.select("suffix", "stretch", F.lit(1).alias("n")))
        while self.levels and self.levels[-1][0] == size:
            size, array = 2 * size, self.sorted_array(array.unionAll(self.levels.pop()[1]))
        self.levels.append((size, array))

    def repeated(self) -> DataFrame:
        """Entries whose suffix occurs more than once, over all levels.

        Returns suffix, stretch, whole (the stretch itself repeats) and edges
        (some stretch with this suffix does not).
        """
        (_, entries), *others = self.levels
        for _, level in others:
            entries = entries.unionAll(level)
        if others:
            entries = entries.groupBy("suffix", "stretch").agg(F.sum("n").alias("n"))
        shared = (entries.groupBy("suffix").agg(F.sum("n").alias("all"), F.min("n").alias("least"))
                  .where("all > 1").select("suffix", (F.col("least") == 1).alias("edges")))
        return entries.join(shared, "suffix").select("suffix", "stretch", (F.col("n") > 1).alias("whole"), "edges")


def mark_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle within a batch what repeats there, before strings are shuffled.

    Of each string that a batch holds several times, one row still looks for
    the string elsewhere. The others need no partner any more and get a random
    value instead, so a very common string doesn't gather in one task.
    """
    random = np.random.default_rng()
    for batch in batches:
        string = batch.column("string").to_numpy()
        _, first, inverse, counts = np.unique(string, return_index=True, return_inverse=True, return_counts=True)
        others = np.ones(len(string), bool)
        others[first] = False
        string = np.where(others, random.integers(-2**63, 2**63, len(string)), string)
        yield pa.RecordBatch.from_arrays(
            [pa.array(string), *batch.columns[1:], pa.array(counts[inverse] > 1)],
            [*batch.schema.names, "again"])


def repeated_windows(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Window starts among ``edges`` whose string occurs at another start too."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(BLOCK + length)
        for batch in batches:
            for key_a, key_b, text, spans in zip(*batch.columns):
                spans = np.sort(spans.values.to_numpy())
                first, end = spans >> 32, spans & 0xFFFFFFFF
                for at, data in blocks((text.as_py() or "").encode("utf-8", "replace"), length):
                    own = (first >= at) & (first < at + BLOCK)
                    if not own.any():
                        continue
                    prints.load(data)
                    sizes = end[own] - first[own]
                    starts = (np.repeat(first[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()))
                    found = prints.of(starts - at, starts - at + length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.repeat(key_a, len(starts)),
                         pa.array(starts << 32 | key_b.as_py())], ["string", "key_a", "place"])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return mark_repeated(merge_small(windows, 200_000)(batches))

    texts = docs.select(*row_key(), "text").join(
        edges.groupBy("key_a", "key_b").agg(F.collect_set("windows").alias("spans")), ["key_a", "key_b"])
    same = Window.partitionBy("string")
    start = F.shiftright("place", 32)
    return (texts.select("key_a", "key_b", "text", "spans")
            .mapInArrow(marked, "string long, key_a long, place long, again boolean")
            .withColumn("n", F.count("*").over(same)).withColumn("known", F.max("again").over(same))
            .where("known OR n > 1")
            .select("key_a", F.col("place").bitwiseAND(0x7FFFFFFF).cast("int").alias("key_b"),
                    (F.shiftleft(start, 32) + start + 1).alias("windows")))


def remove_repeats(docs: DataFrame, length: int = MATCH_BYTES, batches: int = BATCHES) -> DataFrame:
    """Find every byte that a repeated string of ``length`` bytes covers.

    Texts are taken as UTF-8; null counts as empty. A string repeats if it
    starts anywhere else, in the same or another document, also overlapping
    itself. Returns doc_id, n_bytes, removed (array of start and end of the
    maximal repeated runs, in bytes) and kept (the other bytes). Rows that
    repeat are documents of their own.
    """
    docs = docs.select("doc_id", "text")
    levels = SuffixLevels()
    for batch in range(batches):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        levels.add(index_suffixes(part, length))
    found = saved(index_suffixes(docs, length).join(saved(levels.repeated(), "repeated"), ["suffix", "stretch"]),
                  "repeats")
    # One copy of a repeated stretch stands for all in the comparison of edges.
    one_each = (found.where("whole AND edges").groupBy("suffix", "stretch")
                .agg(F.min(F.struct("key_a", "key_b", "windows")).alias("one")).select("one.*"))
    edges = found.where("NOT whole").select("key_a", "key_b", "windows").unionAll(one_each)
    spans = (found.where("whole").select("key_a", "key_b", "windows")
             .unionAll(saved(repeated_windows(docs, edges, length), "repeated-windows"))
             .groupBy("key_a", "key_b").agg(F.collect_set("windows").alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for doc_id, text, found in zip(*batch.columns):
                data = (text.as_py() or "").encode("utf-8", "replace")
                windows = np.sort(found.values.to_numpy()) if found.is_valid else np.array([], np.int64)
                start, end = windows >> 32, (windows & 0xFFFFFFFF) + length - 1
                reach = np.maximum.accumulate(end)
                new = np.flatnonzero(np.append(True, start[1:] > reach[:-1])) if len(start) else []
                start, end = start[new], reach[np.append(new[1:], len(reach)) - 1] if len(start) else end
                kept = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()], pa.int64()), pa.array([len(data)], pa.int64()),
                     pa.array([[{"start": a, "end": b} for a, b in zip(start, end)]], runs),
                     pa.array([kept], pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return (docs.select("doc_id", "text", *row_key()).join(spans, ["key_a", "key_b"], "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(merge_small(cut, 500), "doc_id long, n_bytes long, "
                        "removed array<struct<start:long,end:long>>, kept binary"))


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from every document of the document table.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return remove_repeats(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
