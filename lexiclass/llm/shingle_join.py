"""Joining documents whose sets of word shingles are nearly equal.

Two similar sets share tokens (here: shingles) even among the few that come
first in a common order, rare ones before frequent ones. So each set is
indexed under the rare tokens of that prefix. Frequent tokens would bring
together too many sets; of these the prefix is extended by one token, and sets
are indexed under pairs of them. Sets that meet under a key are compared by
small bitmaps, and what remains is verified on the whole texts. Large sets have
too many pairs: they are indexed under single frequent tokens instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.components import connected_components, local_forest
from lexiclass.llm.storage import saved
from lexiclass.sources.tables import DOCUMENTS, read_table

WORDS_PER_SHINGLE = 3
SIMILARITY_PERCENT = 90
# Tokens are counted in this many hash buckets and ordered by the size of their
# bucket, in steps of a tenth. One is frequent when its bucket holds this many
# more tokens than twice the average bucket.
COUNT_BUCKETS = 1 << 20
FREQUENT = 1000
TOKENS_AT_ONCE = 1_000_000
# Sets with longer prefixes than this use no pairs of frequent tokens.
LONGEST_PAIRED_PREFIX = 64
# Index keys that one batch of rows may hold.
KEYS_AT_ONCE = 500_000
# Most bits of the bitmap in which every token of a set flips one. Small sets
# have fewer bits: a power of two, at least twice the number of tokens.
BITMAP_BITS = 4096
# Sets under one key, and documents of one cluster, compared in one task.
SETS_PER_CELL = 2000
DOCUMENTS_PER_CELL = 500
ROWS_PER_TASK = 20_000
WORDS_KEPT = 500_000
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class WordHashes(dict):
    """Hashes of words seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes, in their order."""
    both = (a ^ (a >> np.uint64(32))) * MIX[0] + b * MIX[1]
    return (both ^ (both >> np.uint64(29))) * MIX[2]


def shingler(n_words: int) -> Callable[[str | None], np.ndarray]:
    """A function from a text to the hashes of its shingles, in text order.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    of fewer words is one shingle; one without words has none.
    """
    hashes = WordHashes()

    def shingles(text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()
        row = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        size = min(n_words, len(row))
        if not size:
            return row
        found = row[:len(row) - size + 1]
        for at in range(1, size):
            found = mixed(found, row[at:len(row) - size + 1 + at])
        return found

    return shingles


def size_rank(counts: np.ndarray) -> np.ndarray:
    """The logarithm of a count in steps of about a tenth, fit for one byte."""
    return np.minimum(255, 7 * np.log2(1 + counts)).astype(np.uint8)


def count_tokens(docs: DataFrame, n_words: int) -> tuple[np.ndarray, int]:
    """Rank of every count bucket, and the rank from which tokens are frequent.

    All tokens of all texts are counted; only the buckets reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = shingler(n_words)
        counts = np.zeros(COUNT_BUCKETS, np.int64)

        def add(held: list[np.ndarray]) -> None:
            if held:
                tokens = (np.concatenate(held) % COUNT_BUCKETS).astype(np.int64)
                np.add(counts, np.bincount(tokens, minlength=COUNT_BUCKETS), out=counts)

        held, n = [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(shingles(text.as_py()))
                n += len(held[-1])
                if n > TOKENS_AT_ONCE:
                    add(held)
                    held, n = [], 0
        add(held)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["bucket", "n"])

    totals = np.zeros(COUNT_BUCKETS, np.int64)
    table = (docs.select("text").mapInArrow(count, "bucket int, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    totals[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return size_rank(totals), int(size_rank(2 * totals.mean() + FREQUENT))


def index_keys(tokens: np.ndarray, ranks: np.ndarray, frequent: int, percent: int) -> np.ndarray:
    """Keys under which a set meets every set that is similar enough.

    Sets with the required overlap share the first token of it within the
    prefix and the second within the extended prefix. If the first is rare,
    they meet under it; if not, both are frequent, and they meet under the pair.
    Sets above a size have a key for every token of the prefix. Sets that are
    smaller, but similar to some of that size, have both kinds of keys.
    """
    rank = ranks[tokens % COUNT_BUCKETS]
    ordered = tokens[np.lexsort((tokens, rank))]
    prefix = len(tokens) - -(-percent * len(tokens) // 100) + 1
    n_rare = np.count_nonzero(rank < frequent)
    if len(tokens) < 2:
        return tokens
    largest_paired = LONGEST_PAIRED_PREFIX * 100 // (100 - percent) if percent < 100 else np.inf
    single = len(tokens) * 100 > percent * largest_paired
    keys = [ordered[:prefix if single else min(prefix, n_rare)]]
    if len(tokens) <= largest_paired:
        often = ordered[n_rare:max(prefix + 1, n_rare)]
        first, second = np.triu_indices(len(often), 1)
        keys.append(mixed(often[first], often[second]))
    return np.concatenate(keys)


def token_bitmap(tokens: np.ndarray) -> np.ndarray:
    """The bitmap of a set, as wide as its size asks for."""
    width = min(BITMAP_BITS, max(64, 1 << (2 * len(tokens)).bit_length()))
    bits = np.bincount((tokens >> np.uint64(40)).astype(np.int64) % width, minlength=width) % 2
    return np.packbits(bits.astype(bool))


def bitmaps_by_width(maps: list[bytes]) -> dict[int, np.ndarray]:
    """For every width in bytes, a row for each set that has as many or more.

    Both halves of a bitmap laid over each other make the one of half the
    width, so sets of different sizes compare at the narrower width.
    """
    widths = np.array([len(m) for m in maps])
    width = int(widths.max())
    rows, found = np.zeros((len(maps), width // 8), np.uint64), {}
    while True:
        own = np.flatnonzero(widths == width)
        rows[own] = np.frombuffer(b"".join(maps[i] for i in own), np.uint64).reshape(len(own), width // 8)
        found[width] = rows
        if width == 8:
            return found
        width //= 2
        rows = rows[:, :width // 8] ^ rows[:, width // 8:]


def describe_sets(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Size, fingerprint, bitmap and index keys of every document's set."""
    ranks, frequent = count_tokens(docs, n_words)

    def described_rows(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        sizes, sets, bitmaps, keys = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(bitmaps, pa.binary()),
             pa.array(list(keys), pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set", "bitmap", "keys"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = shingler(n_words)
        for batch in batches:
            rows, n_keys, begin = [], 0, 0
            for at, text in enumerate(batch.column("text")):
                tokens = np.unique(shingles(text.as_py()))
                rows.append((len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None,
                             token_bitmap(tokens).tobytes(),
                             index_keys(tokens, ranks, frequent, percent).view(np.int64)))
                n_keys += len(rows[-1][-1])
                if n_keys > KEYS_AT_ONCE or at == batch.num_rows - 1:
                    yield described_rows(batch.column("doc_id").slice(begin, len(rows)), rows)
                    rows, n_keys, begin = [], 0, at + 1

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set binary, bitmap binary, keys array<long>")


def may_be_similar(sizes_a, sizes_b, maps_a, maps_b, percent: int) -> np.ndarray:
    """Whether pairs of sets can reach the similarity, by sizes and bitmaps.

    Bits that differ come from tokens of only one set, and similar sets have
    few of those for their size. The smaller set must also be large enough to
    hold the overlap, which a full bitmap of a very long text cannot tell.
    """
    both = sizes_a + sizes_b
    overlap = -(-percent * both // (100 + percent))
    large_enough = 100 * np.minimum(sizes_a, sizes_b) >= percent * np.maximum(sizes_a, sizes_b)
    return large_enough & (np.bitwise_count(maps_a ^ maps_b).sum(axis=-1, dtype=np.int64) <= both - 2 * overlap)


def split_hot(df: DataFrame, key: str, size: str, member: str, most: int) -> DataFrame:
    """Add ``cell``: parts of a large group are paired up so that all pairs meet."""
    parts = F.ceil(F.col(size) / most).cast("int")
    part = F.pmod(F.xxhash64(member), parts).cast("int")
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.least(part, other) * parts + F.greatest(part, other))
    return df.withColumn("cell", F.explode(cells))


def candidate_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Group distinct sets that may be linked: (node, component)."""
    keys = sets.select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    meeting = saved(keys.join(shared, "key"), "shared-keys")
    tasks = max(1, meeting.count() // ROWS_PER_TASK)
    rows = (split_hot(meeting, "key", "sets", "doc_id", SETS_PER_CELL)
            .join(sets.select("doc_id", "n_shingles", "bitmap"), "doc_id")
            .select("doc_id", F.xxhash64("key", "cell").alias("key"), "n_shingles", "bitmap")
            .withColumn("task", F.pmod("key", F.lit(tasks))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        ids, keys, sizes = (table[c].to_numpy() for c in ("doc_id", "key", "n_shingles"))
        bitmaps = table["bitmap"].to_pylist()
        maps, widths = bitmaps_by_width(bitmaps), np.array([len(m) for m in bitmaps])

        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            common, found = np.minimum(widths[a], widths[b]), np.zeros(len(a), bool)
            for width in np.unique(common):
                pairs = np.flatnonzero(common == width)
                c, d = a[pairs], b[pairs]
                found[pairs] = may_be_similar(sizes[c], sizes[d], maps[width][c], maps[width][d], percent)
            return found

        left, right = [ids[:0]], [ids[:0]]
        at = np.arange(len(ids))
        for step in range(1, len(ids)):
            at = at[at + step < len(ids)]
            at = at[keys[at] == keys[at + step]]
            if not len(at):
                break
            for part in np.array_split(at, len(at) // 100_000 + 1):
                a, b = part, part + step
                similar = near(a, b)
                left.append(ids[a[similar]])
                right.append(ids[b[similar]])
            if step % 200 == 0:
                a, b = local_forest(np.concatenate(left), np.concatenate(right))
                left, right = [a], [b]
        a, b = local_forest(np.concatenate(left), np.concatenate(right))
        return pa.table({"a": a, "b": b})

    return connected_components(rows.groupBy("task").applyInArrow(compare, "a long, b long"))


def verified_links(docs: DataFrame, clusters: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Compare the texts of each cluster; returns links (a, b) that connect them.

    Pairs that other links connect already are not compared.
    """
    sizes = clusters.groupBy("component").agg(F.count("*").alias("documents"))
    members = split_hot(clusters.join(sizes, "component"), "component", "documents", "node", DOCUMENTS_PER_CELL)
    texts = members.join(docs.select(F.col("doc_id").alias("node"), "text"), "node")

    def compare(table: pa.Table) -> pa.Table:
        shingles = shingler(n_words)
        ids = table["node"].to_pylist()
        sets = [np.unique(shingles(text.as_py())) for text in table["text"]]
        sizes = np.array([len(s) for s in sets])
        maps = np.array([np.packbits((np.bincount((s >> np.uint64(40)).astype(np.int64) % BITMAP_BITS,
                                                  minlength=BITMAP_BITS) % 2).astype(bool)) for s in sets]).view(np.uint64)
        group = np.arange(len(ids))
        links = []
        for i in range(1, len(ids)):
            near = np.flatnonzero((group[:i] != group[i])
                                  & may_be_similar(sizes[:i], sizes[i], maps[:i], maps[i], percent))
            for j in near:
                if group[j] != group[i]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                        links.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return texts.groupBy("component", "cell").applyInArrow(compare, "a long, b long")


def link_documents(docs: DataFrame, n_words: int = WORDS_PER_SHINGLE,
                   percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Connect documents whose shingle sets have a Jaccard similarity of ``percent``.

    Takes doc_id and text; returns one row per document: doc_id, n_shingles
    (size of its set) and component_id (smallest doc_id reachable by links,
    itself included). Null texts and texts without words are linked with
    nothing. Documents with equal sets are linked and compared as one.
    """
    described = saved(describe_sets(docs, n_words, percent), "shingle-sets")
    equal = described.where("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("first"))
    classes = described.select("doc_id", "n_shingles", "set").join(equal, "set", "left")
    first = described.join(equal.select("set", F.col("first").alias("doc_id")).hint("merge"), ["set", "doc_id"], "left_semi")
    clusters = saved(candidate_clusters(first, percent), "clusters")
    links = connected_components(verified_links(docs, clusters, n_words, percent))
    return (classes.join(links.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "first", "doc_id").alias("component_id")))


def link_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal documents of the document table."""
    return link_documents(read_table(spark, data_dir, DOCUMENTS))
