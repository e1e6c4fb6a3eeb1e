"""Aligning the tokens of two tokenizers over whole texts.

A token covers some bytes of its text. As sparse matrices, the tokens of one
tokenizer times those of the other give the pairs of tokens that overlap; where
neither reaches across a place, a group of tokens ends. The groups times the
tokens then give all pairs within a group. Both products run row by row over
plain arrays of row ends, columns and values.

How many documents hold a pair of ids linked is counted over the whole corpus.
Documents travel in blocks: a block asks once for the count of each of its pairs,
however often its documents use them.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.storage import saved
from lexiclass.llm.tokens import RANK_FILE, SPLIT_PATTERN
from lexiclass.sources.tables import DOCUMENTS, read_table

PIECE_FILE = "piece_bpe_32k.model"
# Bytes of text aligned at a time, and links of the documents in one block. Both
# bound a task's memory; a longer document is a block of its own.
BYTES_AT_ONCE = 1 << 18
LINKS_PER_BLOCK = 1 << 21
# Keeps the ids of the second tokenizer apart from those of the first in one number.
ID_BITS = 20


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix: the columns and values of row i end at ``ends[i]``."""

    ends: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, other: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product as (row, column, value), in order, with no place twice.

        Each entry of a row brings in the row of ``other`` that its column names.
        """
        begins = np.append(0, other.ends)[self.columns]
        sizes = other.ends[self.columns] - begins
        owner = np.repeat(np.arange(len(sizes)), sizes)
        at = begins[owner] + np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
        rows = np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))[owner]
        return summed(rows, other.columns[at], self.values[owner] * other.values[at])


def summed(rows: np.ndarray, columns: np.ndarray, values: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values at equal places added up, by row and column."""
    if not len(rows):
        return rows, columns, values
    keys = rows.astype(np.int64) << 40 | columns
    if (np.diff(keys) < 0).any():
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] >> 40, keys[first] & (1 << 40) - 1, np.add.reduceat(values, first)


def sparse(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
    """A matrix that counts how often each (row, column) occurs."""
    rows, columns, values = summed(rows, columns, np.ones(len(rows), np.int64))
    return SparseRows(np.searchsorted(rows, np.arange(n_rows), "right"), columns, values)


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of two tokenizers that cover the same bytes.

    Takes the byte where each token ends. Tokens that overlap share a group.
    """
    n_bytes = a_ends[-1] if len(a_ends) else 0
    every_byte = np.arange(n_bytes)
    once = np.ones(n_bytes, np.int8)
    a_bytes = SparseRows(a_ends, every_byte, once)
    bytes_b = SparseRows(every_byte + 1, np.repeat(np.arange(len(b_ends)), np.diff(b_ends, prepend=0)), once)
    a, b, _ = a_bytes.times(bytes_b)
    # Overlaps come in text order. A group ends where both tokens change at once.
    group = np.cumsum((np.diff(a, prepend=-1) > 0) & (np.diff(b, prepend=-1) > 0)) - 1
    return group[np.searchsorted(a, np.arange(len(a_ends)))], group[np.searchsorted(b, np.arange(len(b_ends)))]


class TokenizerPair:
    """Two tokenizers with the bytes behind each of their ids."""

    def __init__(self, ranks: bytes, pieces: bytes):
        ranked = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranked, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(ranked.values()) + 1)
        for token, rank in ranked.items():
            self.a_bytes[rank] = token
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in known]) for known in (self.a_bytes, self.b_bytes))
        # Ids as text, each followed by what separates it from the next one.
        self.a_text = [f"{i}{mark}".encode() for i in range(len(self.a_bytes)) for mark in ",|"]
        self.b_text = [f"{i}{mark}".encode() for i in range(len(self.b_bytes)) for mark in ",;"]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both, or none where one of them doesn't give the text back."""
        if not text:
            return [], []
        whole = f" {text}"
        a, b = self.a.encode_ordinary(whole), self.b.encode(text)
        data = whole.encode()
        if b"".join([self.b_bytes[i] for i in b]) != data or b"".join([self.a_bytes[i] for i in a]) != data:
            return [], []
        return a, b


@dataclass(frozen=True)
class AlignedTexts:
    """Counts per text, and how often each of its pairs of ids is linked."""

    counts: np.ndarray
    digests: list[str]
    text: np.ndarray
    pairs: np.ndarray
    links: np.ndarray


def align_texts(pair: TokenizerPair, texts: list[str | None]) -> AlignedTexts:
    encoded = [pair.encode(text) for text in texts]
    n_a, n_b = (np.array([len(both[side]) for both in encoded], np.int64) for side in (0, 1))
    a, b = (np.array([i for both in encoded for i in both[side]], np.int64) for side in (0, 1))
    a_group, b_group = token_groups(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]))
    # Texts begin and end with whole tokens, so no group spans two of them.
    n_all = a_group[-1] + 1 if len(a) else 0
    text_of_group = np.zeros(n_all, np.int64)
    text_of_group[a_group] = np.repeat(np.arange(len(texts)), n_a)

    # A text's row has its groups, a group's row its ids; ids that recur within a
    # group are counted, not repeated.
    a_ids, b_ids = sparse(a_group, a, n_all), sparse(b_group, b, n_all)
    owner = np.repeat(np.arange(n_all), np.diff(a_ids.ends, prepend=0))
    row, b_id, links = SparseRows(np.arange(len(owner)) + 1, owner, a_ids.values).times(b_ids)
    text, pairs, links = summed(text_of_group[owner[row]], a_ids.columns[row] << ID_BITS | b_id, links)

    # Each token's place in "a1,a2|b1;a3|b2,b3".
    a_last = np.diff(a_group, append=n_all) > 0
    b_last = np.diff(b_group, append=n_all) > 0
    written = np.empty(len(a) + len(b), object)
    written[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = [
        pair.a_text[i] for i in (2 * a + a_last).tolist()]
    written[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = [
        pair.b_text[i] for i in (2 * b + b_last).tolist()]
    ends = np.cumsum(n_a + n_b)
    digests = [hashlib.sha256(b"".join(written[end - n:end])[:-1]).hexdigest() if n else ""
               for end, n in zip(ends, n_a + n_b)]
    total = np.zeros(len(texts), np.int64)
    np.add.at(total, text, links)
    counts = np.column_stack([n_a, n_b, np.bincount(text_of_group, minlength=len(texts)), total])
    return AlignedTexts(counts, digests, text, pairs, links)


ALIGNED = ("block string, doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "places array<int>, links array<int>, place int, a int, b int, documents int")


def document_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list]]:
    """Ids and texts of a few documents at a time."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
        cuts = np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE, prepend=0, append=-1))
        for begin, end in zip(np.append(0, cuts), np.append(cuts, batch.num_rows)):
            if end > begin:
                part = batch.slice(begin, end - begin)
                yield part.column(0), part.column(1).to_pylist()


def aligned_blocks(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Rows of documents and of their blocks' pairs, told apart by ``place``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def block_rows(waiting: list[tuple[pa.Array, AlignedTexts]]) -> Iterator[pa.RecordBatch]:
        block = uuid.uuid4().hex
        keys, places = np.unique(np.concatenate([found.pairs for _, found in waiting]), return_inverse=True)
        documents = np.bincount(places, minlength=len(keys))
        at = 0
        for ids, found in waiting:
            own = pa.array(np.searchsorted(found.text, np.arange(len(ids) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(own, pa.array(values, pa.int32()))
                     for values in (places[at:at + len(found.pairs)], found.links)]
            at += len(found.pairs)
            none = pa.nulls(len(ids), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(ids)), ids, *(pa.array(c) for c in found.counts.T),
                 pa.array(found.digests), *lists, none, none, none, none], names)
        n = len(keys)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * n, pa.string()), pa.nulls(n, ids.type), *[pa.nulls(n, pa.int64())] * 4,
             pa.nulls(n, pa.string()), *[pa.nulls(n, pa.list_(pa.int32()))] * 2,
             *(pa.array(v, pa.int32()) for v in (
                 np.arange(n), keys >> ID_BITS, keys & (1 << ID_BITS) - 1, documents))], names)

    names = [field.split()[0] for field in ALIGNED.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, waiting, size = TokenizerPair(ranks, pieces), [], 0
        for ids, texts in document_batches(batches):
            found = align_texts(pair, texts)
            if waiting and size + len(found.pairs) > LINKS_PER_BLOCK:
                yield from block_rows(waiting)
                waiting, size = [], 0
            waiting.append((ids, found))
            size += len(found.pairs)
        if waiting:
            yield from block_rows(waiting)

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED.format(id_type))


def align_documents(docs: DataFrame, tokenizer_dir: str | None = None, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Align a byte-level and a piece tokenizer; returns one row per document.

    The first encodes a space and the text, the second the text, to which it
    adds that space. n_a and n_b count their tokens, n_groups the groups. n_links
    counts pairs of tokens that share a group. A pair of ids weighs as much as
    the number of documents that hold it linked: count_sum adds this up over all
    links, and n_best counts the links that no other partner of the same first
    id outweighs. groups_sha256 stands for the ids of every group, in order.

    Null and empty texts, and those that a tokenizer doesn't give back byte by
    byte, have no tokens: zeros and ''. Markers of special tokens are plain text.
    The tokenizer files come from ``tokenizer_dir`` or ``$TOKENIZER_DIR``.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    rows = saved(aligned_blocks(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                (folder / RANK_FILE).read_bytes(), (folder / PIECE_FILE).read_bytes()), "aligned")
    pairs = rows.where("place IS NOT NULL").select("block", "place", "a", "b", "documents")
    totals = pairs.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    highest = totals.groupBy("a").agg(F.max("count").alias("highest"))
    weights = (pairs.select("block", "place", "a", "b")
               .join(totals.join(highest, "a"), ["a", "b"])
               .select("block", "place", "count", (F.col("count") == F.col("highest")).alias("best")))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def weigh(documents: pa.Table, weights: pa.Table) -> pa.Table:
        order = np.argsort(weights["place"].to_numpy())
        count, best = weights["count"].to_numpy()[order], weights["best"].to_numpy()[order]
        sums = []
        for places, links in zip(documents["places"], documents["links"]):
            at, times = (v.values.to_numpy().astype(np.int64) for v in (places, links))
            sums.append((times[best[at]].sum(), (times * count[at]).sum()))
        sums = np.array(sums, np.int64).reshape(-1, 2)
        for name, values in zip(("n_best", "count_sum"), sums.T):
            documents = documents.append_column(name, pa.array(values))
        return documents.select(columns)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    documents = rows.where("place IS NULL").select(
        F.col("block").alias("own_block"), "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
        "places", "links")
    return documents.groupBy("own_block").cogroup(weights.groupBy("block")).applyInArrow(
        weigh, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
               "count_sum long, groups_sha256 string")


def align_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tokenizers aligned over all documents."""
    return align_documents(read_table(spark, data_dir, DOCUMENTS))
