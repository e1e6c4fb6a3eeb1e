"""Packing documents into training sequences of a fixed length.

Documents are encoded and cut first. Their pieces, without texts, are dealt
evenly to the tasks, so that each has long and short ones however the table is
stored. Every task packs its pieces by best fit and gives up the sequences that
are nearly full. The others travel on as single items: a few tasks' leftovers
meet in one task, are packed by best fit again, and so on up a tree until one
task holds the last of them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.storage import saved
from lexiclass.llm.tokens import encoder, rank_table
from lexiclass.sources.tables import DOCUMENTS, read_table

# Tokens per sequence, and the id that ends every document.
SEQUENCE_TOKENS = 2048
END_ID = 0
# A sequence filled to this share is not packed further.
NEARLY_FULL = 0.995
# Items that one task packs at a time, which bounds its memory.
ITEMS_AT_ONCE = 200_000
# Tasks whose leftovers meet in one task of the next round; each hands on at
# most this part of its sequences, the emptiest, so later tasks grow no larger.
MERGED_TASKS = 8

PIECE = ("struct<doc_id:bigint,piece:int,start:bigint,length:bigint,"
         "ids_crc32:bigint,offset:bigint>")
BINS = f"filled int, open boolean, pieces array<{PIECE}>"
PIECE_TYPE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())])
BIN_SCHEMA = pa.schema([("filled", pa.int32()), ("open", pa.bool_()),
                        ("pieces", pa.list_(PIECE_TYPE))])

Bin = tuple[int, list[tuple]]


def best_fit(items: Iterable[Bin], capacity: int) -> list[Bin]:
    """Join items, largest first, each into the fullest bin that still takes it."""
    by_space: dict[int, list[Bin]] = defaultdict(list)
    spaces = 0  # bit s is set while some bin has s tokens left
    for size, pieces in sorted(items, key=lambda item: -item[0]):
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            filled, held = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
            held.extend((*piece[:-1], piece[-1] + filled) for piece in pieces)
        else:
            filled, held = 0, list(pieces)
        left = capacity - filled - size
        by_space[left].append((filled + size, held))
        spaces |= 1 << left
    return [packed for bins in by_space.values() for packed in bins]


def bin_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), BIN_SCHEMA)], schema=BIN_SCHEMA)


def pack_batches(items: Iterator[Bin], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack a task's items and mark the bins that go on to the next round."""
    def packed(group: list[Bin]) -> pa.RecordBatch:
        bins = sorted(best_fit(group, capacity), key=lambda b: b[0])
        handed_on = -(-len(bins) // MERGED_TASKS)
        rows = [(filled, place < handed_on and filled < NEARLY_FULL * capacity, pieces)
                for place, (filled, pieces) in enumerate(bins)]
        return bin_batch(rows)

    group: list[Bin] = []
    for item in items:
        group.append(item)
        if len(group) == ITEMS_AT_ONCE:
            yield packed(group)
            group = []
    if group:
        yield packed(group)


def cut_documents(batches: Iterable[pa.RecordBatch], ranks: bytes, capacity: int) -> Iterator[Bin]:
    """Encode (doc_id, text) rows and cut only what exceeds a sequence.

    Of a longer document all pieces but the first are full.
    """
    encode = encoder(ranks)
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids = encode(text.as_py()).tobytes() + END_ID.to_bytes(4, "little")
            n_tokens = len(ids) // 4
            end = n_tokens % capacity or capacity
            start = piece = 0
            while start < n_tokens:
                crc = zlib.crc32(ids[4 * start:4 * end])
                yield end - start, [(doc_id.as_py(), piece, start, end - start, crc, 0)]
                start, end, piece = end, end + capacity, piece + 1


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, doc_id: str = "doc_id",
                   text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    A document is its token ids and an end id, so null and empty texts take
    one token. Returns one row per piece: doc_id, piece, start (tokens of the
    document before it), length, ids_crc32 of its little-endian 32-bit ids,
    sequence_id and offset (its place in the sequence). Rows that repeat are
    packed as often as they occur. Without documents there are no rows.
    """
    ranks = rank_table(tokenizer_dir)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(filled, True, pieces) for filled, pieces in cut_documents([batch], ranks, capacity)]
            if rows:
                yield bin_batch(rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = ((filled.as_py(), [tuple(piece.values()) for piece in pieces.as_py()])
                 for batch in batches
                 for filled, pieces in zip(batch.column("filled"), batch.column("pieces")))
        return pack_batches(items, capacity)

    documents = docs.select(F.col(doc_id).cast("long"), text)
    pieces = saved(documents.mapInArrow(cut, BINS), "pieces")
    tasks = max(1, -(-pieces.count() // ITEMS_AT_ONCE))
    bins = saved(pieces.repartition(tasks).mapInArrow(pack, BINS), "packed")
    closed = bins.where("not open")
    leftovers = bins.where("open")
    while tasks > 1:
        tasks = -(-tasks // MERGED_TASKS)
        bins = saved(leftovers.repartition(tasks).mapInArrow(pack, BINS), "packed")
        closed = closed.unionAll(bins.where("not open"))
        leftovers = bins.where("open")
    return (closed.unionAll(leftovers)
            .select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
            .select("sequence_id", F.inline("pieces"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def pack_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table as training sequences."""
    return pack_documents(read_table(spark, data_dir, DOCUMENTS))
