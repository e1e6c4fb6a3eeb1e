"""Cross-validating Naive Bayes settings from one count of the terms.

The terms are counted once per fold, class and hash bucket. The model for a fold
is the sum of the other folds' counts. Fewer buckets need no second count either:
where their number divides the one counted with, buckets are just added together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.operators.naive_bayes import count_tables

# Terms scored at a time, which bounds a task's memory.
TERMS_AT_ONCE = 100_000
# Folds x classes x buckets that every task may hold, at 4 bytes each.
MOST_CELLS = 30_000_000


def other_folds(docs: DataFrame, classes: list[float], folds: int, num_features: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and terms (fold, class) and counts (fold, class, bucket) of all
    folds but each one."""
    if folds * len(classes) * num_features > MOST_CELLS:
        raise ValueError(f"{folds} folds x {len(classes)} classes x {num_features} buckets "
                         f"exceed {MOST_CELLS} cells")
    by_class, by_bucket = (table.toArrow() for table in count_tables(docs, ("fold",)))
    n_docs = np.zeros((folds, len(classes)), np.int64)
    n_terms, counts = np.zeros_like(n_docs), np.zeros((*n_docs.shape, num_features), np.int32)

    def place(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["fold"].to_numpy(), np.searchsorted(classes, table["class"].to_numpy())

    n_docs[place(by_class)], n_terms[place(by_class)] = by_class["n_docs"], by_class["n_terms"]
    counts[(*place(by_bucket), by_bucket["bucket"].to_numpy())] = by_bucket["n"]
    return tuple(table.sum(0, dtype=table.dtype) - table for table in (n_docs, n_terms, counts))


def cross_validated_hits(docs: DataFrame, folds: int, settings: list[tuple[int, float]]) -> DataFrame:
    """How often each (bucket count, smoothing) predicts the label of unseen documents.

    ``docs`` has fold, label and buckets, hashed with the largest bucket count,
    which all others must divide. Returns setting (its position), n_docs and
    n_correct. A class that the other folds lack can't be predicted.
    """
    most = max(v for v, _ in settings)
    if any(most % v for v, _ in settings):
        raise ValueError(f"every bucket count must divide {most}")
    classes = [r[0] for r in docs.select("label").distinct().orderBy("label").collect()]
    n_docs, n_terms, counts = other_folds(docs, classes, folds, most)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_size = {v: counts.reshape(folds, len(classes), -1, v).sum(2) for v in {v for v, _ in settings}}
        found = np.zeros((len(settings), 2), np.int64)
        for batch in batches:
            sizes = np.diff(batch.column("buckets").offsets.to_numpy())
            part = np.cumsum(sizes) // TERMS_AT_ONCE
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(part)) + 1):
                own = batch.slice(rows[0] if len(rows) else 0, len(rows))
                fold_of, labels = own.column("fold").to_numpy(), np.searchsorted(classes, own.column("label").to_numpy())
                terms, lengths = own.column("buckets").flatten().to_numpy(), sizes[rows]
                fold_of_term = np.repeat(fold_of, lengths)
                for fold in np.unique(fold_of):
                    here, size = fold_of == fold, lengths[fold_of == fold]
                    for at, (v, smoothing) in enumerate(settings):
                        buckets, place = np.unique(terms[fold_of_term == fold] % v, return_inverse=True)
                        logs = np.log(by_size[v][fold][:, buckets] + smoothing).T[place]
                        scores = np.zeros((len(size), len(classes)))
                        if len(logs):
                            scores[size > 0] = np.add.reduceat(logs, (np.cumsum(size) - size)[size > 0])
                        scores -= size[:, None] * np.log(n_terms[fold] + v * smoothing)
                        known = n_docs[fold] > 0
                        scores += np.where(known, np.log((n_docs[fold] + smoothing)
                                                         / (n_docs[fold].sum() + known.sum() * smoothing)), -np.inf)
                        right = known.any() & (scores.argmax(1) == labels[here])
                        found[at] += len(size), right.sum()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(settings)), pa.int32()), pa.array(found[:, 0]), pa.array(found[:, 1])],
            ["setting", "n_docs", "n_correct"])

    return (docs.select("fold", "label", "buckets").mapInArrow(hits, "setting int, n_docs long, n_correct long")
            .groupBy("setting").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_correct").alias("n_correct")))
