"""Shared steps of the vector operators: usable rows, packing, centroids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) != float("inf"))), F.lit(False))


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The ``rows`` rows with the smallest hashes of their key."""
    return df.orderBy(F.xxhash64(key), key).limit(rows)


def matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Float vectors as rows of a double matrix; shorter ones are filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = np.zeros((len(lengths), dimensions))
    rows[np.repeat(np.arange(len(lengths)), lengths),
         np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return rows


def packed(rows: np.ndarray, kind: type = np.float64) -> pa.Array:
    """Rows of a matrix as binary values, the compact form for shuffles."""
    data = np.ascontiguousarray(rows, dtype=kind)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * (data.shape[1] * data.itemsize)
    return pa.Array.from_buffers(
        pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def unpacked(column: pa.ChunkedArray, dimensions: int, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, dimensions)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T)


def centroids(sample: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """At most k cluster centres of a sample, by Lloyd's algorithm."""
    points = np.unique(sample, axis=0)
    centres = np.random.default_rng(seed).permutation(points)[:k]
    for _ in range(rounds):
        nearest = squared_distances(sample, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres
