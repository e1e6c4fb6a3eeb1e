"""Whitening of embedding vectors on their leading principal components.

The covariance is summed up by Spark over the distinct vectors. Its size depends
on the dimensions alone, so its components are found on Spark's driver, by
spectral divide and conquer: the polar factor of the covariance, shifted by a
number, tells the components whose variance lies above that number from those
below. Each side is split again until single components are left. The resulting
projection is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.storage import saved
from lexiclass.llm.vectors import matrix, usable
from lexiclass.sources.tables import read_table

COMPONENTS = 4
# Entries become whole numbers of this fraction, so that sums are exact.
STEPS_PER_UNIT = 256
EPSILON = np.finfo(float).eps
# Places to split a spectrum at, in standard deviations from its mean. The next
# one is tried where a component lies too near the one before.
SPLIT_POINTS = (0.0, 0.11, -0.11, 0.29, -0.29, 0.47, -0.47)
# Halley's iteration needs about six steps.
MOST_STEPS = 20
# Rows turned into a dense matrix at a time, which bounds a task's memory.
ROWS_AT_ONCE = 2048


@dataclass(frozen=True)
class Whitening:
    """What was learned from n distinct vectors of whole numbers.

    ``projection`` has one column per component, already divided by its
    standard deviation; ``explained`` is each component's share of the variance.
    """

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: list[float]
    identity_error: float


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal matrix nearest to a symmetric one: its sign.

    Halley's iteration with weights that follow the smallest singular value,
    by QR while that is tiny and by Cholesky afterwards.
    """
    x, low, eye = a / np.linalg.norm(a), EPSILON, np.eye(len(a))
    for _ in range(MOST_STEPS):
        g = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = np.sqrt(1 + g)
        p = root + np.sqrt(8 - 4 * g + 8 * (2 - low ** 2) / (low ** 2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        if r > 100:
            top, bottom = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0], 2)
            step = (p - q / r) / np.sqrt(r) * top @ bottom.T
        else:
            factor = np.linalg.cholesky(eye + r * x.T @ x)
            step = (p - q / r) * np.linalg.solve(factor.T, np.linalg.solve(factor, x.T)).T
        before, x = x, q / r * x + step
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * low ** 2) / (1 + r * low ** 2))
        if 1 - low < 10 * EPSILON and np.linalg.norm(x - before) < np.cbrt(EPSILON):
            break
    return x


def split_spectrum(a: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the components with large and with small variance."""
    n = len(a)
    mean = np.trace(a) / n
    deviation = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    best, least = None, np.inf
    for point in SPLIT_POINTS:
        above = (polar_factor(a - (mean + point * deviation) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(above))
        if not 0 < rank < n:
            continue
        basis = np.random.default_rng(n).standard_normal((n, rank))
        for _ in range(3):
            basis = np.linalg.qr(above @ basis[:, :rank], mode="complete")[0]
        large, small = basis[:, :rank], basis[:, rank:]
        mixed = np.linalg.norm(large.T @ a @ small)
        if mixed < least:
            best, least = (large, small), mixed
        if mixed <= noise:
            break
    return best


def leading_components(a: np.ndarray, count: int, noise: float | None = None) -> np.ndarray:
    """Unit eigenvectors of the ``count`` largest eigenvalues, as columns.

    Where eigenvalues are equal to rounding, any basis of their space will do.
    """
    noise = 8 * len(a) * EPSILON * np.linalg.norm(a) if noise is None else noise
    if count <= 0 or np.linalg.norm(a - np.trace(a) / max(len(a), 1) * np.eye(len(a))) <= noise:
        return np.eye(len(a))[:, :max(count, 0)]
    large, small = split_spectrum(a, noise)
    first = large @ leading_components(large.T @ a @ large, min(count, large.shape[1]), noise)
    rest = count - large.shape[1]
    if rest <= 0:
        return first
    return np.hstack([first, small @ leading_components(small.T @ a @ small, rest, noise)])


def whole_steps(vector: str) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT))


def exact(x: np.ndarray, largest: float) -> np.ndarray:
    """Whole numbers for a result of up to ``largest``: Python's own, which have
    no limit, where 64 bits might not hold it."""
    return x.astype(np.int64) if largest < 2 ** 62 else np.array(
        [[int(v) for v in row] for row in x], object).reshape(x.shape)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def sum_dimensions(fit: DataFrame, dimensions: int) -> list[int]:
    """The exact sum of every dimension."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = matrix(batch.column(0), dimensions)
            sums = exact(x, np.abs(x).max(initial=0) * len(x)).sum(0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(dimensions), pa.int32()), pa.array([str(s) for s in sums], pa.string())],
                ["dimension", "total"])

    rows = (fit.mapInArrow(partial, "dimension int, total string")
            .groupBy("dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    found = dict(rows.collect())
    return [int(found.get(i, 0)) for i in range(dimensions)]


def covariance(fit: DataFrame, mean: np.ndarray, n: int, projection: np.ndarray) -> np.ndarray:
    """Covariance of the projected vectors, which are centred before multiplying."""
    size = projection.shape[1]
    upper = np.triu_indices(size)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in slices(batches):
            rows = (matrix(batch.column(0), len(mean)) - mean) @ projection
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(at, pa.int32()) for at in upper), pa.array(total[upper])], ["i", "j", "total"])

    cells = (fit.mapInArrow(partial, "i int, j int, total double")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow())
    i, j, total = (cells[name].to_numpy() for name in ("i", "j", "total"))
    result = np.zeros((size, size))
    result[i, j] = result[j, i] = total / n
    return result


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS,
                  vector: str = "embedding") -> Whitening:
    """Learn the whitening of all distinct vectors, each counted once.

    Vectors that are null or hold null or non-finite entries take no part;
    shorter ones are filled with zeros. Components without variance can't be
    whitened and are left out, so there may be fewer than asked for.
    """
    fit = saved(vectors.where(usable(vector)).select(whole_steps(vector).alias("x")).distinct(),
                "distinct-vectors")
    n, dimensions = fit.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), [], 0.0)
    sums = sum_dimensions(fit, dimensions)
    mean = np.array([s / n for s in sums])
    spread = covariance(fit, mean, n, np.eye(dimensions))
    directions = leading_components(spread, min(components, dimensions))
    variances = np.einsum("ik,ij,jk->k", directions, spread, directions)
    order = np.argsort(-variances)
    order = order[variances[order] > 100 * dimensions * EPSILON * np.trace(spread)]
    projection = directions[:, order] / np.sqrt(variances[order])
    off = covariance(fit, mean, n, projection) - np.eye(len(order))
    return Whitening(n, sums, projection, list(variances[order] / np.trace(spread)),
                     float(np.abs(off).max(initial=0)))


def whiten(vectors: DataFrame, model: Whitening, vec_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Project every usable vector; returns vec_id, deviation and whitened.

    ``whitened`` has a number per component. ``deviation`` is the squared
    distance from the mean in whole steps, times n squared: exact, and null if
    it has over 38 digits. Repeated vectors each keep their row.
    """
    n, dimensions, sums = model.n, len(model.sums), np.array(model.sums, object)
    mean = np.array([s / n for s in model.sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = matrix(batch.column(1), dimensions)
            farthest = np.abs(x).max(initial=0) * n + max(map(abs, model.sums), default=0)
            whole = exact(x, farthest ** 2 * max(dimensions, 1))
            deviation = ((whole * n - sums.astype(whole.dtype)) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([str(v) for v in deviation], pa.string()),
                 pa.array(list((x - mean) @ model.projection), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    rows = vectors.where(usable(vector)).select(
        F.col(vec_id).alias("vec_id"), whole_steps(vector).alias("x"))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    return (rows.mapInArrow(project, f"vec_id {id_type}, deviation string, whitened array<double>")
            .withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)")))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened embeddings, one row per vector and component (from 1).

    Also returns n, the share of the variance that the component explains, and
    the model's identity_error. ``deviation`` is null where a long can't hold
    it, which happens from about ten million vectors on; ``exact_deviation``
    always has it.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return (whiten(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error"),
                    F.col("deviation").alias("exact_deviation")))
