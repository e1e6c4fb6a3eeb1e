"""Near-duplicate vectors, found through a product-quantised index.

Every vector sits in the list of its nearest coarse centre, as a short code of
its residual per subspace. A vector looks for partners in all lists whose cell is
near enough to hold one. How near that is depends on the direction: vectors of one
list differ much in some directions and hardly in others, and so will partners.
In a list, table lookups estimate the distances to the codes; what may be close
enough, given each code's known error, is compared exactly. So every link found is
a true one, and only partners at unusual angles are missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.components import connected_components, local_forest
from lexiclass.llm.storage import saved
from lexiclass.llm.vectors import (
    centroids, hashed_sample, matrix, packed, squared_distances, unpacked, usable)
from lexiclass.sources.tables import read_table

SIMILARITY = 0.95
# The index is fitted on at most this many vectors; all vectors are indexed.
TRAINING_VECTORS = 10_000
VECTORS_PER_LIST = 400
MOST_LISTS = 1024
SUBSPACES = 8
CODES = 64
# Members and visitors of a list that one task compares at a time.
CELL_ROWS = 4000
ROUNDING = 1e-6
# A partner is looked for this many standard deviations towards another list.
DEVIATIONS = 3.0
# Vectors dealt out to lists at a time, which bounds a task's memory.
VECTORS_AT_ONCE = 500


def unit_rows(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def reach_between(centres: np.ndarray, residuals: np.ndarray, reach: float, deviations: float) -> np.ndarray:
    """How far a partner may lie from a vector on the way from one centre to another.

    Partners are ``reach`` apart. The residuals tell how much of a difference
    usually falls in that direction.
    """
    shares = np.empty((len(centres), len(centres)))
    for i, centre in enumerate(centres):
        ways = centres - centre
        lengths = np.linalg.norm(ways, axis=1)
        shares[i] = np.einsum("ij,ij->i", ways @ (residuals.T @ residuals), ways) / np.maximum(lengths, ROUNDING) ** 2
    total = np.einsum("ij,ij->", residuals, residuals)
    if not total or np.isinf(deviations):
        return np.full_like(shares, reach)
    return reach * np.minimum(1, deviations * np.sqrt(shares / total))


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, vec_id: str = "vec_id",
                 vector: str = "embedding", deviations: float = DEVIATIONS) -> DataFrame:
    """Count and group the vectors whose cosine is at least ``similarity``.

    Returns one row per vector: vec_id, n_links (other vectors linked to it
    directly), component_id (smallest vec_id reachable by links) and kept
    (whether it is that smallest one). Vectors that are null, zero or hold
    null or non-finite components link with nothing. With infinite ``deviations``
    every list that could hold a partner is searched, and no link is missed.
    """
    zero = F.forall(vector, lambda x: x == 0)
    rows = vectors.where(usable(vector) & ~zero).select(
        F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    n_rows, dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = vectors.select(F.col(vec_id).alias("vec_id"))
    if not n_rows:
        return alone.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                            F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    d = -(-dimensions // SUBSPACES) * SUBSPACES
    parts = [slice(at, at + d // SUBSPACES) for at in range(0, d, d // SUBSPACES)]
    reach = math.sqrt(2 - 2 * similarity) + ROUNDING

    sample = unit_rows(matrix(hashed_sample(rows, "vec_id", TRAINING_VECTORS).toArrow()["vector"], d))
    centres = centroids(sample, min(MOST_LISTS, -(-n_rows // VECTORS_PER_LIST)))
    residuals = sample - centres[squared_distances(sample, centres).argmin(1)]
    books = [centroids(residuals[:, part], CODES) for part in parts]
    between = np.sqrt(squared_distances(centres, centres)) + np.eye(len(centres))
    reaches = reach_between(centres, residuals, reach, deviations)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, VECTORS_AT_ONCE) for batch in batches
                      for at in range(0, batch.num_rows, VECTORS_AT_ONCE)):
            points = unit_rows(matrix(batch.column("vector"), d))
            distances = squared_distances(points, centres)
            home = distances.argmin(1)
            # Distance to the plane behind which another centre is nearer.
            to_cell = (distances - distances.min(1)[:, None]) / (2 * between[home])
            x, probed = np.nonzero(to_cell <= reaches[home])
            ids = batch.column("vec_id")
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([ids, ids.take(pa.array(x))]),
                 packed(np.vstack([points, points[x]])),
                 pa.array(np.concatenate([home, probed]), pa.int32()),
                 pa.array(np.arange(len(points) + len(x)) < len(points))],
                ["vec_id", "unit", "list", "member"])

    placed = rows.mapInArrow(place, "vec_id long, unit binary, list int, member boolean")
    # Large lists are compared in cells: each holds a part of the members and
    # a part of the visitors, and together they hold every pair.
    split = {True: np.ones(len(centres), int), False: np.ones(len(centres), int)}
    for member, at, n in placed.groupBy("member", "list").count().collect():
        split[member][at] = -(-n // CELL_ROWS)

    def parts_of(member: bool):
        return F.element_at(F.array([F.lit(int(n)) for n in split[member]]), F.col("list") + 1)

    def spread(member: bool) -> DataFrame:
        own = F.array(F.pmod(F.xxhash64("vec_id"), parts_of(member)).cast("int"))
        every = F.sequence(F.lit(0), parts_of(not member) - 1)
        return (placed.where(F.col("member") == member)
                .withColumn("member_part", F.explode(own if member else every))
                .withColumn("visitor_part", F.explode(every if member else own)))

    def compare(table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy()
        ids, points = table["vec_id"].to_numpy(), unpacked(table["unit"], d)
        centre = centres[table["list"][0].as_py()]
        member_ids, members = ids[member], points[member]
        codes = [squared_distances(members[:, part] - centre[part], book).argmin(1)
                 for part, book in zip(parts, books)]
        coded = np.hstack([book[code] for book, code in zip(books, codes)]) + centre
        allowed = (reach + np.linalg.norm(members - coded, axis=1) + ROUNDING) ** 2
        counted, left, right = [], [], []
        for at in range(0, len(ids) - len(members), 256):
            visitor_ids, visitors = ids[~member][at:at + 256], points[~member][at:at + 256]
            estimate = sum(squared_distances(visitors[:, part] - centre[part], book)[:, code]
                           for part, book, code in zip(parts, books, codes))
            v, m = np.nonzero(estimate <= allowed)
            near = (np.einsum("ij,ij->i", visitors[v], members[m]) >= similarity) & (visitor_ids[v] != member_ids[m])
            counted.append(np.bincount(v[near], minlength=len(visitor_ids)))
            a, b = local_forest(visitor_ids[v[near]], member_ids[m[near]])
            left.append(a)
            right.append(b)
        none = np.array([], np.int64)
        a, b = local_forest(np.concatenate([none, *left]), np.concatenate([none, *right]))
        counts = np.concatenate([none, *counted])
        linked = counts > 0
        return pa.table({
            "a": np.concatenate([ids[~member][linked], a]),
            "b": pa.array([None] * linked.sum() + b.tolist(), pa.int64()),
            "n_links": np.concatenate([counts[linked], np.zeros(len(a), np.int64)])})

    found = saved(spread(True).unionAll(spread(False))
                  .groupBy("list", "member_part", "visitor_part")
                  .applyInArrow(compare, "a long, b long, n_links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    return (alone.join(counts, "vec_id", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept")))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all vectors of the embedding table."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
