"""Exact search for the best matches of many query vectors at once.

Queries are grouped around pivots (a Voronoi partition). From each group's
radius and a summary of the data follows a score that every query of the group
is sure to reach k times. Neighbouring groups form a block, which one task
searches. A data vector is sent to a block, once, if it can reach the score of
any of its groups; so the result is exact, and a vector is copied at most once
per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiclass.llm.vectors import centroids, hashed_sample, matrix, packed, squared_distances, unpacked, usable
from lexiclass.sources.tables import read_table

# Scores are inner products of components in whole steps of 1/64.
STEPS_PER_UNIT = 64
# Queries per pivot, and the most pivots: more give tighter bounds.
QUERIES_PER_PIVOT = 64
MOST_PIVOTS = 1024
# Queries that one task holds: fewer mean more copies of the data.
QUERIES_PER_BLOCK = 16_000
# Data vectors that one task searches at a time.
VECTORS_PER_SHARD = 20_000


def top_scores(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows for every query but itself: query ids, ids and scores."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    kind = float if largest < 2**53 else np.int64
    scores = (queries.astype(kind) @ rows.astype(kind).T).astype(np.int64)
    own = query_ids[:, None] == ids
    lowest = np.iinfo(np.int64).min
    scores[own] = lowest
    enough = min(k, len(ids))
    bar = np.partition(scores, -enough, axis=1)[:, -enough]
    q, r = np.nonzero((scores >= bar[:, None]) & ~own)
    order = np.lexsort((ids[r], -scores[q, r], q))
    q, r = q[order], r[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    q, r = q[place < k], r[place < k]
    return query_ids[q], ids[r], scores[q, r]


def nearest_by_score(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """The k highest scores of every query among all other vectors.

    The score is the inner product after rounding each component down to a
    whole number of steps. Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller vec_id. Vectors that are null or hold a null or
    non-finite component take no part; shorter ones count as filled with zeros.
    With fewer than k others, all are returned.
    """
    rows = vectors.where(usable(vector)).select(
        F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    largest = F.greatest(F.array_max("vector"), -F.array_min("vector")).cast("double")
    n_rows, n_queries, dimensions, furthest = rows.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.size("vector")), F.max(largest)).first()
    d = dimensions or 0
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score long"
    if not n_queries or not d:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def steps(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.floor(STEPS_PER_UNIT * matrix(column, d))

    # Steps travel as short integers where all of them fit.
    kind = np.int16 if STEPS_PER_UNIT * (furthest or 0) < 2**15 - 1 else np.float64
    n_pivots = min(MOST_PIVOTS, -(-n_queries // QUERIES_PER_PIVOT))
    pivots = steps(hashed_sample(rows.where("is_query"), "vec_id", n_pivots).toArrow()["vector"])
    centres = centroids(pivots, -(-n_queries // QUERIES_PER_BLOCK))
    area_of = squared_distances(pivots, centres).argmin(1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = steps(batch.column("vector"))
            distances = squared_distances(points, pivots)
            group = distances.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), packed(points, kind), pa.array(group, pa.int32()),
                 pa.array(area_of[group], pa.int32()), pa.array(np.sqrt(distances.min(1)))],
                ["vec_id", "steps", "group", "area", "distance"])

    queries = rows.where("is_query").select("vec_id", "vector").mapInArrow(
        assign, "vec_id long, steps binary, group int, area int, distance double")
    radius, n_own = np.zeros(len(pivots)), np.zeros(len(pivots), int)
    for group, far, n in queries.groupBy("group").agg(F.max("distance"), F.count("*")).collect():
        radius[group], n_own[group] = far, n
    # An area with more queries than a block holds is split into several.
    n_blocks = -(-np.bincount(area_of, n_own, len(centres)).astype(int) // QUERIES_PER_BLOCK)
    # Scores less a query's score with the data's middle rank the same and vary less.
    centre = pivots.mean(0)

    # A query q of a group scores a vector x between p.x - r|x| and p.x + r|x|,
    # where p is the group's pivot, r its radius and x is taken from the middle.
    def score_ranges(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = points - centre
        middle = points @ pivots.T
        spread = np.sqrt((points * points).sum(1))[:, None] * radius * (1 + 1e-9) + 1e-6
        return middle - spread, middle + spread

    def surest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((0, len(pivots)))
        for batch in batches:
            best = np.vstack([best, score_ranges(steps(batch.column(0)))[0]])
            best = -np.sort(-best, axis=0)[:k + 1]
        groups = np.tile(np.arange(len(pivots)), len(best))
        yield pa.RecordBatch.from_arrays(
            [pa.array(groups, pa.int32()), pa.array(best.ravel())], ["group", "score"])

    # The k + 1 surest scores of a group: its queries are themselves data.
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score")))
    reached = np.full(len(pivots), -np.inf)
    for group, score in (rows.select("vector").mapInArrow(surest, "group int, score double")
                         .withColumn("rank", rank).where(F.col("rank") <= k + 1)
                         .where(F.col("rank") == k + 1).select("group", "score").collect()):
        reached[group] = score

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = steps(batch.column("vector"))
            wanted = (score_ranges(points)[1] >= reached) & (n_own > 0)
            x, area = np.nonzero(np.stack([wanted[:, area_of == a].any(1) for a in range(len(centres))], 1))
            copies = n_blocks[area]
            x, area = np.repeat(x, copies), np.repeat(area, copies)
            block = np.arange(len(x)) - np.repeat(np.cumsum(copies) - copies, copies)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(x)), packed(points[x], kind),
                 pa.array(area, pa.int32()), pa.array(block, pa.int32())],
                ["vec_id", "steps", "area", "block"])

    n_shards = -(-n_rows // VECTORS_PER_SHARD)
    data = (rows.select("vec_id", "vector")
            .mapInArrow(send, "vec_id long, steps binary, area int, block int")
            .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int"))
            .withColumn("is_query", F.lit(False)))
    blocks = F.element_at(F.array([F.lit(int(max(n, 1))) for n in n_blocks]), F.col("area") + 1)
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
             .withColumn("is_query", F.lit(True)).select(data.columns))

    def search(table: pa.Table) -> pa.Table:
        ids, points = table["vec_id"].to_numpy(), unpacked(table["steps"], d, kind)
        query = table["is_query"].to_numpy()
        data_ids, data_points = ids[~query], points[~query]
        found = [top_scores(points[query][at:at + 256], ids[query][at:at + 256], data_points, data_ids, k)
                 for at in range(0, query.sum(), 256) if len(data_ids)]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.array([], np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (data.unionAll(asked).groupBy("area", "block", "shard").applyInArrow(search, result)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of the embedding table."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_score(vectors, F.col("vec_id") % 20 == 0, 20)
