"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list (a, b) with its component's smallest node.

    Returns node and component. Each round points the larger neighbours of
    every node, then the smaller ones, to the smallest neighbour, until only
    stars around the smallest nodes are left. A node with very many neighbours
    is reduced to its minimum in every task first, and joins on it can split.
    """
    def linked_to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
        # pairs (a, b): b of every a moves to the smallest of a and its b.
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = pairs.join(least, "a")
        if larger:
            moved = moved.where("b > a")
        links = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            links = links.unionAll(least.select("a", F.col("least").alias("b")))
        return links.where("a != b").distinct()

    stars = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both_ways = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = linked_to_smallest(both_ways, larger=True)
        stars = saved(linked_to_smallest(large, larger=False), "edges")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def local_forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer edges with the same components: every node with its smallest one.

    Takes parallel arrays of node ids and returns (node, smallest node).
    """
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    parent = np.arange(len(nodes))
    while True:
        least = np.minimum(parent[a], parent[b])
        new = parent.copy()
        np.minimum.at(new, parent[a], least)
        np.minimum.at(new, parent[b], least)
        new = new[new]
        if np.array_equal(new, parent):
            break
        parent = new
    apart = parent != np.arange(len(nodes))
    return nodes[apart], nodes[parent[apart]]
