"""Connected components of links between rows, as iterated joins.

The edge list is rewritten until every node points at the smallest node it can
reach (alternating "large star" and "small star" steps; the number of steps
grows with the logarithm of the longest chain). Each step is a grouped minimum
and a join, so a node with very many links is pre-aggregated and its join
partition can be split. The edges are stored after each step, which cuts the
lineage and survives lost executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.sources.sinks import checkpointed


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that join the same nodes: every node with the smallest of its component.

    ``a`` and ``b`` are the links' ends; nodes that are their own smallest are left out.
    """
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _neighbour_minimum(both).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = _neighbour_minimum(edges)
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every linked node that is not the smallest of its component.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, self-links
    and nulls do not matter. Nodes without a row are their own component.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        # The edges can only move to smaller ends; unchanged sums mean unchanged edges.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
        edges = checkpointed(_small_star(_large_star(edges)))
