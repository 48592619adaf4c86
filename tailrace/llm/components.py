"""Distributed connected components for graphs too large for a single machine.

Alternates large-star and small-star steps, following Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Neither increases the edge count, and long paths shrink geometrically.
"""

from __future__ import annotations

from contextlib import ExitStack
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.sources.scratch import materialize, materialized


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component; roots are omitted.

    ``edges_df`` has two columns, the endpoints of each edge. Every step is materialized to shared
    scratch storage, so losing an executor costs at most one step, and joins between the
    materialized tables can split skewed keys.
    """
    endpoints = edges_df.columns
    edges = edges_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    with ExitStack() as stack:
        edges = stack.enter_context(
            materialized(edges.filter("node > parent").distinct())
        )
        min_parents, n_stable_steps = None, 0
        for star_step in cycle([_small_star, _large_star]):
            if not n_stable_steps:
                min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
                min_parents = stack.enter_context(materialized(min_parents))
            next_edges = star_step(edges, min_parents)
            n_stable_steps = (
                n_stable_steps + 1 if next_edges.filter("moved").isEmpty() else 0
            )
            if n_stable_steps == 2:
                break
            if not n_stable_steps:
                with stack.pop_all():
                    edges = stack.enter_context(
                        materialized(next_edges.drop("moved").distinct())
                    )
        return materialize(edges.withColumnRenamed("parent", "root"))


def spanning_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce an in-memory ``(2, n)`` edge array to a spanning forest of one star per component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    return np.stack([nodes, nodes[parents]])[:, parents != np.arange(len(nodes))]


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's other parents to its minimum parent."""
    is_moved = F.col("parent") != F.col("lowest")
    return edges.join(lowest, "node").select(
        F.when(is_moved, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("parent"),
        is_moved.alias("moved"),
    )


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    return edges.join(
        lowest.withColumnRenamed("node", "parent"), "parent", "left"
    ).select(
        "node",
        F.coalesce("lowest", "parent").alias("parent"),
        F.col("lowest").isNotNull().alias("moved"),
    )
