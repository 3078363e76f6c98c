"""Connected components, using joins for edge DataFrames and union-find for arrays within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import explode_records, alias_columns
from spokewise.scaling.joins import join_salted
from spokewise.scaling.scratch import ScratchDirectory


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to the minimum node in its component.

    The minimum nodes themselves get no row. Alternates large-star and small-star steps (Kiveris et
    al., 2014). The edge count never grows, and an n-node chain takes about log n iterations, not n.
    """
    oriented_cols = alias_columns(
        node=F.greatest("node", "root"), root=F.least("node", "root")
    )
    edges = scratch.table(
        edges.filter("node != root").select(*oriented_cols).distinct()
    )
    while True:
        node_stats = scratch.table(_node_stats(edges))
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        if node_stats.filter("lowest IS NOT NULL AND count > 1").isEmpty():
            return edges
        edges = scratch.table(_small_star(_large_star(edges, node_stats)))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into ``roots``, which maps each node to the minimum node in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _node_stats(edges: DataFrame) -> DataFrame:
    """Return each node (``root``), its degree (``count``) and minimum smaller neighbour (``lowest``)."""
    endpoints = explode_records(
        {"end": "node", "below": "root"}, {"end": "root", "below": F.lit(None)}
    )
    by_node = edges.select(endpoints).groupBy(F.col("end").alias("root"))
    return by_node.agg(*alias_columns(lowest=F.min("below"), count=F.count("*")))


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum smaller neighbour, if any."""
    joined_df = join_salted(edges, node_stats, ["root"], ["node"])
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(*alias_columns(node=source_node, root="lowest"))
        .distinct()
    )
