"""Distributed connected components. The graph is never collected to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrain.functions.kernels import coalesce_batches
from crossgrain.operators.salting import salted_join
from crossgrain.sources.scratch import stage_small

_EDGES_PER_BATCH = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return every non-root ``node`` with its ``root``, the smallest node in its component.

    ``links`` has two columns of ids. Small-star and large-star steps (Kiveris et al., 2014)
    alternate until only stars remain; the iteration count is roughly logarithmic in the longest
    path. The steps use a partial aggregate and a salted join, so the neighbours of a high-degree
    node are never collected in one task. Between steps, each task contracts its local edges, which
    saves iterations and leaves a node one smaller neighbour per batch. Every iteration is written
    to shared storage.
    """
    edges = links.select(
        F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias("root")
    )
    while True:
        rebalanced = edges.hint("rebalance", F.col("node"))
        edges = stage_small(
            rebalanced.mapInArrow(
                _contract_local_components, "node bigint, root bigint"
            ).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _apply_star_steps(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).count() == 0


def _apply_star_steps(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours, then its larger ones, to its minimum neighbour."""
    min_neighbours = stage_small(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    small_star = (
        edges.join(min_neighbours, "node")
        .select(source_node, "lowest")
        .toDF("node", "root")
    )
    large_star = salted_join(
        small_star, min_neighbours.toDF("root", "lowest"), ["root"], "left"
    )
    return large_star.select("node", F.coalesce("lowest", "root").alias("root"))


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node reachable within its coalesced batch of edges."""
    return map(_build_star_edges, coalesce_batches(batches, _EDGES_PER_BATCH))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_non_root], nodes[roots[is_non_root]]], ["node", "root"]
    )
