"""Bipartite k-core: the largest subgraph in which every node meets a minimum degree."""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrain.functions.kernels import coalesce_batches, number_values
from crossgrain.operators.lookup import Lookup
from crossgrain.sources.scratch import checkpoint, measure, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_AT_ONCE = 1_000_000


def bipartite_k_core(rows: DataFrame, min_degrees: Mapping[str, int]) -> DataFrame:
    """Return the rows whose endpoints are both in the bipartite k-core.

    ``min_degrees`` maps two non-null bigint columns to the minimum number of distinct neighbours
    required of a node in each.

    Each pass removes the nodes below their minimum degree, until no such nodes remain. Removals
    can cascade through long chains of nodes near the threshold. Each task propagates them as far
    as its local edges allow, which saves passes without changing the result.
    """
    sides = list(min_degrees)
    edges = stage(rows.select(sides).distinct())
    min_degree = F.lit(list(min_degrees.values()))[F.col("side")]
    while True:
        endpoints = edges.select(F.posexplode(F.array(*sides)).alias("side", "node"))
        nodes = checkpoint(
            endpoints.groupBy("side", "node").agg(
                (F.count("*") - min_degree).alias("spare")
            )
        )
        stats = measure(nodes, nodes=F.count("*"), short=F.count_if(F.col("spare") < 0))
        if not stats.short:
            break
        candidate_edges = edges
        for lookup in _build_side_lookups(
            nodes.filter(F.col("spare") < min_degree), sides, stats.nodes
        ):
            candidate_edges = lookup.attach(candidate_edges)
        candidate_edges = candidate_edges.select(
            *sides, *(f"{side}_spare" for side in sides)
        )
        peeled_nodes = candidate_edges.hint("rebalance", sides[0]).mapInArrow(
            _peel_nodes, "side int, node bigint"
        )
        removed_nodes = checkpoint(
            nodes.filter(F.col("spare") < 0)
            .drop("spare")
            .union(peeled_nodes)
            .distinct()
        )
        for lookup in _build_side_lookups(removed_nodes, sides, stats.nodes):
            edges = lookup.missing(edges)
        edges = stage(edges)
    for lookup in _build_side_lookups(nodes.drop("spare"), sides, stats.nodes):
        rows = lookup.matching(rows)
    return rows


def _build_side_lookups(
    nodes: DataFrame, sides: list[str], max_rows: int
) -> Iterator[Lookup]:
    for index, side in enumerate(sides):
        side_nodes = nodes.filter(F.col("side") == index).drop("side")
        renamed = side_nodes.withColumnsRenamed(
            {"node": side, "spare": f"{side}_spare"}
        )
        yield Lookup(renamed, [side], max_rows, stored=True)


def _peel_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel each batch of edges locally and yield the nodes that fall below their minimum degree."""
    for edges in coalesce_batches(batches, _EDGES_AT_ONCE):
        (left_ids, left_indices), (right_ids, right_indices) = map(
            number_values, edges.columns[:2]
        )
        endpoints = np.stack([left_indices, right_indices + len(left_ids)])
        slack = np.zeros(len(left_ids) + len(right_ids), np.int64)
        slack[endpoints] = [column.to_numpy() for column in edges.columns[2:]]
        while (drop_mask := (slack[endpoints] < 0).any(axis=0)).any():
            np.subtract.at(slack, endpoints[:, drop_mask].ravel(), 1)
            endpoints = endpoints[:, ~drop_mask]
        removed_indices = np.flatnonzero(slack < 0)
        side = (removed_indices >= len(left_ids)).astype(np.int32)
        yield pa.record_batch(
            [side, np.append(left_ids, right_ids)[removed_indices]], ["side", "node"]
        )
