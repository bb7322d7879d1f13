"""Iterative message passing over a bipartite graph without reshuffling its edges."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrain.functions.kernels import find_run_starts, sum_by_node, rebatch_by_key
from crossgrain.operators.lookup import Lookup, get_broadcast_limit
from crossgrain.operators.salting import HotKeys
from crossgrain.session import (
    get_core_count,
    estimate_partition_count,
    estimate_task_count,
)
from crossgrain.sources.scratch import cached, checkpoint

NODE_VALUES_SETTING = "spark.crossgrain.nodeValuesBytes"
# The default is a multiple of the broadcast join limit, as it saves a shuffle per iteration.
_NODE_VALUES_FACTOR = 8
_VALUE_BYTES = 8

Arrays = dict[str, np.ndarray]
# Returns the (name, value) pairs that an edge contributes to its minor node. It must use only
# column access by name and arithmetic, so that it works on both DataFrames and NumPy arrays.
Terms = Callable[[DataFrame | Arrays], Iterable[tuple[str, Any]]]


class BipartiteGraph(ExitStack):
    """A graph with a high-cardinality ``major`` side and a lower-cardinality ``minor`` side.

    The edges are partitioned once by major node, with hot nodes salted, and stay cached until the
    ``with`` block exits. Each iteration then transfers only node values. Minor node values are
    checkpointed, which limits lineage, and recomputation after an executor failure, to one
    iteration. They are broadcast if their measured size allows it; otherwise a second copy of
    the edges is cached, partitioned by minor node.
    """

    def __init__(self, edges: DataFrame, major: str, minor: str):
        super().__init__()
        self._source = edges
        self._major = major
        self._minor = minor
        self._minor_is_small: bool | None = None
        self._layouts: dict[str, tuple[HotKeys, DataFrame]] = {}

    @property
    def edges(self) -> DataFrame:
        """The cached edges."""
        hot_keys, edges = self._layout(self._major)
        return edges.drop(hot_keys.salt)

    def from_major(self, values: DataFrame) -> DataFrame:
        """Join each edge to the values of its major node."""
        return self._join_in_place(values, self._major)

    def from_minor(self, values: DataFrame) -> DataFrame:
        """Join each edge to the values of its minor node.

        ``values`` is measured only on the first call, so its size must not change between calls.
        """
        values = checkpoint(values)
        if self._minor_is_small is None:
            self._minor_is_small = Lookup(values, [self._minor], stored=True).is_small
        if self._minor_is_small:
            return self.edges.join(F.broadcast(values), self._minor)
        return self._join_in_place(values, self._minor)

    def _join_in_place(self, values: DataFrame, node_col: str) -> DataFrame:
        hot_keys, edges = self._layout(node_col)
        return edges.join(
            hot_keys.replicate(values).hint("merge"), hot_keys.join_keys
        ).drop(hot_keys.salt)

    def _layout(self, node_col: str) -> tuple[HotKeys, DataFrame]:
        if node_col not in self._layouts:
            hot_keys = HotKeys(self._source, [node_col])
            num_partitions = estimate_partition_count(
                self._source.sparkSession, hot_keys.total_rows
            )
            partitioned = hot_keys.scatter(self._source).repartition(
                num_partitions, *hot_keys.join_keys
            )
            edges = self.enter_context(
                cached(partitioned.sortWithinPartitions(hot_keys.join_keys))
            )
            # The planner uses a cache's partitioning and ordering only once it is materialised.
            edges.count()
            self._layouts[node_col] = hot_keys, edges
        return self._layouts[node_col]


@dataclass(frozen=True)
class NodeAggregation:
    """An aggregation by major node over edges joined to their minor node's values.

    Attributes:
        of_rows: the DataFrame implementation. Takes edges with any partitioning and returns
            each node with its aggregates.
        of_runs: the NumPy implementation. Takes edge columns grouped by node and each node's
            start offset, and returns the same aggregates as arrays.
    """

    of_rows: Callable[[DataFrame], DataFrame]
    of_runs: Callable[[Arrays, np.ndarray], list[np.ndarray]]


class GroupedGraph(BipartiteGraph):
    """A graph of distinct, numeric edges that are already partitioned by major node.

    Major node values are computed within each partition and never shuffled. This requires
    broadcasting the minor node values; if those fit in a task, so do any major node's edges. Above
    ``spark.crossgrain.nodeValuesBytes``, it falls back to the joins of ``BipartiteGraph``.
    """

    def __init__(self, edges: DataFrame, major: str, minor: str):
        super().__init__(edges, major, minor)
        self._source = self.enter_context(cached(edges.sortWithinPartitions(major)))
        # Materialise the cache at full parallelism, since later reads are coalesced.
        self._source.count()
        self._fits_tasks: bool | None = None
        self._minor_nodes = 0

    @property
    def edges(self) -> DataFrame:
        """The cached edges, coalesced to a few partitions regardless of graph size.

        Each task holds and shuffles totals per minor node, so only one is used per two cores.
        """
        return self._source.coalesce(self._tasks)

    @property
    def _tasks(self) -> int:
        return max(2, get_core_count(self._source.sparkSession) // 2)

    def per_major(self, values: DataFrame, aggregation: NodeAggregation) -> DataFrame:
        """Aggregate the ``values`` of adjacent minor nodes for each major node."""
        values = self._measured(values)
        if not self._fits_tasks:
            return aggregation.of_rows(self.from_minor(values))
        major = self._major
        schema = self._shape(values, aggregation).schema
        aggregate_batches = self._summariser(self._share(values), values, aggregation)

        def build_node_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for edges, _, starts, aggregates in aggregate_batches(batches):
                yield pa.record_batch([edges[major][starts], *aggregates], schema.names)

        return self.edges.where(F.isnotnull(self._minor)).mapInArrow(
            build_node_batches, schema
        )

    def round_trip(
        self, values: DataFrame, aggregation: NodeAggregation, terms: Terms
    ) -> DataFrame:
        """Sum ``terms`` over the edges of each minor node.

        The minor node ``values`` are first aggregated by major node and added to the edges. Each
        task accumulates partial sums in dense arrays indexed by minor node, because a hash
        aggregate would spill repeatedly once the nodes no longer fit in its hash table.
        """
        values = self._measured(values)
        minor = self._minor

        def sum_terms(edges: DataFrame) -> DataFrame:
            sums = (F.sum(F.lit(term)).alias(name) for name, term in terms(edges))
            return edges.groupBy(minor).agg(*sums)

        if not self._fits_tasks:
            return sum_terms(self.from_major(self.per_major(values, aggregation)))
        schema_df = self._shape(values, aggregation)
        broadcast_values = self._share(values)
        agg_cols = schema_df.columns[1:]
        aggregate_batches = self._summariser(broadcast_values, values, aggregation)
        schema = sum_terms(self._source.join(schema_df, self._major)).schema

        def compute_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for edges, indices, starts, aggregates in aggregate_batches(batches):
                lengths = np.diff(starts, append=len(indices))
                edges.update(
                    zip(agg_cols, (x.repeat(lengths) for x in aggregates), strict=True)
                )
                yield indices, terms(edges)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return sum_by_node(minor, broadcast_values.value[0], compute_terms(batches))

        partial_sums = self.edges.where(F.isnotnull(minor)).mapInArrow(
            sum_partition, schema
        )
        # Repartition first to skip map-side aggregation: each task's output is already aggregated.
        num_tasks = estimate_task_count(
            values.sparkSession, self._tasks * self._minor_nodes
        )
        sums = (F.sum(name).alias(name) for name in schema.names[1:])
        return partial_sums.repartition(num_tasks, minor).groupBy(minor).agg(*sums)

    def _measured(self, values: DataFrame) -> DataFrame:
        if self._fits_tasks is None:
            spark = values.sparkSession
            values = checkpoint(values)
            default_limit = _NODE_VALUES_FACTOR * get_broadcast_limit(spark)
            self._minor_nodes = values.count()
            size_bytes = self._minor_nodes * len(values.columns) * _VALUE_BYTES
            self._fits_tasks = size_bytes <= int(
                spark.conf.get(NODE_VALUES_SETTING, str(default_limit))
            )
        return values

    def _shape(self, values: DataFrame, aggregation: NodeAggregation) -> DataFrame:
        """Build the aggregation's plan, which is used only for its schema and never executed."""
        return aggregation.of_rows(self._source.join(values, self._minor))

    def _share(self, values: DataFrame) -> Broadcast:
        """Broadcast the minor node ids and the matrix of their values."""
        minor = self._minor
        table = values.where(F.isnotnull(minor)).toArrow()
        matrix = np.column_stack(
            [table[name].to_numpy() for name in values.drop(minor).columns]
        )
        broadcast_values = values.sparkSession.sparkContext.broadcast(
            (table[minor].to_numpy(), matrix)
        )
        self.callback(broadcast_values.unpersist)
        return broadcast_values

    def _summariser(
        self,
        broadcast_values: Broadcast,
        values: DataFrame,
        aggregation: NodeAggregation,
    ) -> Callable:
        """Build a function that aggregates a partition in batches of complete major nodes.

        For each batch it yields the edge columns, the index of each edge's minor node in
        ``broadcast_values``, and each major node's start offset and aggregates.
        """
        major = self._major
        minor = self._minor
        aggregate_runs = aggregation.of_runs
        value_cols = values.drop(minor).columns

        def aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            node_index = pd.Index(broadcast_values.value[0])
            matrix = broadcast_values.value[1]
            for batch in rebatch_by_key(batches, major):
                indices = node_index.get_indexer(batch[minor].to_numpy())
                if indices.min() < 0:
                    batch, indices = batch.filter(indices >= 0), indices[indices >= 0]
                if not len(batch):
                    continue
                edges = {name: batch[name].to_numpy() for name in batch.column_names}
                edges.update(
                    zip(value_cols, matrix.take(indices, axis=0).T.copy(), strict=True)
                )
                starts = find_run_starts(edges[major])
                yield edges, indices, starts, aggregate_runs(edges, starts)

        return aggregate_batches
