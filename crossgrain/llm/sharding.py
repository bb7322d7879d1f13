"""Assign documents to size-balanced shards with a k-d tree, using only built-in Spark functions.

The tree is built level by level over document metadata, and each leaf is a shard. Each node is
split along its widest dimension at the byte-weighted median. This co-locates similar documents, so
readers that filter on the metadata can skip most shards. All medians of a level are computed
together on the executors by iterative histogram refinement. Only a few aggregates per node are
collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from crossgrain.functions.names import unique_column_name
from crossgrain.llm.columns import evaluate_once, constant_array, integer_divide
from crossgrain.llm.offsets import with_offset
from crossgrain.sources.scratch import measure, stage

# Per-dimension sort key layout, from high to low bits: coordinate, text hash, ID hash.
_COORDINATE_BITS = 20
_TEXT_BITS = 28
_ID_BITS = 14
_TIE_BITS = _TEXT_BITS + _ID_BITS
_BINS = 4096
# Allowed deviation of a split from the median, as a fraction of the shard size: the default
# tolerance, and a looser one that keeps duplicate texts together.
_PRECISION = 0.001
_GROUP_SLACK = 0.025


def document_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text plus one separator byte."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def text_metadata() -> list[Column]:
    """Return the default dimensions: log size, log mean line length and bytes per character."""
    char_count = F.length("text") + 1
    line_count = document_size() - F.octet_length(F.replace(F.col("text"), F.lit("\n")))
    return [
        F.log(document_size()),
        F.log(char_count / line_count),
        document_size() / char_count,
    ]


def assign_shards(
    documents: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[Column | str] | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``size`` and the zero-based ``shard`` and ``slot`` (position within the shard) columns.

    Specify either the number of ``shards`` or ``target_bytes`` per shard. A node with an odd shard
    count is split in proportion to its children's shard counts. Duplicate texts with identical
    metadata share a shard, unless that would move a split by more than 2.5% of the shard size, in
    which case they are split by ID. Rows that also share an ID stay together, with distinct slots.
    Documents are never split, so one larger than a shard leaves adjacent shards undersized or
    empty. A null text has size 1. The result is independent of row order and partitioning, and is
    empty for empty input.

    Args:
        dimensions: metadata columns to split on; defaults to ``text_metadata``. Numeric values are
            min-max scaled, with null and non-finite values treated as the minimum. Other types are
            hashed, so equal values are grouped together.
        keep_text: if false, drop ``text`` from the result and scan it once instead of twice.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    dimensions = dimensions or text_metadata()
    text_hash = F.xxhash64("text")
    point = F.struct(
        _numeric_dimensions(documents, dimensions).alias("values"),
        document_size().alias("size"),
        text_hash.alias("text_hash"),
        F.xxhash64(text_hash, "doc_id").alias("lot"),
    )
    point_col = unique_column_name(documents, "point")
    with_point_df = documents.withColumn(point_col, point)
    points_df = stage(
        with_point_df.select(point_col) if keep_text else with_point_df.drop("text")
    )
    tree = _SplitTree(points_df, F.col(point_col), len(dimensions))
    tree.grow(shards or max(1, math.ceil(tree.total_bytes / target_bytes)))

    sharded_df = with_point_df if keep_text else points_df
    sharded_df = sharded_df.withColumns(
        {"size": F.col(point_col)["size"], "shard": tree.leaf()}
    )
    summary_df = points_df.withColumn("shard", tree.leaf())
    row_hash = F.col(point_col)["lot"]
    tiebreaker = F.col("doc_id")
    return with_offset(
        sharded_df, "slot", F.lit(1), F.col("shard"), row_hash, tiebreaker, summary_df
    ).drop(point_col)


def _numeric_dimensions(
    documents: DataFrame, dimensions: Sequence[Column | str]
) -> Column:
    columns = [F.col(dim) if isinstance(dim, str) else dim for dim in dimensions]
    numeric_columns = [
        (column if isinstance(field.dataType, NumericType) else F.hash(column)).cast(
            "double"
        )
        for column, field in zip(
            columns, documents.select(*columns).schema, strict=True
        )
    ]
    return F.transform(
        F.array(*numeric_columns), lambda x: F.when(F.abs(x) < math.inf, x)
    )


@dataclass
class _Node:
    """A k-d tree node that spans ``shards`` shards, along with its median search state.

    The median is ``wanted`` bytes into the key range from ``low`` to ``high``. Once it is found,
    keys greater than or equal to the split point ``cut`` go to the upper child.
    """

    first_shard: int
    shards: int
    dimension: int = 0
    low: int = 0
    high: int = 0
    wanted: float = 0
    cut: int | None = None

    @property
    def upper_shard(self) -> int:
        return self.first_shard + self.shards // 2

    def children(self) -> list["_Node"]:
        num_lower = self.shards // 2
        return [
            _Node(self.first_shard, num_lower),
            _Node(self.upper_shard, self.shards - num_lower),
        ]

    def start(self, bounds: Row) -> None:
        widths = [
            high - low for low, high in zip(bounds.lows, bounds.highs, strict=True)
        ]
        self.dimension = widths.index(max(widths))
        self.low, self.high = bounds.lows[self.dimension], bounds.highs[self.dimension]
        self.wanted = bounds.bytes * (self.shards // 2) / self.shards

    def close_in(self, median_bin: Row, shard_bytes: float) -> None:
        """Narrow the search to the median's bin, and split at its nearer edge once converged."""
        self.low, self.high = median_bin.low, median_bin.high
        self.wanted -= median_bin.before
        excess_bytes = median_bin.bytes - self.wanted
        is_single_text = self.low >> _ID_BITS == self.high >> _ID_BITS
        tolerance = shard_bytes * (_GROUP_SLACK if is_single_text else _PRECISION)
        if self.low == self.high or min(self.wanted, excess_bytes) <= tolerance:
            self.cut = self.low if self.wanted < excess_bytes else self.high + 1

    @property
    def bin_width(self) -> int:
        """Bin width as a power of two, so a text's keys share a bin until only one text remains."""
        bits = ((self.high - self.low) // _BINS).bit_length()
        is_single_text = self.low >> _ID_BITS == self.high >> _ID_BITS
        return 1 << (bits if is_single_text else max(bits, _ID_BITS))


class _SplitTree:
    """A k-d tree stored as per-level splits. A node's ID is the first shard in its subtree."""

    def __init__(self, points: DataFrame, point: Column, dimensions: int):
        self._points = points
        self._size = point["size"]
        self._dimensions = range(dimensions)
        self._levels: list[Column] = []
        values = [point["values"][index] for index in self._dimensions]
        stats = measure(
            points,
            bytes=F.sum(self._size),
            lows=F.array(*map(F.min, values)),
            highs=F.array(*map(F.max, values)),
        )
        self.total_bytes = stats.bytes or 0
        text_bits = F.shiftleft(
            F.shiftrightunsigned(point["text_hash"], 64 - _TEXT_BITS), _ID_BITS
        )
        tiebreaker = text_bits + F.shiftrightunsigned(point["lot"], 64 - _ID_BITS)
        self._keys = F.array(
            *(
                F.shiftleft(_scale_coordinate(value, low, high), _TIE_BITS) + tiebreaker
                for value, low, high in zip(
                    values, stats.lows, stats.highs, strict=True
                )
            )
        )

    def leaf(self) -> Column:
        """Return each point's leaf node ID as a non-nullable column.

        Joining on a nullable column would add a null check that re-evaluates the whole point.
        """

        def traverse(keys: Column) -> Column:
            def select_child(node_id: Column, splits: Column) -> Column:
                split = F.get(splits, node_id)
                is_upper = keys[split["dimension"]] >= split["cut"]
                return F.when(is_upper, split["upper_shard"]).otherwise(node_id)

            return F.aggregate(F.array(*self._levels), F.lit(0), select_child)

        return (
            F.coalesce(evaluate_once(self._keys, traverse), F.lit(0))
            if self._levels
            else F.lit(0)
        )

    def grow(self, shards: int) -> None:
        """Split nodes level by level until the tree has ``shards`` leaves."""
        nodes = [_Node(0, shards)]
        while nodes := [node for node in nodes if node.shards > 1]:
            assigned_df = self._points.select(
                self.leaf().alias("node"),
                self._keys.alias("keys"),
                self._size.alias("size"),
            )
            bounds_by_node = self._boxes(assigned_df)
            nodes = [node for node in nodes if node.first_shard in bounds_by_node]
            for node in nodes:
                node.start(bounds_by_node[node.first_shard])
            while pending_nodes := {
                node.first_shard: node for node in nodes if node.cut is None
            }:
                for median_bin in _find_median_bins(
                    assigned_df, list(pending_nodes.values())
                ):
                    pending_nodes[median_bin.node].close_in(
                        median_bin, self.total_bytes / shards
                    )
            self._levels.append(
                _build_node_lookup(
                    nodes, dimension="int", cut="bigint", upper_shard="int"
                )
            )
            nodes = [child for node in nodes for child in node.children()]

    def _boxes(self, assigned_df: DataFrame) -> dict[int, Row]:
        keys = [F.col("keys")[index] for index in self._dimensions]
        bounds_df = assigned_df.groupBy("node").agg(
            F.sum("size").alias("bytes"),
            F.array(*map(F.min, keys)).alias("lows"),
            F.array(*map(F.max, keys)).alias("highs"),
        )
        return {row.node: row for row in bounds_df.collect()}


def _scale_coordinate(value: Column, low: float | None, high: float | None) -> Column:
    if low == high:
        return F.lit(0).cast("bigint")
    scaled = (
        (value / 2 - low / 2) / (high / 2 - low / 2) * ((1 << _COORDINATE_BITS) - 1)
    )
    return F.coalesce(scaled.cast("bigint"), F.lit(0))


def _build_node_lookup(nodes: list[_Node], **types: str) -> Column:
    """Build an array of the given node attributes, indexed by first shard, with nulls in gaps."""
    entries = {
        node.first_shard: {name: getattr(node, name) for name in types}
        for node in nodes
    }
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in types.items())
    return constant_array(
        map(entries.get, range(max(entries, default=0) + 1)), f"struct<{fields}>"
    )


def _find_median_bins(assigned_df: DataFrame, nodes: list[_Node]) -> list[Row]:
    """Return each node's median bin: its key range, its size and the cumulative bytes before it."""
    search_states = _build_node_lookup(
        nodes,
        dimension="int",
        low="bigint",
        high="bigint",
        bin_width="bigint",
        wanted="double",
    )
    state = F.get(search_states, F.col("node"))
    key = F.col("key")
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
    in_range = key.between(state["low"], state["high"])
    return (
        assigned_df.select(
            "node", "size", F.col("keys")[state["dimension"]].alias("key")
        )
        .groupBy(
            "node",
            F.when(in_range, integer_divide(key, state["bin_width"])).alias("bin"),
        )
        .agg(
            F.sum("size").alias("bytes"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        .filter(F.col("low").between(state["low"], state["high"]))
        .withColumn("before", cumulative_bytes - F.col("bytes"))
        .filter(F.col("before") < state["wanted"])
        .filter(F.col("before") + F.col("bytes") >= state["wanted"])
        .collect()
    )
