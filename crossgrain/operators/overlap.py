"""Exact nearest neighbours by Jaccard similarity, as a tiled sparse matrix product.

A self-join of the memberships would shuffle one row per item pair per member, and a member of
every set would put a quadratic load on one task. Instead, items are hash-partitioned into
blocks, and each pair of blocks forms a tile that one task multiplies in memory:

* The number of blocks is derived from the measured workload, which bounds the work per tile.
* Each task packs many members into one row per tile, holding only block-local item indices.
  Item ids and set sizes are joined to the tile once, after the shuffle.
* The few hottest members are excluded from the product and encoded in a bitmask per item. Among
  candidates with the same bitmask and no other overlap with an item, only the smallest sets can
  be its neighbours.
* A tile that is skewed by a hot item is sharded by member.
* An unsharded tile has final counts, so it emits only the top k per item.

No member or candidate is lost to sampling or approximation.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.functions.tiles import (
    BLOCK_FIELDS,
    OVERLAP_COLUMNS,
    multiply_tile,
    pack_tiles,
)
from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import top_k
from crossgrain.session import get_core_count, get_shuffle_partitions
from crossgrain.sources.scratch import checkpoint, stage

# Target number of multiplications per tile; each needs 40 to 80 bytes of task memory.
TILE_WORK = 4_000_000
# Maximum number of hot members in the bitmask. Each can double the number of distinct masks.
MARKED_MEMBERS = 6

_TASKS_PER_CORE = 2
_PAIR_COLUMNS = ["item", "other", "total"]


def most_similar_sets(
    memberships: DataFrame,
    k: int,
    min_size: int,
    min_common: int,
    tile_work: int = TILE_WORK,
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours by Jaccard similarity of their member sets.

    Args:
        memberships: distinct pairs of ``item`` and ``member``, both bigint.
        min_size: the minimum number of members for an item to be included.
        min_common: the minimum number of members two items must share to be neighbours.

    Returns ``item``, ``position``, ``other``, ``common`` and ``similarity``; ties are broken by
    ascending ``other``.
    """
    spark = memberships.sparkSession
    memberships = stage(memberships)
    hot_members, work = _plan_work(memberships, tile_work)
    num_blocks = math.ceil(math.sqrt(max(work / tile_work, get_core_count(spark))))
    items = checkpoint(_items(memberships, hot_members, min_size, num_blocks))
    block_sizes = items.groupBy("block").agg(F.sum("size"), F.count("*")).collect()
    # A tile's size in bytes does not reflect its cost, so AQE must not coalesce these partitions.
    num_tasks = max(
        get_shuffle_partitions(spark), _TASKS_PER_CORE * get_core_count(spark)
    )
    # A tile needs no sharding if it fits within one task's memory and share of the work.
    shard_work = 2 * max(tile_work, min(TILE_WORK, work / num_tasks))
    shard_counts = _compute_shard_counts(
        {block: rows for block, rows, _ in block_sizes}, num_blocks, work, shard_work
    )

    item_count = sum(count for _, _, count in block_sizes)
    item_lookup = Lookup(
        items.select("item", "number"), ["item"], item_count, stored=True
    )
    entries = item_lookup.attach(memberships.filter(~F.col("member").isin(hot_members)))
    tiles = _build_tiles(entries, items, shard_counts, num_tasks)
    if shard_counts.max() == 1:
        overlaps = _multiply_tiles(tiles, k, min_common)
    else:
        partial_counts = _multiply_tiles(
            tiles.filter(F.col("shards") > 1), k, min_common
        )
        merged_counts = partial_counts.groupBy(OVERLAP_COLUMNS[:-1]).agg(
            F.sum("multiplied").alias("multiplied")
        )
        overlaps = _multiply_tiles(
            tiles.filter(F.col("shards") == 1), k, min_common
        ).union(merged_counts)
    overlaps = overlaps.select(
        *_PAIR_COLUMNS, (F.col("multiplied") + F.col("marked")).alias("common")
    )
    neighbours = _top_k_neighbours(overlaps, k, min_common)
    if hot_members and len(hot_members) >= min_common:
        candidates = neighbours[[*_PAIR_COLUMNS, "common"]].union(
            _marked_pairs(items, k, len(hot_members))
        )
        deduplicated = candidates.groupBy(_PAIR_COLUMNS).agg(
            F.max("common").alias("common")
        )
        neighbours = _top_k_neighbours(deduplicated, k, min_common)
    return neighbours.select("item", "position", "other", "common", "similarity")


def _top_k_neighbours(overlaps: DataFrame, k: int, min_common: int) -> DataFrame:
    similarity = F.col("common") / (F.col("total") - F.col("common"))
    scored = overlaps.filter(F.col("common") >= min_common).withColumn(
        "similarity", similarity
    )
    return top_k(scored, k, [F.desc("similarity"), "other"], ["item"])


def _marked_pairs(items: DataFrame, k: int, num_bits: int) -> DataFrame:
    """Pair each item with the k + 1 smallest sets per overlapping bitmask; count shared bits."""
    bits = F.explode(F.lit([1 << i for i in range(num_bits)]))
    item_bits = items.withColumn("bit", bits).filter(
        F.col("mark").bitwiseAND(F.col("bit")) > 0
    )
    smallest = top_k(item_bits, k + 1, ["size", "item"], ["mark", "bit"])
    candidates = smallest.selectExpr(
        "bit", "item AS other", "size AS other_size", "mark AS other_mark"
    )
    pairs = Lookup(candidates, ["bit"], (k + 1) * num_bits << num_bits).attach(
        item_bits
    )
    common = F.bit_count(F.col("mark").bitwiseAND(F.col("other_mark")))
    total = F.col("size") + F.col("other_size")
    return pairs.filter(F.col("item") != F.col("other")).select(
        "item", "other", total, common
    )


def _plan_work(memberships: DataFrame, tile_work: int) -> tuple[list[int], float]:
    """Return the hot members for the bitmask and a bound on the multiplications for the rest."""
    member_work = memberships.groupBy("member").agg((F.count("*") ** 2).alias("work"))
    is_hot = F.col("work") > tile_work
    work_totals = member_work.groupBy(
        F.when(is_hot, F.col("member")).alias("member")
    ).sum("work")
    # Safe to collect: there are fewer hot members than tiles.
    work_by_member = dict(work_totals.collect())
    hot_members = sorted(
        work_by_member.keys() - {None},
        key=lambda member: (-work_by_member[member], member),
    )
    hot_members = hot_members[:MARKED_MEMBERS]
    return hot_members, sum(
        work for member, work in work_by_member.items() if member not in hot_members
    )


def _items(
    memberships: DataFrame, hot_members: list[int], min_size: int, num_blocks: int
) -> DataFrame:
    """Return the ``BLOCK_FIELDS``, ``block`` and ``number`` of each item that meets ``min_size``.

    ``number`` is ``local_index * num_blocks + block``, using the item's index within its block.
    """
    member, block = F.col("member"), F.col("block")
    bit = sum(
        (
            (member == member_id).cast("bigint") * 2**i
            for i, member_id in enumerate(hot_members)
        ),
        F.lit(0),
    )
    items = memberships.groupBy("item").agg(
        F.count("*").alias("size"), F.sum(bit).alias("mark")
    )
    items = items.filter(F.col("size") >= min_size)
    local_index = (
        F.row_number().over(Window.partitionBy(block).orderBy("item")).cast("bigint")
        - 1
    )
    with_block = items.withColumn(
        "block", F.pmod(F.xxhash64("item"), F.lit(num_blocks))
    )
    return with_block.select(
        *BLOCK_FIELDS, block, (local_index * num_blocks + block).alias("number")
    )


def _compute_shard_counts(
    block_rows: dict[int, int], num_blocks: int, work: float, shard_work: float
) -> np.ndarray:
    """Return the number of shards per tile, as a matrix indexed by block pair."""
    row_counts = np.array([block_rows.get(block, 0) for block in range(num_blocks)])
    fractions = row_counts / max(1, row_counts.sum())
    estimated_work = np.outer(fractions, fractions) * work + np.diag(row_counts)
    return np.ceil(estimated_work / shard_work).clip(min=1).astype(np.int32)


def _build_tiles(
    entries: DataFrame, items: DataFrame, shard_counts: np.ndarray, num_tasks: int
) -> DataFrame:
    """Build one row per tile or shard, with its packed ``entries`` and both blocks' items."""
    broadcast_shards = entries.sparkSession.sparkContext.broadcast(shard_counts)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["numbers"]).to_numpy()
            numbers = pc.list_flatten(batch["numbers"]).to_numpy()
            yield from pack_tiles(
                batch["lot"].to_numpy(), lengths, numbers, broadcast_shards.value
            )

    tile_keys = ["left", "right", "shard", "shards"]
    tiles = (
        entries.groupBy("member")
        .agg(F.collect_list("number").alias("numbers"))
        .filter(F.size("numbers") > 1)
        .select(F.xxhash64("member").alias("lot"), "numbers")
        .mapInArrow(
            pack_batches, "left int, right int, shard int, shards int, entries binary"
        )
        .repartition(num_tasks, *tile_keys)
        .groupBy(tile_keys)
        .agg(F.collect_list("entries").alias("entries"))
    )
    block_items = items.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct(*BLOCK_FIELDS)))
    )
    flattened = F.flatten(
        F.transform(
            block_items[1], lambda item: F.array(*(item[f] for f in BLOCK_FIELDS))
        )
    )
    block_lookup = Lookup(
        block_items.select("block", flattened.alias("items")), ["block"]
    )
    for side in ("left", "right"):
        tiles = block_lookup.attach(
            tiles.withColumn("block", F.col(side)), skewed=False
        )
        tiles = tiles.withColumnRenamed("items", f"{side}_items").drop("block")
    return tiles


def _multiply_tiles(tiles: DataFrame, k: int, min_common: int) -> DataFrame:
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield from multiply_tile(tile, k, min_common)

    return tiles.mapInArrow(
        multiply, ", ".join(f"{name} bigint" for name in OVERLAP_COLUMNS)
    )
