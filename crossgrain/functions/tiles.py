"""Kernels that pack a sparse binary matrix into tiles and multiply each tile.

A packed entry is an item's offset within its block, followed by two flag bits: whether it is in
the tile's right block, and whether it is its member's first entry.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from crossgrain.functions.kernels import top_k_indices_per_item, compute_sparse_overlaps

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_FIELDS = ["item", "size", "mark"]
OVERLAP_COLUMNS = ["item", "other", "total", "marked", "multiplied"]

_COPIES_PER_BATCH = 2_000_000


def pack_tiles(
    hashes: np.ndarray, lengths: np.ndarray, items: np.ndarray, shard_counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replicate each entry to the tiles where its member has another entry to pair it with.

    Args:
        hashes, lengths: each member's hash for shard assignment, and its item count.
        items: the item indices of all members, concatenated in member order.
        shard_counts: the number of shards for each pair of blocks.
    """
    cumulative_copies = np.cumsum(
        lengths.astype(np.int64) * np.minimum(lengths, len(shard_counts))
    )
    splits = np.flatnonzero(np.diff(cumulative_copies // _COPIES_PER_BATCH)) + 1
    item_chunks = np.split(items, np.cumsum(lengths)[splits - 1])
    for chunk in zip(
        np.split(hashes, splits), np.split(lengths, splits), item_chunks, strict=True
    ):
        yield _pack_batch(*chunk, shard_counts)


def _pack_batch(
    hashes: np.ndarray, lengths: np.ndarray, items: np.ndarray, shard_counts: np.ndarray
) -> pa.RecordBatch:
    num_blocks = len(shard_counts)
    members = np.repeat(np.arange(len(lengths)), lengths)
    offsets, blocks = np.divmod(items, num_blocks)
    member_blocks, item_counts = np.unique(
        members * num_blocks + blocks, return_counts=True
    )
    block_counts = np.bincount(member_blocks // num_blocks)
    fan_out = block_counts[members]
    entries = np.repeat(np.arange(len(items)), fan_out)
    targets = (
        np.arange(len(entries))
        + (np.cumsum(block_counts)[members] - np.cumsum(fan_out))[entries]
    )
    has_pair = (member_blocks[targets] % num_blocks != blocks[entries]) | (
        item_counts[targets] > 1
    )
    entries = entries[has_pair]
    paired_blocks = member_blocks[targets[has_pair]] % num_blocks

    members = members[entries]
    blocks = blocks[entries]
    left, right = np.minimum(blocks, paired_blocks), np.maximum(blocks, paired_blocks)
    tiles = (
        hashes[members] % shard_counts[left, right] * num_blocks + left
    ) * num_blocks + right
    order = np.argsort(tiles, kind="stable")
    is_new_tile = np.diff(tiles[order], prepend=-1) != 0
    is_first = is_new_tile | (np.diff(members[order], prepend=-1) != 0)
    codes = (offsets[entries] * 4 + (blocks > paired_blocks) * 2)[order] + is_first
    codes = codes.astype(np.min_scalar_type(codes.max()))

    starts = np.flatnonzero(is_new_tile)
    packed = [
        bytes([codes.itemsize]) + part.tobytes() for part in np.split(codes, starts[1:])
    ]
    left, right, tiles = (values[order[starts]] for values in (left, right, tiles))
    keys = [
        key.astype(np.int32)
        for key in (left, right, tiles // num_blocks**2, shard_counts[left, right])
    ]
    return pa.record_batch(
        [*keys, packed], ["left", "right", "shard", "shards", "entries"]
    )


def multiply_tile(
    tile: pa.StructScalar, k: int, min_overlap: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``OVERLAP_COLUMNS`` for all pairs in a shard, or each item's top ``k`` if unsharded."""
    is_unsharded = tile["shards"].as_py() == 1
    is_diagonal = tile["left"] == tile["right"]
    names = ["left_items"] if is_diagonal else ["left_items", "right_items"]
    blocks = [
        tile[name].values.to_numpy().reshape(-1, len(BLOCK_FIELDS)) for name in names
    ]
    ids, sizes, bitmaps = np.vstack(blocks).T
    parts = tile["entries"].as_py()
    codes = np.concatenate(
        [np.frombuffer(p, f"u{p[0]}", offset=1) for p in parts]
    ).astype(np.int64)
    is_right = codes & 2 > 0
    items = (codes >> 2) + is_right * len(blocks[0])
    left, right, sparse_overlap = compute_sparse_overlaps(
        np.cumsum(codes & 1) - 1, items, is_right
    )
    bitmap_overlap = np.bitwise_count(bitmaps[left] & bitmaps[right]).astype(np.int64)
    if is_unsharded:
        mask = sparse_overlap + bitmap_overlap >= min_overlap
        left, right, sparse_overlap, bitmap_overlap = (
            x[mask] for x in (left, right, sparse_overlap, bitmap_overlap)
        )
    total_size = sizes[left] + sizes[right]
    overlap = sparse_overlap + bitmap_overlap
    for item, other in ((left, right), (right, left)):
        selected = (
            top_k_indices_per_item(item, other, overlap / (total_size - overlap), k)
            if is_unsharded
            else slice(None)
        )
        columns = (ids[item], ids[other], total_size, bitmap_overlap, sparse_overlap)
        yield pa.record_batch([column[selected] for column in columns], OVERLAP_COLUMNS)
