"""Candidate generation (R-tree search) and verification steps of the Jaccard similarity join."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrain.llm.rtree import CountTree
from crossgrain.llm.shingles import SimilarityConfig, count_vector, group_count
from crossgrain.llm.texts import iter_rows, encode_utf8
from crossgrain.operators.lookup import Lookup
from crossgrain.sources.scratch import stage, stage_small

_BLOCK_KEYS = ["cell", "low_tile", "high_tile"]
_CANDIDATE_COLUMNS = ["low", "high", "low_label", "high_label", "block", "scale"]
_LINKS_PER_BATCH = 10_000


def bounded_pairs(
    points: DataFrame, similarity: SimilarityConfig, one_partner: bool
) -> DataFrame:
    """Find pairs in each block that differ in ``label`` and ``side`` and pass the count bound.

    A block is a pair of tiles within a ``cell``. With ``one_partner``, each point is paired only
    with the first match in its block, ordered by the number of shingles ``before`` the anchor.

    Returns the point ids ``low`` and ``high``, their labels, a ``block`` hash, and the ``scale`` of
    their shingle sets: 1 for typical texts, and a power of two that grows with text length.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, block_ids in _rebatch_by_block(batches):
            ids, labels, block_hashes = (
                table[name].to_numpy() for name in ("point", "label", "block")
            )
            group_counts = np.array(
                [group_count(size) for size in table["size"].to_pylist()]
            )
            pairs = _search_trees(table, block_ids, group_counts, similarity)
            for left, right in (
                [_find_first_partners(pairs, len(ids))] if one_partner else pairs
            ):
                low, high = np.where(
                    ids[left] < ids[right], [left, right], [right, left]
                )
                scale = np.maximum(
                    group_counts[low], group_counts[high]
                ) // group_count(1)
                columns = [
                    ids[low],
                    ids[high],
                    labels[low],
                    labels[high],
                    block_hashes[low],
                    scale,
                ]
                if len(low):
                    yield pa.record_batch(columns, _CANDIDATE_COLUMNS)

    return (
        points.select(
            *_BLOCK_KEYS, "point", "label", "side", "size", "before", "counts"
        )
        .repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS, "before", "point")
        .withColumn("block", F.xxhash64(*_BLOCK_KEYS))
        .mapInArrow(
            find_candidates, ", ".join(f"{name} bigint" for name in _CANDIDATE_COLUMNS)
        )
    )


def verified_links(
    candidates: DataFrame,
    rows: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return label edges (``one``, ``other``) spanning the connected components of true matches.

    Verification is skipped for pairs whose endpoints are already connected within their bundle.

    Args:
        rows: maps each ``point`` to its ``row`` in ``texts``.
    """
    verify_bundle = partial(_find_spanning_links, similarity=similarity)
    return _verify_candidates(candidates, rows, texts, verify_bundle, ["one", "other"])


def verified_pairs(
    candidates: DataFrame,
    rows: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Like ``verified_links``, but return every match once, with its ``shared`` shingle count."""
    verify_bundle = partial(_find_all_links, similarity=similarity)
    return _verify_candidates(
        candidates, rows, texts, verify_bundle, ["one", "other", "shared"]
    )


def _verify_candidates(
    candidates: DataFrame,
    rows: DataFrame,
    texts: DataFrame,
    verify_bundle: Callable[[Iterator[dict]], Iterator[tuple]],
    columns: list[str],
) -> DataFrame:
    """Apply ``verify_bundle`` to each candidate bundle and return its integer ``columns``.

    Only candidate texts are fetched, and each is shuffled once per bundle rather than once per
    pair. A bundle holds the pairs of one block, or a subset of them if the texts are long, so that
    its texts fit in a single task.
    """
    buckets = (
        F.pmod(F.xxhash64(endpoint), F.col("scale")) for endpoint in ("low", "high")
    )
    bundled = candidates.groupBy("low", "high", "low_label", "high_label").agg(
        F.min(F.xxhash64("block", "scale", *buckets)).alias("bundle")
    )
    unpivot_expr = "stack(2, low, low_label, NULL, high, high_label, low) AS (point, label, partner)"
    adjacency_lists = stage_small(
        bundled.selectExpr("bundle", unpivot_expr)
        .groupBy("bundle", "point", "label")
        .agg(F.collect_list("partner").alias("partners"))
        .join(rows.select("point", "row"), "point")
    )
    row_lookup = Lookup(adjacency_lists.select("row"), ["row"], stored=True)
    if not row_lookup.max_rows:
        return adjacency_lists.select(*(F.col("label").alias(name) for name in columns))
    candidate_texts = row_lookup.matching(texts, skewed=False).select(
        "row", encode_utf8(F.col("text")).alias("text")
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = groupby(iter_rows(batches), itemgetter("bundle"))
        links = (link for _, points in bundles for link in verify_bundle(points))
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(zip(*link_batch, strict=True)), columns)

    return (
        adjacency_lists.join(stage(candidate_texts.distinct()), "row")
        .drop("row")
        .repartition("bundle")
        .sortWithinPartitions("bundle", "point")
        .mapInArrow(verify_partition, ", ".join(f"{name} bigint" for name in columns))
    )


def _rebatch_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign sorted batches to block boundaries and yield each with a block id per row."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        keys = np.column_stack([table[name].to_numpy() for name in _BLOCK_KEYS])
        block_ids = np.append(0, np.cumsum((keys[1:] != keys[:-1]).any(axis=1)))
        last_block_start = int(np.searchsorted(block_ids, block_ids[-1]))
        buffered = table.slice(last_block_start).to_batches()
        if last_block_start:
            yield table.slice(0, last_block_start), block_ids[:last_block_start]
    if buffered:
        table = pa.Table.from_batches(buffered)
        yield table, np.zeros(len(table), np.int64)


def _search_trees(
    table: pa.Table,
    block_ids: np.ndarray,
    group_counts: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs found by the R-tree search.

    Longer texts have more groups. One tree is built per distinct group count, and it also indexes
    the folded count vectors of larger sets that could have a match in that tree.
    """
    sizes = table["size"].to_numpy().astype(np.int64)
    suffix_sizes = sizes - table["before"].to_numpy()
    packed_counts = table["counts"].to_pylist()
    exclusion_keys = np.column_stack(
        [table["label"].to_numpy(), table["side"].to_numpy()]
    )
    min_groups = np.array(
        [group_count(size) for size in similarity.least_overlap(sizes).tolist()]
    )
    for num_groups in np.unique(group_counts).tolist():
        rows = np.flatnonzero((min_groups <= num_groups) & (num_groups <= group_counts))
        counts = np.stack(
            [
                count_vector(packed_counts[row], int(sizes[row]), num_groups)
                for row in rows
            ]
        )
        tree = CountTree(
            counts,
            sizes[rows],
            suffix_sizes[rows],
            block_ids[rows],
            exclusion_keys[rows],
        )
        for left, right in tree.pairs(similarity.percent):
            yield rows[left], rows[right]


def _find_first_partners(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]], rows: int
) -> tuple[np.ndarray, np.ndarray]:
    first_partner = np.arange(rows)
    for left, right in pairs:
        np.minimum.at(first_partner, np.maximum(left, right), np.minimum(left, right))
    matched_rows = np.flatnonzero(first_partner < np.arange(rows))
    return first_partner[matched_rows], matched_rows


def _find_all_links(
    points: Iterator[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield the labels and shingle overlap of every pair in a bundle that meets the threshold."""
    seen = {}
    for point in points:
        shingles = similarity.shingles(point["text"])
        for other_text, other_label in map(seen.get, point["partners"]):
            other_shingles = similarity.shingles(other_text)
            if similarity.suffices(
                overlap := len(shingles & other_shingles),
                len(shingles),
                len(other_shingles),
            ):
                yield point["label"], other_label, overlap
        seen[point["point"]] = point["text"], point["label"]


def _find_spanning_links(
    points: Iterator[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Verify each point against its preceding ``partners`` and yield spanning forest edges."""
    seen, parents = {}, {}

    def find_root(label: int) -> int:
        while (parent := parents.get(label, label)) != label:
            parents[label] = parents.get(parent, parent)
            label = parent
        return label

    for point in points:
        text, label = point["text"], point["label"]
        hashes = similarity.hashes(text)
        for other_text, other_hashes, other_label in map(seen.get, point["partners"]):
            if find_root(label) == find_root(other_label):
                continue
            overlap = len(np.intersect1d(hashes, other_hashes, assume_unique=True))
            is_likely_match = similarity.suffices(
                overlap, len(hashes), len(other_hashes)
            )
            if is_likely_match and similarity.links(text, other_text):
                parents[find_root(label)] = find_root(other_label)
                yield label, other_label
        seen[point["point"]] = text, hashes, label
