"""Exact Jaccard similarity join and clustering of word shingles, using count-vector R-trees.

1. Each distinct set becomes a point: its shingles are hashed into buckets and counted.
2. A single tree over all points cannot be distributed, so points are partitioned into *cells* by
   their anchors (see ``SimilarityConfig.profile``). Any two matching points share a cell.
3. Tasks index the points of their cells in R-trees, and traverse these for candidate pairs whose
   summed coordinate minima reach the overlap required for a link.
4. The candidates are verified against their words, and the connected components of the resulting
   links are the classes.

A hot cell is split into tiles, of which a search loads at most two, and is searched in two passes.
The first pass takes one match per point, which merges a large group of near-duplicates at linear
cost. The second takes every pair that is still in different classes, so no link is missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.functions.names import unique_column_name
from crossgrain.llm.columns import row_digest
from crossgrain.llm.components import connected_components
from crossgrain.llm.jaccard_pairs import bounded_pairs, verified_links, verified_pairs
from crossgrain.llm.shingles import FREQUENCY_SLOTS, SimilarityConfig, frequency_slots
from crossgrain.llm.texts import annotate, iter_chunks, encode_utf8
from crossgrain.operators.lookup import Lookup
from crossgrain.operators.salting import HotKeys, salted_join
from crossgrain.sources.scratch import stage, stage_small

NEAR_DUPLICATES = SimilarityConfig(words=5, percent=80)
TILE_POINTS = 512

_CROWD = 16
_COUNTING_BYTES = 16 << 20
# Sentinel label for members that can only be the larger set of a pair in their cell.
_LARGER_ONLY = -1


class JaccardJoin(NamedTuple):
    """The links between distinct shingle sets, and the documents that have each set.

    Attributes:
        links: the representatives ``one`` and ``other`` of two linked sets, the smaller id first,
            with their ``shared`` shingle count and their ``similarity``.
        members: each row's ``doc_id``, ``n_shingles``, ``representative`` (the smallest id with
            the same set) and ``n_links`` (the number of other linked rows, including duplicates).
    """

    links: DataFrame
    members: DataFrame


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATES,
    tile_points: int = TILE_POINTS,
) -> JaccardJoin:
    """Return each link between distinct sets once. Identical sets are counted but never paired.

    The cost scales with the number of links, which is quadratic within a group of near-duplicates.
    If only the classes are needed, ``jaccard_classes`` finds them at linear cost.

    Texts are never truncated. A null or blank text has no links and is its own representative.
    Repeated rows count as duplicates. Null ids sort last. An empty table gives empty results.
    """
    corpus = _Corpus(documents, similarity)
    blocks = _build_tile_pairs(
        corpus, corpus.members.withColumn("label", F.col("point")), tile_points
    )
    candidates = bounded_pairs(blocks, similarity, one_partner=False)
    pairs = verified_pairs(candidates, corpus.profiles, corpus.texts, similarity)
    sets = corpus.sets.join(corpus.vectors.drop("counts"), "point")
    for side in ("one", "other"):
        set_struct = F.struct("first", "digest", "size", "copies").alias(f"{side}_set")
        pairs = salted_join(
            stage(pairs), sets.select(F.col("point").alias(side), set_struct), [side]
        )
    endpoints = F.sort_array(F.array("one_set", "other_set")).alias("ends")
    pairs = stage(pairs.select(endpoints, "shared"))

    left = F.col("ends")[0]
    right = F.col("ends")[1]
    overlap = F.col("shared")
    links = pairs.select(
        left["first"]["doc_id"].alias("one"),
        right["first"]["doc_id"].alias("other"),
        overlap,
        (overlap / (left["size"] - overlap + right["size"])).alias("similarity"),
    )
    return JaccardJoin(links, _count_links(corpus, pairs))


def jaccard_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATES,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_size`` for each row.

    ``component_id`` is the smallest id in a document's connected component, and ``class_size`` is
    that component's row count. Texts are never truncated. A null or blank text has no shingles and
    no links, so its class contains only that row and its exact duplicates. Rows with a duplicate
    or null id are matched on their own texts; a class with only null ids has a null
    ``component_id``. An empty table gives an empty result. ``tile_points`` affects only the plan.
    """
    classified = _assign_classes(documents, similarity, tile_points)
    return classified.select(
        "doc_id",
        F.col("size").cast("bigint").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "class_size",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATES
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per ``jaccard_classes`` class."""
    key = unique_column_name(documents, "row")
    duplicate_rows = stage_small(
        _assign_classes(documents, similarity, TILE_POINTS)
        .filter(F.col("class_size") > 1)
        .groupBy(
            F.col("row").alias(key), (F.col("row") == F.col("first.row")).alias("stays")
        )
        .count()
    )
    is_repeated_survivor = F.col("stays") & (F.col("count") > 1)
    keyed = documents.withColumn(key, _row_key())
    excluded_keys = Lookup(
        duplicate_rows.filter(~F.col("stays") | is_repeated_survivor).select(key),
        [key],
        stored=True,
    )
    repeated_keys = Lookup(
        duplicate_rows.filter(is_repeated_survivor).select(key), [key], stored=True
    )
    result = excluded_keys.attach(keyed, "anti", skewed=False)
    if repeated_keys.max_rows:
        result = result.union(
            repeated_keys.attach(keyed, "semi", skewed=False).dropDuplicates([key])
        )
    return result.drop(key)


def _row_key() -> Column:
    return row_digest("doc_id", F.md5(encode_utf8(F.col("text"))))


class _Corpus:
    """A corpus represented as points and prepared for similarity search.

    Attributes:
        texts: the ``doc_id`` and ``text`` of each ``row``.
        profiles: each row's ``point``, with the ``size`` and ``digest`` of its set.
        vectors: each point's ``size`` and ``counts``.
        sets: per ``digest``, its representative ``point``, ``first`` row and number of ``copies``.
        members: the cell assignments of the representative points.
        hot_cells: salts the skewed cells in joins.
    """

    def __init__(self, documents: DataFrame, similarity: SimilarityConfig):
        self.texts = documents.select(_row_key().alias("row"), "doc_id", "text")
        self.profiles = profiles = _build_profiles(self.texts, similarity)
        self.vectors = profiles.select("point", "size", "counts")
        sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
        self.sets = stage_small(
            profiles.groupBy("digest").agg(
                F.min("point").alias("point"),
                F.min(sort_key).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        duplicate_points = stage_small(
            profiles.select("point").join(self.sets, "point", "anti")
        )
        distinct_profiles = Lookup(duplicate_points, ["point"], stored=True).missing(
            profiles, skewed=False
        )
        point_anchors = distinct_profiles.select(
            "point", "size", F.posexplode("anchors").alias("before", "cell")
        )
        self.hot_cells = HotKeys(point_anchors, ["cell"])
        self.members = _assign_cells(point_anchors, self.hot_cells, similarity)


def _assign_classes(
    documents: DataFrame, similarity: SimilarityConfig, tile_points: int
) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``size``, with its class's size and ``first`` row."""
    corpus = _Corpus(documents, similarity)

    def find_links(blocks: DataFrame, one_partner: bool) -> DataFrame:
        candidates = bounded_pairs(blocks, similarity, one_partner)
        return verified_links(candidates, corpus.profiles, corpus.texts, similarity)

    initial_roots = connected_components(
        find_links(_split_hot_cells(corpus), one_partner=True)
    )
    remaining_blocks = _build_tile_pairs(
        corpus, _with_label(corpus.members, initial_roots), tile_points
    )
    roots = connected_components(
        initial_roots.union(find_links(remaining_blocks, one_partner=False))
    )

    labelled = _with_label(corpus.sets, roots)
    classes = stage_small(
        labelled.groupBy("label").agg(
            F.min("first").alias("first"), F.sum("copies").alias("class_size")
        )
    )
    classes_by_digest = salted_join(
        labelled.select("digest", "label"), classes, ["label"]
    )
    rows = corpus.profiles.select("digest", "row", "doc_id", "size")
    return salted_join(rows, classes_by_digest, ["digest"])


def _count_links(corpus: _Corpus, pairs: DataFrame) -> DataFrame:
    """Build ``JaccardJoin.members``, counting each row's links from the ``ends`` of each pair."""
    pair_row_count = F.col("ends")[0]["copies"] + F.col("ends")[1]["copies"]
    match_counts = (
        pairs.select(pair_row_count.alias("both"), F.inline("ends"))
        .groupBy("digest")
        .agg(F.sum(F.col("both") - F.col("copies")).alias("partners"))
    )
    counts_by_digest = corpus.sets.join(match_counts, "digest", "left").fillna(
        {"partners": 0}
    )
    rows = corpus.profiles.select("digest", "doc_id", "size")
    n_links = F.when(
        F.col("size") > 0, F.col("partners") + F.col("copies") - 1
    ).otherwise(0)
    return salted_join(rows, counts_by_digest, ["digest"]).select(
        "doc_id",
        F.col("size").cast("bigint").alias("n_shingles"),
        F.col("first.doc_id").alias("representative"),
        n_links.alias("n_links"),
    )


def _with_label(points: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = points.join(roots.withColumnRenamed("node", "point"), "point", "left")
    return with_roots.withColumn("label", F.coalesce("root", "point")).drop("root")


def _compute_frequency_levels(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Return, per hash slot, the log count of shingle repeats across distinct texts in a chunk.

    This keeps boilerplate from being chosen as an anchor. It does not affect which links are found.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch[0], _COUNTING_BYTES):
                hashes = np.sort(
                    np.concatenate([similarity.hashes(text) for text in set(chunk)])
                )
                repeats = frequency_slots(hashes[1:][hashes[1:] == hashes[:-1]])
                slots, counts = np.unique(repeats, return_counts=True)
                yield pa.record_batch([slots, counts], ["slot", "repeats"])

    slot_levels = (
        texts.select(encode_utf8(F.col("text")).alias("text"))
        .mapInArrow(count_repeats, "slot int, repeats bigint")
        .groupBy("slot")
        .agg(F.log2(F.sum("repeats") + 1).cast("tinyint").alias("level"))
        .toArrow()
    )
    levels = np.zeros(FREQUENCY_SLOTS, np.uint8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return levels


def _build_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's profile, assign it a unique ``point`` id and stage the result."""
    levels = texts.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(texts, similarity)
    )

    def profile_chunk(chunk: list[bytes]) -> list[tuple]:
        return [similarity.profile(text, levels.value) for text in chunk]

    fields = "size int, digest binary, counts binary, anchors array<bigint>"
    digest = F.when(F.col("size") > 0, F.col("digest")).otherwise(F.unhex("row"))
    profiles = annotate(texts, lambda: profile_chunk, fields).drop("text")
    return stage(
        profiles.withColumns(
            {"digest": digest, "point": F.monotonically_increasing_id()}
        )
    )


def _assign_cells(
    point_anchors: DataFrame, hot_cells: HotKeys, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per ``cell`` and ``point``, with the shingle count ``before`` that anchor.

    A pair is searched for in the cell of its first shared shingle, so earlier shingles cannot add
    to its overlap. ``can_be_smaller`` is true if enough remain to match a set of equal or greater
    size. When anchors have identical members, which is common for near-duplicates, only the first
    needs a cell. ``population`` is the number of points in the cell.
    """
    size = F.col("size").cast("bigint")
    percent = similarity.percent
    point_anchors = point_anchors.withColumn(
        "can_be_smaller",
        (size - F.col("before")) * (100 + percent) >= size * 2 * percent,
    )
    cells = (
        point_anchors.groupBy("cell")
        .agg(
            F.count("*").alias("population"),
            F.min("point").alias("lowest"),
            F.bit_xor(F.xxhash64("point")).alias("membership"),
            F.max("can_be_smaller").alias("viable"),
        )
        .filter((F.col("population") > 1) & F.col("viable"))
        .groupBy("population", "lowest", "membership")
        .agg(F.min("cell").alias("cell"))
    )
    members = hot_cells.join(point_anchors, cells)
    return stage(
        members.select("cell", "point", "before", "can_be_smaller", "population")
    )


def _tile_index(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("point", "cell"), num_tiles)


def _split_hot_cells(corpus: _Corpus) -> DataFrame:
    """Split hot cells into small tiles and replicate each cell's leader to all of its tiles.

    The leader is the member with the fewest shingles rarer than the anchor. Among near-duplicates,
    that is the least modified one.
    """
    hot_members = corpus.members.filter(F.col("population") > _CROWD)
    tiled = hot_members.withColumn(
        "low_tile", _tile_index(F.ceil(F.col("population") / _CROWD))
    )
    leaders = hot_members.groupBy("cell").agg(
        F.min(F.struct("before", "point")).alias("leader")
    )
    tiles = tiled.select("cell", "low_tile").distinct()
    replicated_leaders = corpus.hot_cells.join(tiles, stage_small(leaders)).select(
        *tiles.columns, "leader.*"
    )
    block_columns = {
        "high_tile": F.col("low_tile"),
        "label": F.col("point"),
        "side": F.col("point"),
    }
    return (
        tiled.select(replicated_leaders.columns)
        .union(replicated_leaders)
        .withColumns(block_columns)
        .join(corpus.vectors, "point")
    )


def _build_tile_pairs(
    corpus: _Corpus, members: DataFrame, tile_points: int
) -> DataFrame:
    """Replicate each cell's labelled ``members`` to every tile pair that may contain a new link.

    No comparison is needed within a class, or among members that can only be the larger set of a
    pair, such as pages from one template. In a cell too large for one tile, the largest of these
    groups is isolated in the last tiles. These are paired with the other tiles, never each other.
    """
    label = F.col("label")
    larger_only = F.when(~F.col("can_be_smaller"), _LARGER_ONLY)
    groups = F.array_compact(F.array(label, larger_only))
    largest_groups = stage_small(
        members.withColumn("label", F.explode(groups))
        .groupBy("cell", "population", "label")
        .count()
        .groupBy("cell", "population")
        .agg(
            F.max("count").alias("majority"),
            F.max_by("label", "count").alias("major_group"),
        )
        .filter(F.col("majority") < F.col("population"))
        .drop("population")
    )
    num_mixed_tiles = F.ceil((F.col("population") - F.col("majority")) / tile_points)
    is_split = F.col("population") > tile_points
    num_isolated_tiles = F.when(
        is_split, F.ceil(F.col("majority") / tile_points)
    ).otherwise(0)
    is_isolated = is_split & F.array_contains(groups, F.col("major_group"))
    tile = F.when(
        is_isolated, num_mixed_tiles + _tile_index(num_isolated_tiles)
    ).otherwise(_tile_index(num_mixed_tiles))
    num_partner_tiles = F.when(is_isolated, num_mixed_tiles).otherwise(
        num_mixed_tiles + num_isolated_tiles
    )

    points = corpus.hot_cells.join(members, largest_groups).join(
        corpus.vectors, "point"
    )
    points = points.withColumn("tile", tile)
    paired = points.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partner_tiles - 1))
    )
    is_same_tile = F.col("tile") == F.col("partner")
    return paired.withColumns(
        {
            "low_tile": F.least("tile", "partner"),
            "high_tile": F.greatest("tile", "partner"),
            "side": F.when(is_same_tile, F.col("point")).otherwise(F.col("tile")),
        }
    )
