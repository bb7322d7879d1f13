"""Top-k unseen items per reader, without a cross join of readers and items.

If a reader has seen n items, their top k unseen items lie within the first k + n ranks. Only seen
items within that depth are collected, in fixed-size pages of ranks, and the results come from the
remaining ranks. This is exact, and the cost scales with readers plus seen items, not their product.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import Order, top_k
from crossgrain.sources.scratch import measure, stage

# Ranks per page. Bounds array size regardless of how many items a reader has seen.
_PAGE_PLACES = 4096


def top_k_unseen(
    readers: DataFrame,
    offers: DataFrame,
    seen: DataFrame,
    k: int,
    order: Order,
    reader: str,
    item: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each reader's top ``k`` unseen items from ``offers``, ranked by ``order``.

    Args:
        readers: one row per ``reader``, with the ``by`` columns that identify their candidate list.
        offers: the candidate items, with one row per list and ``item``.
        seen: pairs of ``reader`` and ``item``; duplicates are allowed.

    Returns the columns of ``readers`` and ``offers``, and a 1-based ``position``.
    """
    rank, depth = F.col("_place"), F.col("_depth")
    search_depths = seen.groupBy(reader).agg((F.count("*") + k).alias("_depth"))
    readers = stage(readers.join(search_depths, reader, "left").fillna({"_depth": k}))
    stats = measure(readers, readers=F.count("*"), deepest=F.max(depth))
    candidates = top_k(offers, stats.deepest or k, order, by).withColumnRenamed(
        "position", "_place"
    )
    candidate_lookup = Lookup(candidates, [*by, "_place"])
    readers = readers.withColumn(
        "_depth", F.least(depth, F.lit(max(candidate_lookup.max_rows, 1)))
    )

    item_lookup = Lookup(
        candidate_lookup.table.select(item).distinct(),
        [item],
        candidate_lookup.max_rows,
        stored=True,
    )
    depth_lookup = Lookup(
        readers.select(reader, *by, depth), [reader], stats.readers, stored=True
    )
    rank_lookup = Lookup(
        candidate_lookup.table.select(*by, item, rank),
        [*by, item],
        candidate_lookup.max_rows,
        stored=True,
    )
    seen_ranks = rank_lookup.attach(
        depth_lookup.attach(item_lookup.narrow(seen.select(reader, item)))
    )
    unseen_ranks = _find_unseen_positions(
        readers, seen_ranks.filter(rank <= depth), k, reader
    )
    return candidate_lookup.attach(unseen_ranks).drop("_place")


def _find_unseen_positions(
    readers: DataFrame, seen_ranks: DataFrame, k: int, reader: str
) -> DataFrame:
    """Return each reader's first ``k`` ranks, up to ``_depth``, that are not in ``seen_ranks``."""
    rank = F.col("_place")
    depth = F.col("_depth")
    page = F.col("_page")
    seen_by_page = seen_ranks.groupBy(
        reader, (rank - (rank - 1) % _PAGE_PLACES).alias("_page")
    ).agg(F.collect_set(rank).alias("_taken"))
    page_ranks = F.sequence(page, F.least(page + (_PAGE_PLACES - 1), depth))
    unseen_ranks = F.slice(
        F.array_except(page_ranks, F.coalesce("_taken", F.array())), 1, k
    )
    cumulative_unseen = F.sum(F.size("_free")).over(
        Window.partitionBy(reader).orderBy(page)
    )
    return (
        readers.withColumn(
            "_page", F.explode(F.sequence(F.lit(1), depth, F.lit(_PAGE_PLACES)))
        )
        .join(seen_by_page, [reader, "_page"], "left")
        .select(*readers.columns, page, unseen_ranks.alias("_free"))
        .withColumn("_before", cumulative_unseen - F.size("_free"))
        .select(
            *readers.columns, "_before", F.posexplode("_free").alias("_index", "_place")
        )
        .withColumn("position", (F.col("_before") + F.col("_index") + 1).cast("int"))
        .filter(F.col("position") <= k)
        .drop("_depth", "_before", "_index")
    )
