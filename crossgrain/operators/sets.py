"""Set operators with no built-in Spark equivalent."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrain.operators.lookup import Lookup

# Maximum number of required items to check in a single aggregation, with one flag per item.
_FLAGGED_ITEMS = 32


def relational_divide(
    facts: DataFrame,
    required: DataFrame,
    member: str,
    item: str,
    measure: str,
    by: Sequence[str] = (),
    count_repeats: bool = False,
    max_required: int | None = None,
) -> DataFrame:
    """Find the members that have a row for every required item (relational division).

    Returns ``by``, ``member``, and the count (``rows``) and mean ``measure`` (``mean``) of the
    member's rows for required items. An empty required set matches no members.

    Args:
        required: the required sets, with one row per set and ``item``.
        by: the columns that identify a required set. Any that also appear in ``facts`` become
            join keys, restricting each set to its own fact rows.
        count_repeats: count rows instead of distinct items, so a duplicate offsets a missing item.
        max_required: an upper bound on the row count of ``required``, if known.
    """
    keys = [*(column for column in by if column in facts.columns), item]
    required_lookup = Lookup(required.select(*by, item), keys, max_required)
    matched = required_lookup.matching(facts.select(*keys, member, measure))
    if (
        not by
        and required_lookup.few_ids is not None
        and len(required_lookup.few_ids) <= _FLAGGED_ITEMS
    ):
        flags = (F.bool_or(F.col(item) == key) for key in required_lookup.few_ids)
        has_all = reduce(operator.and_, flags, F.lit(True))
        is_complete = (
            F.count("*") >= len(required_lookup.few_ids) if count_repeats else has_all
        )
        totals = matched.groupBy(member).agg(
            F.count("*").alias("rows"),
            F.avg(measure).alias("mean"),
            is_complete.alias("_covers"),
        )
        return totals.filter("_covers").drop("_covers")
    per_item = item_totals(matched, [*keys, member], measure)
    return relational_divide_totals(
        per_item, required_lookup, member, by, count_repeats
    )


def item_totals(facts: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Aggregate facts to one row per item and member, as input to ``relational_divide_totals``."""
    return facts.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.sum(measure).alias("_sum")
    )


def relational_divide_totals(
    per_item: DataFrame,
    wanted: Lookup,
    member: str,
    by: Sequence[str],
    count_repeats: bool = False,
) -> DataFrame:
    """Apply relational division to facts pre-aggregated by ``item_totals``."""
    if by and wanted.is_small and not set(by) & set(wanted.on):
        # Each member has few rows here, so repartition before the join fans them out to every set.
        per_item = wanted.matching(per_item).repartition(member)
    totals = (
        wanted.attach(per_item)
        .groupBy(*by, member)
        .agg(
            F.sum("_rows").alias("rows"),
            (F.sum("_sum") / F.sum("_rows")).alias("mean"),
            (F.sum("_rows") if count_repeats else F.count("*")).alias("_covered"),
        )
    )
    required_counts = wanted.table.groupBy(*by).agg(F.count("*").alias("_needed"))
    if by:
        totals = Lookup(required_counts, by, wanted.max_rows).attach(totals)
    else:
        totals = totals.withColumn("_needed", required_counts.scalar())
    return totals.filter(F.col("_covered") >= F.col("_needed")).select(
        *by, member, "rows", "mean"
    )


def exclude_top_k(
    ranked: DataFrame,
    top_rows: DataFrame,
    key: str,
    score: str,
    max_top_rows: int | None = None,
) -> DataFrame:
    """Return the ranked rows that are not in the top-k result ``top_rows``.

    ``lost_on_tie`` flags rows whose ``score`` equals that of the last top-k row.
    """
    cutoff_score = top_rows.agg(F.max_by(score, "position")).scalar()
    remaining = Lookup(top_rows.select(key), [key], max_top_rows).missing(
        ranked, skewed=False
    )
    return remaining.withColumn("lost_on_tie", F.col(score) == cutoff_score)
