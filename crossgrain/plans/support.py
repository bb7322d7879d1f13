"""Minimum-support filtering: find the movies with enough raters to be ranked.

Counting the distinct raters of every movie shuffles the whole ratings table. Most analyses only
need to know whether there are at least ``min_raters``, which can nearly always be decided before
that shuffle: the row count is an upper bound, and a small bitmap gives a lower bound. An exact
distinct count runs only where the bounds are inconclusive, so the result stays exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.functions.aggregates import (
    MAX_DISTINCT_LOWER_BOUND,
    distinct_lower_bound,
)
from crossgrain.operators.lookup import Lookup
from crossgrain.operators.sets import item_totals
from crossgrain.plans.inputs import counted
from crossgrain.settings import DEFAULT_SETTINGS, STANDARD_RULES, Rules
from crossgrain.sources.scratch import checkpoint, stage

# Flag column set by ``prefilter_movies`` for movies guaranteed to have enough raters.
PROVEN = "_proven"


def compute_movie_support(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rating_rows``, distinct ``raters`` and ``mean_rating`` for every rated movie."""
    return (
        counted(ratings)
        .groupBy(*by, "movie_id")
        .agg(
            F.count("*").alias("rating_rows"),
            F.count_distinct("user_id").alias("raters"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def filter_movies_by_min_support(
    ratings: DataFrame, min_raters: int = DEFAULT_SETTINGS.min_raters
) -> DataFrame:
    """Return movies with at least ``min_raters`` rows, flagging those with enough distinct raters."""
    has_enough_raters = (F.col("raters") >= min_raters).alias("enough_raters")
    supported = compute_movie_support(ratings).filter(
        F.col("rating_rows") >= min_raters
    )
    return supported.select("movie_id", "rating_rows", "raters", has_enough_raters)


def supported_movies(
    ratings: DataFrame,
    min_raters: int = DEFAULT_SETTINGS.min_raters,
    rules: Rules = STANDARD_RULES,
    **extra_aggs: Column,
) -> DataFrame:
    """Return exactly the movies with at least ``min_raters`` distinct raters, with ``mean_rating``.

    ``extra_aggs`` adds named per-movie aggregates, computed in the same scan.
    """
    screened = checkpoint(prefilter_movies(ratings, [min_raters], rules, **extra_aggs))
    return settle_doubts(screened, ratings).select(
        "movie_id", "mean_rating", *extra_aggs
    )


def prefilter_movies(
    ratings: DataFrame,
    thresholds: Sequence[int],
    rules: Rules = STANDARD_RULES,
    by: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per movie and threshold (``min_raters``) that the movie's row count meets.

    Each row has the ``mean_rating`` and a ``PROVEN`` flag, true if enough raters are guaranteed.
    """
    row_count = F.count("*")
    max_threshold = max(
        (r for r in thresholds if r <= MAX_DISTINCT_LOWER_BOUND),
        default=MAX_DISTINCT_LOWER_BOUND,
    )
    lower_bound = (
        row_count
        if rules.support_counts_rows
        else distinct_lower_bound("user_id", max_threshold)
    )
    aggs = {
        "mean_rating": F.avg("rating"),
        "_rows": row_count,
        "_certain": lower_bound,
        **extra_aggs,
    }
    return (
        counted(ratings)
        .groupBy(*by, "movie_id")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .withColumn(
            "min_raters", F.explode(F.lit(list(thresholds)).cast("array<bigint>"))
        )
        .filter(F.col("_rows") >= F.col("min_raters"))
        .withColumn(PROVEN, F.col("_certain") >= F.col("min_raters"))
        .drop("_rows", "_certain")
    )


def settle_doubts(
    screened: DataFrame,
    ratings: DataFrame,
    by: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Keep the ``PROVEN`` movies and any others whose exact rater count meets the threshold.

    ``screened`` is a checkpoint of at most ``max_rows`` rows from ``prefilter_movies``.
    """
    keys = [*by, "movie_id"]
    unconfirmed = Lookup(
        screened.filter(~F.col(PROVEN)).select(keys), keys, max_rows, stored=True
    )
    if unconfirmed.max_rows == 0 or unconfirmed.few_ids == []:
        return screened.drop(PROVEN)
    rater_counts = compute_movie_support(unconfirmed.narrow(ratings), by).select(
        *keys, "raters"
    )
    return (
        screened.join(rater_counts, keys, "left")
        .filter(_has_enough_raters())
        .drop(PROVEN, "raters")
    )


def count_raters(
    screened: DataFrame,
    ratings: DataFrame,
    by: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Filter like ``settle_doubts``, but return exact ``raters``, even for ``PROVEN`` movies."""
    keys = [*by, "movie_id"]
    candidates = Lookup(screened.select(keys), keys, max_rows, stored=True)
    rater_counts = compute_movie_support(candidates.narrow(ratings), by).select(
        *keys, "raters"
    )
    return screened.join(rater_counts, keys).filter(_has_enough_raters()).drop(PROVEN)


class CandidateRaterCounter:
    """Counts raters from per-user totals for each candidate movie, retained as ``per_user``."""

    per_user: DataFrame

    def confirm(
        self,
        screened: DataFrame,
        ratings: DataFrame,
        by: Sequence[str],
        max_rows: int | None,
    ) -> DataFrame:
        """Count and filter like ``count_raters``, staging the per-user totals in ``per_user``."""
        keys = [*by, "movie_id"]
        candidate_ratings = Lookup(
            screened.select(keys), keys, max_rows, stored=True
        ).narrow(counted(ratings))
        self.per_user = stage(
            item_totals(candidate_ratings, [*keys, "user_id"], "rating")
        )
        rater_counts = self.per_user.groupBy(keys).agg(F.count("*").alias("raters"))
        return (
            screened.join(rater_counts, keys).filter(_has_enough_raters()).drop(PROVEN)
        )


def _has_enough_raters() -> Column:
    return F.col(PROVEN) | (F.col("raters") >= F.col("min_raters"))
