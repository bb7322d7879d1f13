"""Cheap estimates from mergeable sketches, for tuning ``min_raters`` and monitoring activity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.plans.inputs import counted, filter_dated_ratings
from crossgrain.plans.support import compute_movie_support
from crossgrain.settings import DEFAULT_SETTINGS

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# HyperLogLog precision (log2 of the register count): standard errors of about 1.6% and 0.6%.
_MOVIE_SKETCH_BITS = 12
_MONTH_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def approx_movie_support(
    ratings: DataFrame, min_raters: int = DEFAULT_SETTINGS.min_raters
) -> DataFrame:
    """Compute each movie's exact row count and approximate distinct raters in one aggregation."""
    approx_raters = F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", _MOVIE_SKETCH_BITS)
    )
    row_count = F.count("*")
    return (
        counted(ratings)
        .groupBy("movie_id")
        .agg(
            row_count.alias("rating_rows"),
            F.least(approx_raters, row_count).alias("approx_raters"),
        )
        .withColumn("enough_raters", F.col("approx_raters") >= min_raters)
    )


def approx_most_rated_movies(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every movie with at least ``min_share`` of all ratings, and none with under half that.

    A frequent-items sketch tracking n items has an error below 3 / n of the row count for any
    distribution. It is sized to keep the error below ``min_share`` / 8, and the threshold is
    midway between the two shares. Only one sketch per task is shuffled.
    """
    k = round(2 / min_share)
    max_items_tracked = round(24 / min_share)
    sketch = F.call_function(
        "approx_top_k", F.col("movie_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        counted(ratings)
        .agg(sketch.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent").alias("movie_id", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def approx_threshold_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of rater count and mean per movie, and row count and mean per user."""
    movie_stats = compute_movie_support(ratings).select(
        F.col("raters").alias("movie_raters"), F.col("mean_rating").alias("movie_mean")
    )
    user_stats = (
        counted(ratings)
        .groupBy("user_id")
        .agg(F.count("*").alias("user_rows"), F.avg("rating").alias("user_mean"))
        .drop("user_id")
    )
    metrics = movie_stats.unpivot([], None, "measure", "value").union(
        user_stats.unpivot([], None, "measure", "value")
    )
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        metrics.groupBy("measure")
        .agg(estimates.alias("estimate"), F.count("*").alias("population"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("measure", F.inline(F.arrays_zip("pct", "estimate")), "population")
    )


def approx_active_raters(ratings: DataFrame) -> DataFrame:
    """Estimate monthly, trailing twelve-month and cumulative distinct raters.

    Ratings are aggregated into one sketch per calendar month, which the windows then merge.
    """
    monthly_sketches = (
        filter_dated_ratings(ratings)
        .groupBy(F.trunc("review_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("rating_rows"),
            F.hll_sketch_agg("user_id", _MONTH_SKETCH_BITS).alias("raters"),
        )
    )
    month_window = Window.orderBy(F.year("month_start") * 12 + F.month("month_start"))

    def estimate_raters_since(month_offset: int) -> Column:
        merged = F.hll_union_agg("raters").over(
            month_window.rangeBetween(month_offset, Window.currentRow)
        )
        return F.hll_sketch_estimate(merged)

    return monthly_sketches.select(
        "month_start",
        "rating_rows",
        F.hll_sketch_estimate("raters").alias("month_raters"),
        estimate_raters_since(-11).alias("year_raters"),
        estimate_raters_since(Window.unboundedPreceding).alias("raters_so_far"),
    )
