"""Monthly trends in movie rankings and ratings.

Ratings are pre-aggregated by movie and month before running totals are computed, so each window
partition holds at most one row per calendar month, however popular a movie is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.operators.grouping import sum_groups
from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import top_k
from crossgrain.plans.inputs import (
    USER_MOVIE_KEYS,
    prepare_catalogue,
    filter_dated_ratings,
)
from crossgrain.plans.movies import get_ranking_order
from crossgrain.session import estimate_task_count
from crossgrain.settings import DEFAULT_SETTINGS
from crossgrain.sources.scratch import measure, stage

# Variance introduced by rounding to whole stars, which applies even when all raters agree.
_ROUNDING_VARIANCE = 1 / 12


def top_movies_by_month(
    ratings: DataFrame,
    movies: DataFrame,
    min_raters: int = DEFAULT_SETTINGS.min_raters,
    movie_count: int = DEFAULT_SETTINGS.movie_count,
) -> DataFrame:
    """Return the top movies as of the end of each month with ratings; ``is_new`` flags new entries."""
    increments = stage(_compute_monthly_increments(ratings))
    months = increments.select("month_start").distinct()
    calendar = Lookup(
        months.withColumn("step", F.row_number().over(Window.orderBy("month_start"))),
        ["month_start"],
    )
    movie_window = Window.partitionBy("movie_id").orderBy("step")
    last_step = calendar.table.agg(F.max("step")).scalar()
    # Size partitions for the worst case, where every movie explodes to one row per month.
    rated_movie_count = measure(
        increments, movies=F.approx_count_distinct("movie_id")
    ).movies
    monthly_snapshots = (
        calendar.attach(increments)
        .repartition(
            estimate_task_count(
                ratings.sparkSession, rated_movie_count * calendar.max_rows
            ),
            "movie_id",
        )
        .select(
            "movie_id",
            F.sum("new_raters").over(movie_window).alias("raters"),
            (
                F.sum("stars").over(movie_window) / F.sum("rows").over(movie_window)
            ).alias("mean_rating"),
            F.col("step").alias("since"),
            (F.lead("step").over(movie_window) - 1).alias("until"),
        )
        .filter(F.col("raters") >= min_raters)
        .withColumn("until", F.coalesce("until", last_step))
        .join(prepare_catalogue(movies), "movie_id")
        .withColumn("step", F.explode(F.sequence("since", "until")))
    )
    in_previous_top = F.lag("step").over(movie_window).eqNullSafe(F.col("step") - 1)
    return (
        top_k(monthly_snapshots, movie_count, get_ranking_order(), ["step"])
        .withColumn("is_new", ~in_previous_top)
        .join(calendar.table, "step")
        .select(
            "month_start", "position", "movie_id", "raters", "mean_rating", "is_new"
        )
    )


def compute_rating_shifts(
    ratings: DataFrame, min_rows: int = 10, min_earlier_rows: int = 50
) -> DataFrame:
    """Compare each movie's monthly mean rating with the mean of all its earlier ratings.

    ``shift`` is the difference in standard errors (a z-score). An absolute value above 3 is rarely
    due to chance; it can indicate rating manipulation or a file delivered under the wrong id.
    Every month with earlier ratings has a row. ``thin_evidence`` flags small samples, whose
    standard error is only approximate: fewer than ``min_rows`` ratings in the month or fewer
    than ``min_earlier_rows`` before it.
    """
    earlier_window = (
        Window.partitionBy("movie_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_rows = F.sum("rating_rows").over(earlier_window)
    monthly_stats = (
        _with_month_start(ratings)
        .groupBy("movie_id", "month_start")
        .agg(
            F.count("*").alias("rating_rows"),
            F.sum("rating").alias("stars"),
            F.sum(F.col("rating") ** 2).alias("squares"),
        )
        .withColumns(
            {
                "mean_rating": F.col("stars") / F.col("rating_rows"),
                "earlier_rows": earlier_rows,
                "earlier_mean": F.sum("stars").over(earlier_window) / earlier_rows,
                "earlier_square": F.sum("squares").over(earlier_window) / earlier_rows,
            }
        )
        .filter(F.col("earlier_rows") > 0)
    )
    variance = F.col("earlier_square") - F.col("earlier_mean") ** 2
    sample_size_factor = 1 / F.col("rating_rows") + 1 / F.col("earlier_rows")
    standard_error = F.sqrt(
        F.greatest(variance, F.lit(_ROUNDING_VARIANCE)) * sample_size_factor
    )
    z_score = ((F.col("mean_rating") - F.col("earlier_mean")) / standard_error).alias(
        "shift"
    )
    is_small_sample = (F.col("rating_rows") < min_rows) | (
        F.col("earlier_rows") < min_earlier_rows
    )
    stat_cols = ["rating_rows", "mean_rating", "earlier_rows", "earlier_mean"]
    return monthly_stats.select(
        "movie_id",
        "month_start",
        *stat_cols,
        z_score,
        is_small_sample.alias("thin_evidence")
    )


def _with_month_start(ratings: DataFrame) -> DataFrame:
    return filter_dated_ratings(ratings).withColumn(
        "month_start", F.trunc("review_date", "month")
    )


def _compute_monthly_increments(ratings: DataFrame) -> DataFrame:
    """Aggregate ``rows``, ``stars`` and first-time ``new_raters`` by movie and month."""
    keys = ["movie_id", "month_start"]
    sum_cols = ["rows", "stars"]
    monthly_ratings = _with_month_start(ratings).select(
        *keys, "user_id", F.lit(1).alias("rows"), F.col("rating").alias("stars")
    )
    is_first_month = (
        F.row_number().over(Window.partitionBy(USER_MOVIE_KEYS).orderBy("month_start"))
        == 1
    )
    per_rater = sum_groups(monthly_ratings, USER_MOVIE_KEYS, sum_cols).withColumn(
        "new_raters", is_first_month.cast("int")
    )
    return sum_groups(
        per_rater.drop("user_id"),
        keys,
        [*sum_cols, "new_raters"],
        sized_like=monthly_ratings,
    )
