"""The contrarian report, its variants, and its diagnostic views."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import top_k
from crossgrain.operators.sets import relational_divide_totals, exclude_top_k
from crossgrain.plans.contrarians import (
    contrarians,
    select_contrarians,
    get_user_ratings,
    users_rating_all,
)
from crossgrain.plans.favourites import cohort_favourites
from crossgrain.plans.inputs import (
    prepare_catalogue,
    filter_dated_ratings,
    is_valid_rating,
)
from crossgrain.plans.movies import get_ranking_order, select_top_movies_per_group
from crossgrain.plans.support import (
    PROVEN,
    CandidateRaterCounter,
    prefilter_movies,
    settle_doubts,
    supported_movies,
)
from crossgrain.settings import (
    DEFAULT_SETTINGS,
    LEGACY_RULES,
    STANDARD_RULES,
    ReportSettings,
)
from crossgrain.sources.scratch import checkpoint, measure, stage

REPORT_COLUMNS = ["user_id", "title", "release_year", "review_date"]


def build_contrarian_report(
    ratings: DataFrame,
    movies: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each contrarian's favourite movie, overall or grouped by the ``by`` columns.

    The full ratings table is never shuffled. One full scan computes per-movie totals. Two more
    filter on a few ids (candidate movies, then contrarians) and use data skipping where possible.
    """
    users = contrarians(ratings, movies, settings, by)
    user_ratings = get_user_ratings(
        ratings, users, None if by else settings.user_count, by
    )
    return cohort_favourites(user_ratings, movies, settings.rules, by).select(
        *by, *REPORT_COLUMNS
    )


def report_per_year(
    ratings: DataFrame, movies: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one report per calendar year of reviews, sharing the scans across years."""
    ratings_with_year = filter_dated_ratings(ratings).withColumn(
        "review_year", F.year("review_date")
    )
    return build_contrarian_report(
        ratings_with_year, movies, settings, by=["review_year"]
    )


def validate_runs(runs: DataFrame) -> DataFrame:
    """Fill null run parameters with their defaults and add a ``reason`` for invalid runs."""
    defaults = {
        name: getattr(DEFAULT_SETTINGS, name)
        for name in runs.columns
        if name != "run_id"
    }
    reason = F.when(F.col("movie_count") < 1, "movie_count_below_1").when(
        F.col("user_count") < 1, "user_count_below_1"
    )
    return runs.fillna(defaults).withColumn("reason", reason)


def report_sweep(ratings: DataFrame, movies: DataFrame, runs: DataFrame) -> DataFrame:
    """Build a report for every valid run, keyed by ``run_id``, using the scans of a single report.

    Runs with the same ``min_raters`` share a movie ranking, and those that also have the same
    ``movie_count`` share a user ranking; each run takes the top rows it needs. A user's
    favourite is the same in all runs.
    """
    runs = validate_runs(runs).filter(F.col("reason").isNull()).drop("reason")
    run_stats = measure(
        runs,
        thresholds=F.collect_set("min_raters"),
        movie_count=F.coalesce(F.max("movie_count"), F.lit(1)),
        user_count=F.coalesce(F.max("user_count"), F.lit(1)),
    )
    max_settings = ReportSettings(
        movie_count=run_stats.movie_count, user_count=run_stats.user_count
    )
    top_list_keys = ["min_raters", "movie_count"]
    candidates = prefilter_movies(ratings, run_stats.thresholds)
    rater_counter = CandidateRaterCounter()
    top_movies = (
        select_top_movies_per_group(
            candidates,
            ratings,
            movies,
            max_settings,
            rater_counter.confirm,
            by=["min_raters"],
        )
        .join(runs.select(top_list_keys).distinct(), "min_raters")
        .filter(F.col("position") <= F.col("movie_count"))
        .select(*top_list_keys, "movie_id")
    )
    eligible_users = relational_divide_totals(
        rater_counter.per_user,
        Lookup(top_movies, ["movie_id"]),
        "user_id",
        top_list_keys,
    )
    run_users = checkpoint(
        select_contrarians(
            eligible_users.withColumnRenamed("mean", "top_mean"),
            max_settings,
            top_list_keys,
        )
        .join(runs, top_list_keys)
        .filter(F.col("position") <= F.col("user_count"))
        .select("run_id", "user_id")
    )
    favourites = cohort_favourites(
        get_user_ratings(ratings, run_users, run_users.count()), movies
    )
    return run_users.join(favourites, "user_id").select("run_id", *REPORT_COLUMNS)


def get_ranked_below_cutoff(
    ratings: DataFrame, movies: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the movies and users ranked below the cutoff, flagging those excluded by a tie-break."""
    supported = supported_movies(ratings, settings.min_raters, settings.rules)
    ranked_movies = checkpoint(supported.join(prepare_catalogue(movies), "movie_id"))
    top_movies = top_k(
        ranked_movies, settings.movie_count, get_ranking_order(settings.rules)
    )
    eligible_users = checkpoint(users_rating_all(ratings, top_movies, settings))
    selected_users = select_contrarians(eligible_users, settings)

    def get_excluded(
        kind: str, candidates: DataFrame, selected: DataFrame, mean_col: str, k: int
    ) -> DataFrame:
        return exclude_top_k(candidates, selected, f"{kind}_id", mean_col, k).select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("member_id"),
            F.col(mean_col).alias("mean_rating"),
            "lost_on_tie",
        )

    return get_excluded(
        "movie", ranked_movies, top_movies, "mean_rating", settings.movie_count
    ).unionByName(
        get_excluded(
            "user", eligible_users, selected_users, "top_mean", settings.user_count
        )
    )


def build_report_funnel(
    ratings: DataFrame, movies: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows, movies or users remaining at each ``stage`` of the report."""
    movie_count = settings.movie_count
    order = get_ranking_order(settings.rules)
    totals = checkpoint(
        prefilter_movies(ratings, sorted({0, settings.min_raters}), settings.rules)
    )
    candidates = totals.filter(F.col("min_raters") == settings.min_raters)
    # One scan fetches the ratings for both the exact rater counts and any resulting top list.
    top_confirmed = top_k(
        candidates.filter(PROVEN).join(prepare_catalogue(movies), "movie_id"),
        movie_count,
        order,
    )
    required_ids = (
        candidates.filter(~F.col(PROVEN))
        .select("movie_id")
        .union(top_confirmed.select("movie_id"))
    )
    candidate_ratings = stage(
        Lookup(required_ids, ["movie_id"]).matching(ratings.drop("review_date"))
    )
    supported = checkpoint(settle_doubts(candidates, candidate_ratings))
    ranked_movies = supported.join(prepare_catalogue(movies), "movie_id")
    top_movies = checkpoint(top_k(ranked_movies, movie_count, order))
    eligible_users = checkpoint(
        users_rating_all(candidate_ratings, top_movies, settings)
    )
    selected_users = select_contrarians(eligible_users, settings)
    cohort_ratings = get_user_ratings(ratings, selected_users, settings.user_count)
    stages = {
        "rated_movies": totals.filter(F.col("min_raters") == 0),
        "supported_movies": supported,
        "ranked_movies": ranked_movies,
        "top_movies": top_movies,
        "rated_all_top": eligible_users,
        "contrarians": selected_users,
        "report_rows": cohort_favourites(cohort_ratings, movies, settings.rules),
    }
    input_counts = (
        ratings.groupBy("user_id")
        .agg(F.count("*").alias("rows"), F.count_if(is_valid_rating()).alias("counted"))
        .agg(
            F.sum("rows").alias("input_rows"),
            F.sum("counted").alias("counted_rows"),
            F.count_if(F.col("counted") > 0).alias("raters"),
        )
        .fillna(0)
        .unpivot([], None, "stage", "total")
    )
    totals = (
        df.agg(F.lit(stage_name), F.count("*")) for stage_name, df in stages.items()
    )
    return reduce(DataFrame.union, totals, input_counts)


def compare_report_rules(
    ratings: DataFrame, movies: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each reported user's result under the legacy and standard rules.

    ``change`` is ``added``, ``dropped``, ``other_favourite`` or ``same``, relative to legacy.
    """
    legacy, standard = (
        build_contrarian_report(ratings, movies, replace(settings, rules=rules)).select(
            "user_id", F.struct("title", "release_year", "review_date").alias(name)
        )
        for name, rules in (("legacy", LEGACY_RULES), ("standard", STANDARD_RULES))
    )
    change = (
        F.when(F.col("legacy").isNull(), "added")
        .when(F.col("standard").isNull(), "dropped")
        .when(F.col("legacy") == F.col("standard"), "same")
        .otherwise("other_favourite")
    )
    return legacy.join(standard, "user_id", "full").select(
        "user_id",
        change.alias("change"),
        F.col("legacy.title").alias("legacy_title"),
        F.col("standard.title").alias("standard_title"),
    )
