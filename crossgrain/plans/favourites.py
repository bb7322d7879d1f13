"""Select each user's favourite movie.

A user's candidates are their highest-rated rows whose movie is in the catalogue. Movies missing
from the catalogue still count towards the highest rating, so a user may have no favourite.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.operators.grouping import fold_groups, sum_groups
from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import first_per_group, top_k
from crossgrain.plans.inputs import (
    USER_MOVIE_KEYS,
    prepare_catalogue,
    counted,
    with_titles,
)
from crossgrain.plans.movies import tiebreak_order
from crossgrain.settings import STANDARD_RULES, Rules

FAVOURITE_COLUMNS = [
    "user_id",
    "movie_id",
    "rating",
    "review_date",
    "title",
    "release_year",
]


def user_favourites(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one favourite per user with a candidate, breaking ties by latest release, then title."""
    return _latest_candidate(with_titles(counted(ratings), movies, "left"))


def cohort_favourites(
    ratings: DataFrame,
    movies: DataFrame,
    rules: Rules = STANDARD_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the favourites of a small cohort from its ratings, per ``by`` group.

    After deduplication a movie has at most a few rows per member, so there are no hot keys and
    the catalogue join needs neither a size check nor salting.
    """
    deduplicated = (
        counted(ratings)
        .groupBy(*by, *USER_MOVIE_KEYS, "rating")
        .agg(F.count("*").alias("copies"), F.min("review_date").alias("review_date"))
        .join(prepare_catalogue(movies), "movie_id", "left")
    )
    if rules.title_ties_span_years:
        return _sole_latest_or_first_title(deduplicated, by)
    return _latest_candidate(deduplicated, by)


def get_top_rated_rows(ratings: DataFrame, max_users: int | None = None) -> DataFrame:
    """Return each user's highest-rated valid rows, assuming at most ``max_users`` users."""
    valid_ratings = counted(ratings)
    max_ratings = valid_ratings.groupBy("user_id").agg(F.max("rating").alias("rating"))
    return Lookup(max_ratings, ["user_id", "rating"], max_users).matching(valid_ratings)


def favourite_candidates(
    ratings: DataFrame, movies: DataFrame, max_users: int | None = None
) -> DataFrame:
    """Return all candidate rows for every user, including duplicates."""
    return with_titles(get_top_rated_rows(ratings, max_users), movies).select(
        FAVOURITE_COLUMNS
    )


def classify_ties(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Classify each user's favourite as ``unique``, or a tie broken ``by_year`` or ``by_title``."""
    year_lookup = Lookup(
        prepare_catalogue(movies).drop("title"), ["movie_id"], stored=True
    )
    valid_ratings = counted(ratings).select(
        *USER_MOVIE_KEYS, "rating", F.lit(1).alias("copies")
    )
    with_years = year_lookup.attach(valid_ratings, "left").drop("movie_id")
    per_year = sum_groups(with_years, ["user_id"], ["copies"], sized_like=valid_ratings)
    tie_kind = (
        F.when(F.col("candidates") == 1, "unique")
        .when(F.col("latest_year_candidates") == 1, "by_year")
        .otherwise("by_title")
    )
    return (
        _candidate_years(per_year)
        .groupBy("user_id")
        .agg(
            F.sum("copies").alias("candidates"),
            F.max("release_year").alias("latest_year"),
            F.max_by("copies", "release_year").alias("latest_year_candidates"),
        )
        .withColumn("tie_kind", tie_kind)
    )


def top_movies_per_user(
    ratings: DataFrame, movies: DataFrame, movie_count: int = 3
) -> DataFrame:
    """Return each user's top catalogue movies, counting each movie once at its highest rating."""
    order = [F.desc("rating"), *tiebreak_order()]

    def select_top_movies(df: DataFrame, by: list[str]) -> DataFrame:
        per_movie = df.groupBy(*by, "movie_id", "title", "release_year")
        return top_k(
            per_movie.agg(F.max("rating").alias("rating")), movie_count, order, by
        )

    valid_ratings = counted(ratings).select(*USER_MOVIE_KEYS, "rating")
    ranked = fold_groups(
        with_titles(valid_ratings, movies),
        ["user_id"],
        select_top_movies,
        sized_like=valid_ratings,
    )
    return ranked.select(
        "user_id", "position", "movie_id", "title", "release_year", "rating"
    )


def _latest_candidate(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    # Uncatalogued movies have a null year and lose ties, so one ranks first only if there is no candidate.
    order = [F.desc("rating"), *tiebreak_order(), F.asc_nulls_last("review_date")]
    top_rows = first_per_group(ratings, order, [*by, "user_id"])
    return top_rows.filter(F.col("release_year").isNotNull()).select(
        *by, *FAVOURITE_COLUMNS
    )


def _sole_latest_or_first_title(ratings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the latest year's candidate if unique, otherwise the first title across all years."""
    is_undated = F.col("review_date").isNull().alias("undated")
    candidate = F.struct(
        "title", "movie_id", is_undated, "review_date", "rating", "release_year"
    )
    per_year = ratings.groupBy(*by, "user_id", "rating", "release_year").agg(
        F.sum("copies").alias("copies"), F.min(candidate).alias("choice")
    )
    favourite = F.when(
        F.max_by("copies", "release_year") == 1, F.max_by("choice", "release_year")
    ).otherwise(F.min("choice"))
    favourites = (
        _candidate_years(per_year, by)
        .groupBy(*by, "user_id")
        .agg(favourite.alias("winner"))
    )
    return favourites.select(*by, "user_id", "winner.*").select(*by, *FAVOURITE_COLUMNS)


def _candidate_years(per_year: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Filter (user, rating, release year) rows to catalogue movies at the user's highest rating."""
    user_window = Window.partitionBy(*by, "user_id").orderBy(F.desc("rating"))
    top_rated = per_year.withColumn("rank", F.rank().over(user_window)).filter(
        F.col("rank") == 1
    )
    return top_rated.filter(F.col("release_year").isNotNull())
