"""Queries for contrarian users, their preferences, and per-user favourites."""

from pyspark.sql import DataFrame, SparkSession

from crossgrain.plans import contrarians, favourites
from crossgrain.plans.cohort import Cohort
from crossgrain.plans.movies import top_movies
from crossgrain.queries.folder import store, read_stored_ratings
from crossgrain.settings import DEFAULT_SETTINGS, ReportSettings


def users_rating_all_top_movies(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the users who rated every top movie, with their mean rating of those movies.

    This is the candidate pool from which contrarians are selected.
    """
    ratings, movies = store(spark, data_dir)
    return contrarians.users_rating_all(
        ratings, top_movies(ratings, movies, settings), settings
    )


def contrarian_users(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``user_count`` users who rated all top movies with the lowest mean rating."""
    return contrarians.contrarians(*store(spark, data_dir), settings)


def top_movie_coverage(
    spark: SparkSession, data_dir: str, *, min_raters: int = DEFAULT_SETTINGS.min_raters
) -> DataFrame:
    """Count the users who rated all top movies as ``movie_count`` increases.

    Returns one row per ``movie_count`` up to 20. Choose a value whose candidate pool is well
    above ``user_count``, or the report will classify every candidate as a contrarian.
    """
    return contrarians.top_movie_coverage(*store(spark, data_dir), min_raters)


def user_contrarian_scores(
    spark: SparkSession, data_dir: str, *, min_raters: int = DEFAULT_SETTINGS.min_raters
) -> DataFrame:
    """Score each user's deviation from the mean ratings of movies that meet ``min_raters``.

    Unlike the report, this does not require a user to have rated specific movies.
    """
    return contrarians.contrarian_scores(
        read_stored_ratings(spark, data_dir), min_raters
    )


def contrarian_favourite_candidates(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each contrarian's highest-rated movies, before tie-breaking."""
    return Cohort(*store(spark, data_dir), settings).favourite_candidates()


def contrarian_loved_movies(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the contrarians' highest-rated movies, with cohort and overall mean ratings."""
    return Cohort(*store(spark, data_dir), settings).loved_movies()


def contrarian_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReportSettings = DEFAULT_SETTINGS,
    count: int = 10
) -> DataFrame:
    """Recommend movies that each contrarian has not rated and other contrarians rated highest."""
    return Cohort(*store(spark, data_dir), settings).suggestions(count)


def contrarian_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReportSettings = DEFAULT_SETTINGS,
    count: int = 10
) -> DataFrame:
    """Find each contrarian's nearest neighbours by mean absolute rating difference.

    Neighbours extend the cohort with similar users who have not rated every top movie.
    """
    return Cohort(*store(spark, data_dir), settings).neighbours(count)


def user_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one favourite movie per user.

    Ties for the user's highest rating are broken by latest release year, then title.
    """
    return favourites.user_favourites(*store(spark, data_dir))


def favourite_tie_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user's favourite as unique or decided by a release year or title tie-break.

    A favourite decided only by alphabetical order is a weak signal of user preference.
    """
    return favourites.classify_ties(*store(spark, data_dir))


def top_movies_per_user(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return each user's top ``count`` movies, breaking ties as in ``user_favourites``."""
    return favourites.top_movies_per_user(*store(spark, data_dir), count)
