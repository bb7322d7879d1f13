"""Queries for movie support, rankings, trends and similarity."""

from pyspark.sql import DataFrame, SparkSession

from crossgrain.plans import movies, similarity, support, trends
from crossgrain.queries.folder import store, read_stored_ratings
from crossgrain.settings import DEFAULT_SETTINGS, ReportSettings


def min_support_movies(
    spark: SparkSession, data_dir: str, *, min_raters: int = DEFAULT_SETTINGS.min_raters
) -> DataFrame:
    """Return row and distinct rater counts for movies with at least ``min_raters`` ratings.

    ``enough_raters`` is false when a movie meets the threshold only through duplicate ratings.
    """
    return support.filter_movies_by_min_support(
        read_stored_ratings(spark, data_dir), min_raters
    )


def movie_ranking(
    spark: SparkSession, data_dir: str, *, min_raters: int = DEFAULT_SETTINGS.min_raters
) -> DataFrame:
    """Rank catalogue movies that meet ``min_raters`` by descending mean rating, without gaps."""
    return movies.build_movie_ranking(*store(spark, data_dir), min_raters)


def top_movies(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``movie_count`` highest-rated movies with at least ``min_raters`` raters.

    Ties are broken by latest release year, then title, so the result never exceeds that limit.
    """
    top_df = movies.top_movies(*store(spark, data_dir), settings, with_raters=True)
    return top_df.select(movies.RANKING_COLUMNS)


def top_list_margins(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute how many extreme ratings would move each movie into or out of the top list.

    The whole report depends on that list, so a small margin means a few users can change it.
    """
    return movies.compute_top_list_margins(*store(spark, data_dir), settings)


def top_movie_ratings(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all ratings of the top movies, for use in cohort analysis."""
    return movies.get_top_movie_ratings(*store(spark, data_dir), settings)


def top_movies_per_release_year(
    spark: SparkSession,
    data_dir: str,
    *,
    min_raters: int = DEFAULT_SETTINGS.min_raters,
    movie_count: int = DEFAULT_SETTINGS.movie_count,
) -> DataFrame:
    """Return the top movies per release year; movies with an unknown year form their own group."""
    settings = ReportSettings(min_raters, movie_count)
    top_df = movies.top_movies(
        *store(spark, data_dir), settings, ["release_year"], with_raters=True
    )
    return top_df.select(movies.RANKING_COLUMNS)


def top_movies_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    min_raters: int = DEFAULT_SETTINGS.min_raters,
    movie_count: int = DEFAULT_SETTINGS.movie_count,
) -> DataFrame:
    """Return month-end snapshots of the top list.

    ``is_new`` flags entries absent from the previous snapshot, to show how the list stabilises.
    """
    return trends.top_movies_by_month(*store(spark, data_dir), min_raters, movie_count)


def movie_rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's monthly mean rating with its historical mean, in standard errors.

    The largest shifts suggest rating campaigns or bad deliveries that the all-time mean masks.
    """
    return trends.compute_rating_shifts(read_stored_ratings(spark, data_dir))


def movie_rating_spread(
    spark: SparkSession, data_dir: str, *, min_raters: int = DEFAULT_SETTINGS.min_raters
) -> DataFrame:
    """Compute the rating distribution of each movie with at least ``min_raters`` raters.

    Star counts, standard deviation and median distinguish average movies from polarising ones.
    """
    return movies.compute_rating_distribution(
        read_stored_ratings(spark, data_dir), min_raters
    )


def similar_movies(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Find the ``count`` most similar movies for each movie, based on shared fans.

    A fan gave four stars or more; ``similarity`` is the Jaccard index of the two sets of fans.
    """
    return similarity.find_similar_movies(read_stored_ratings(spark, data_dir), count)
