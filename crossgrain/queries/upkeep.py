"""Data quality checks, cleanup and updates for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from crossgrain.jobs import maintenance
from crossgrain.plans import intake, quality
from crossgrain.plans.parsing import select_valid_rows, parse_file_lines
from crossgrain.queries.folder import (
    DataFolder,
    outputs,
    store,
    read_stored_movies,
    read_stored_ratings,
)
from crossgrain.settings import DEFAULT_SETTINGS
from crossgrain.sources.deliveries import open_delivery
from crossgrain.sources.scratch import stage
from crossgrain.sources.tables import RATINGS, read_feed


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ratings that fail each data quality check the report relies on.

    Returns one row per check: nulls, out-of-range ratings, movies missing from the catalogue,
    reviews before release, and duplicates.
    """
    return quality.build_quality_report(*store(spark, data_dir))


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (user, movie) pairs with more than one rating.

    Every such row counts towards the movie's mean. The min and max values distinguish exact
    duplicates from updated ratings.
    """
    return quality.find_duplicate_ratings(read_stored_ratings(spark, data_dir))


def catalogue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that rankings silently drop: rated but not in the catalogue, or never rated."""
    return quality.find_catalogue_mismatches(*store(spark, data_dir))


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue movies that share both title and release year with another movie.

    The report identifies a movie by these two columns only, so readers cannot tell them apart.
    """
    return quality.find_ambiguous_titles(read_stored_movies(spark, data_dir))


def current_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate ratings, keeping the latest per user and movie to avoid double counting."""
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    return maintenance.deduplicate_ratings(spark, ratings=data.ratings, **out)


def sort_ratings_by_movie(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the stored ratings sorted by movie, so rankings and reports scan less data."""
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    return maintenance.sort_ratings(spark, ratings=data.ratings, **out)


def upsert_titles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered titles and return the catalogue with each movie's merge outcome.

    The merge inserts movies and updates years and titles, but never deletes a movie.
    """
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output", "quarantine")
    return maintenance.merge_titles(
        spark, movies=data.movies, titles=data.titles, **out
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feed's review-to-arrival delays and redelivery counts per arrival date.

    Use this to choose the daily stream's late-event threshold, in days.
    """
    return intake.summarise_feed_delays(
        read_feed(spark, DataFolder(spark, data_dir).feed)
    )


def upsert_rating_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored ratings and return each rating with its source.

    Keeps one row per user and movie: the latest by review date, regardless of arrival order.
    """
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output", "quarantine")
    return maintenance.merge_feed(spark, ratings=data.ratings, feed=data.feed, **out)


def rating_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 rating history from the stored ratings and the feed.

    Filter on ``valid_from`` and ``valid_until`` to get a point-in-time snapshot for reproducing
    an earlier report.
    """
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    return maintenance.build_history(spark, ratings=data.ratings, feed=data.feed, **out)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, changed, new and missing raters for each delivered movie.

    Run this before a reload: a truncated file would delete valid ratings.
    """
    lines_df = open_delivery(spark, DataFolder(spark, data_dir).files).lines()
    delivered_df = stage(select_valid_rows(parse_file_lines(lines_df), RATINGS))
    return intake.reconcile(read_stored_ratings(spark, data_dir), delivered_df)


def reload_movie_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored ratings of redelivered movies with the contents of their files.

    Returns one row per movie in the new table, with its outcome and row counts before and after.
    """
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output", "quarantine")
    return maintenance.reload_movies(
        spark, ratings=data.ratings, files=data.files, **out
    )


def dense_rating_core(
    spark: SparkSession,
    data_dir: str,
    *,
    min_raters: int = DEFAULT_SETTINGS.min_raters,
    min_movies: int = maintenance.MIN_CORE_MOVIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract the ratings k-core, where movies meet ``min_raters`` and users meet ``min_movies``.

    Dropping a user can put a movie below its threshold and vice versa, so filtering is iterative.
    The result is the largest subset for models that need minimum support for users and movies.
    """
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    thresholds = {"min_raters": min_raters, "min_movies": min_movies}
    return maintenance.extract_core(spark, ratings=data.ratings, **thresholds, **out)
