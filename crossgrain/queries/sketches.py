"""Approximate counts and quantiles."""

from pyspark.sql import DataFrame, SparkSession

from crossgrain.plans import estimates
from crossgrain.queries.folder import read_stored_ratings
from crossgrain.settings import DEFAULT_SETTINGS


def approx_movie_support(
    spark: SparkSession, data_dir: str, *, min_raters: int = DEFAULT_SETTINGS.min_raters
) -> DataFrame:
    """Estimate distinct raters per movie, as a cheap check against ``min_raters``."""
    return estimates.approx_movie_support(
        read_stored_ratings(spark, data_dir), min_raters
    )


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with a large share of ratings (heavy hitters) without counting every movie."""
    return estimates.approx_most_rated_movies(read_stored_ratings(spark, data_dir))


def approx_threshold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of movie support, user activity and mean rating to tune ``min_raters``."""
    return estimates.approx_threshold_quantiles(read_stored_ratings(spark, data_dir))


def approx_active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct rater counts."""
    return estimates.approx_active_raters(read_stored_ratings(spark, data_dir))
