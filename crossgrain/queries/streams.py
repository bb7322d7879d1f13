"""Streaming jobs that process all available data, then stop. Reuse ``output_dir`` to resume one."""

from pyspark.sql import DataFrame, SparkSession

from crossgrain.queries.folder import DataFolder, outputs
from crossgrain.settings import DEFAULT_SETTINGS, ReportSettings
from crossgrain.streaming import current, files, totals


def stream_rating_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest ratings from all available files, recording each row's source file and line number."""
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    return files.stream_files(spark, files=data.files, **out)


def stream_top_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    min_raters: int = DEFAULT_SETTINGS.min_raters,
    movie_count: int = DEFAULT_SETTINGS.movie_count,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the top list incrementally from the ratings stream.

    Raters are deduplicated across micro-batches, so the list matches the batch result.
    """
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    limits = {"min_raters": min_raters, "movie_count": movie_count}
    return totals.stream_top_movies(
        spark, ratings=data.ratings, movies=data.movies, **limits, **out
    )


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the count and mean rating of on-time feed events per movie and review date.

    Events are deduplicated. Those received over a week after the review date go to a side table.
    """
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    return totals.stream_daily_ratings(spark, feed=data.feed, **out)


def stream_movie_means(
    spark: SparkSession,
    data_dir: str,
    *,
    min_raters: int = DEFAULT_SETTINGS.min_raters,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute rater count and mean rating per movie from each user's latest rating in the feed."""
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    return current.stream_movie_means(
        spark, feed=data.feed, min_raters=min_raters, **out
    )


def stream_user_favourites(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track each user's favourite movie from the feed, including when they lower a rating."""
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    return current.stream_favourites(spark, feed=data.feed, movies=data.movies, **out)


def stream_contrarian_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the report from the stored ratings with feed updates applied.

    Each micro-batch is upserted into the ratings, then the CSV report is overwritten.
    """
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    return current.stream_report(
        spark,
        ratings=data.ratings,
        feed=data.feed,
        movies=data.movies,
        settings=settings,
        **out,
    )
