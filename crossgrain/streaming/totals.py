"""Streaming aggregations over append-only ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrain.functions.aggregates import bitmap_word_exprs
from crossgrain.plans.inputs import counted
from crossgrain.plans.movies import RANKING_COLUMNS, select_top_movies_per_group
from crossgrain.plans.parsing import select_valid_rows, flag_nulls, select_rejected_rows
from crossgrain.plans.support import PROVEN, count_raters
from crossgrain.settings import DEFAULT_SETTINGS, ReportSettings
from crossgrain.sources.scratch import cached, checkpoint
from crossgrain.sources.sinks import write_table
from crossgrain.sources.storage import validate_paths, is_complete
from crossgrain.sources.tables import (
    RATING_EVENTS,
    RATINGS,
    read_movies,
    read_output,
    stream_table,
)
from crossgrain.streaming.keyed_table import RunningTotals, to_increments
from crossgrain.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    append_batch,
    deduplicate_stream,
    run_batches,
)


def stream_top_movies(
    spark: SparkSession,
    *,
    ratings: str,
    movies: str,
    output: str,
    min_raters: int = DEFAULT_SETTINGS.min_raters,
    movie_count: int = DEFAULT_SETTINGS.movie_count,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the movie ranking in ``output/top_movies`` from a stream of ratings.

    No per-user state is kept. Each movie has running totals and a small bitmap whose lower bound
    on distinct raters is enough to qualify most movies. Ratings are appended to ``output/ratings``
    in files sorted by movie, which provide exact rater counts for the few top candidates.
    """
    settings = ReportSettings(min_raters, movie_count)
    validate_paths(spark, reads=[ratings, movies], extends=[output])
    movies_df = read_movies(spark, movies)
    bitmap_columns = {
        f"rater_bits_{n}": F.expr(word)
        for n, word in enumerate(bitmap_word_exprs("user_id"))
    }
    totals = RunningTotals(
        spark, f"{output}/totals", {"movie_id": "bigint"}, list(bitmap_columns)
    )
    history_path = f"{output}/ratings"
    ranking_path = f"{output}/top_movies"

    def compute_top_movies() -> DataFrame:
        candidates_df = totals.read().filter(F.col("rows") >= min_raters)
        support_columns = {
            "min_raters": F.lit(min_raters),
            PROVEN: sum(map(F.bit_count, bitmap_columns)) >= min_raters,
        }
        candidates_df = candidates_df.withColumns(support_columns).select(
            "movie_id", "mean_rating", *support_columns
        )
        history_df = read_output(spark, history_path, RATINGS)
        return select_top_movies_per_group(
            candidates_df, history_df, movies_df, settings, count_raters
        )[RANKING_COLUMNS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended_df = append_batch(
            counted(batch_df).sortWithinPartitions("movie_id"), history_path, batch_id
        )
        totals.add(
            to_increments(
                appended_df.withColumns(bitmap_columns), ["movie_id", *bitmap_columns]
            ),
            batch_id,
        )
        write_table(checkpoint(compute_top_movies()), ranking_path)

    ratings_stream = stream_table(spark, ratings, RATINGS, options.files_per_batch)
    run_batches(ratings_stream, process_batch, output, options)
    return (
        spark.read.parquet(ranking_path)
        if is_complete(spark, ranking_path)
        else compute_top_movies()
    )


def stream_daily_ratings(
    spark: SparkSession,
    *,
    feed: str,
    output: str,
    late_after_days: int = 7,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the event count and mean rating per movie and review date in ``output/daily``.

    Events received more than ``late_after_days`` after the review date go to ``output/late``
    instead, and events with nulls go to ``output/quarantine``. Lateness is computed from the
    event itself, because a watermark would make it depend on arrival order.
    """
    validate_paths(spark, reads=[feed], extends=[output])
    daily_totals = RunningTotals(
        spark, f"{output}/daily", {"review_date": "date", "movie_id": "bigint"}
    )
    is_late = (
        F.datediff(F.col("received_at").cast("date"), "review_date") > late_after_days
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(flag_nulls(batch_df, RATINGS)) as flagged_df:
            valid_df = select_valid_rows(flagged_df, RATING_EVENTS)
            append_batch(
                select_rejected_rows(flagged_df, RATING_EVENTS),
                f"{output}/quarantine",
                batch_id,
            )
            append_batch(valid_df.filter(is_late), f"{output}/late", batch_id)
            daily_totals.add(
                to_increments(valid_df.filter(~is_late), daily_totals.keys), batch_id
            )

    events_stream = deduplicate_stream(
        stream_table(spark, feed, RATING_EVENTS, options.files_per_batch)
    )
    run_batches(events_stream, process_batch, output, options)
    return daily_totals.read().select(
        *daily_totals.keys, F.col("rows").alias("rating_events"), "mean_rating"
    )
