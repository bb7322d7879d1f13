"""Streaming jobs that upsert ratings by user and movie.

An updated rating must be retracted from all derived results, which Spark's streaming
aggregations do not support. Each job therefore stores the current ratings in ``output/ratings``
and looks up the rows that a batch replaces. Only the affected buckets are read, and only the
batch's keys are shuffled and written. Events missing a user or rating go to
``output/quarantine``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import top_k
from crossgrain.plans.contrarians import select_contrarians, users_rating_all
from crossgrain.plans.favourites import cohort_favourites, user_favourites
from crossgrain.plans.inputs import USER_MOVIE_KEYS, prepare_catalogue
from crossgrain.plans.merging import latest_events, find_rejected_events
from crossgrain.plans.movies import get_ranking_order
from crossgrain.plans.report import REPORT_COLUMNS
from crossgrain.settings import DEFAULT_SETTINGS, ReportSettings
from crossgrain.sources import storage, tables
from crossgrain.sources.scratch import checkpoint, measure
from crossgrain.sources.sinks import read_report, write_report
from crossgrain.streaming.keyed_table import KeyedTable, RunningTotals, to_increments
from crossgrain.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    append_batch,
    run_batches,
)

_USER = {"user_id": "bigint"}
_MOVIE = {"movie_id": "bigint"}
_OPINION = {"rating": "int", "review_date": "date"}


class CurrentRatings(KeyedTable):
    """The latest rating per user and movie, with its source event metadata."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(
            spark, f"{output}/ratings", _USER | _MOVIE, _OPINION | tables.EVENT_METADATA
        )
        self._quarantine = f"{output}/quarantine"

    def merge(self, events: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        """Upsert a batch of events and return the affected rows before and after the merge."""
        append_batch(find_rejected_events(events), self._quarantine, version)
        if version == 0:
            return self.read(-1), self.upsert(latest_events(events), version)
        updates = Lookup(latest_events(events), USER_MOVIE_KEYS)
        before_df = checkpoint(self.read(version - 1, matching=updates))
        return before_df, self.upsert(
            latest_events(updates.table.unionByName(before_df)), version
        )


class TopMovieRaters(KeyedTable):
    """Users who rated every top movie, with their mean rating and a hash of the top movie IDs."""

    def __init__(self, spark: SparkSession, output: str, current: CurrentRatings):
        super().__init__(
            spark, f"{output}/pool", _USER, {"top_mean": "double", "list": "bigint"}
        )
        self._current = current

    def follow(
        self,
        top_movies: Lookup,
        changed_ratings: DataFrame,
        settings: ReportSettings,
        version: int,
    ) -> DataFrame:
        """Write and return ``version`` of the table.

        If the top movies are unchanged, only users with changed ratings are recomputed.
        """
        digest = F.lit(
            measure(top_movies.table, digest=F.bit_xor(F.xxhash64("movie_id"))).digest
        )
        previous_raters = self.read(version - 1)
        if previous_raters.filter(F.col("list") == digest).isEmpty():
            stale_users = previous_raters.select("user_id")
            key_filter = top_movies
        else:
            key_filter = Lookup(
                top_movies.matching(changed_ratings).select("user_id").distinct(),
                ["user_id"],
            )
            stale_users = key_filter.table
        updated_raters = users_rating_all(
            self._current.read(matching=key_filter), top_movies.table, settings
        )
        self.upsert(
            stale_users.join(
                updated_raters.withColumn("list", digest), "user_id", "full"
            ),
            version,
        )
        return self.read(version)


def stream_movie_means(
    spark: SparkSession,
    *,
    feed: str,
    output: str,
    min_raters: int = DEFAULT_SETTINGS.min_raters,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally update each movie's rater count and mean rating in ``output/means``."""
    storage.validate_paths(spark, reads=[feed], extends=[output])
    current = CurrentRatings(spark, output)
    means = RunningTotals(spark, f"{output}/means", _MOVIE)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        means.add(_compute_movie_increments(*current.merge(events, batch_id)), batch_id)

    run_batches(
        _read_event_stream(spark, feed, options), process_batch, output, options
    )
    rater_count = F.col("rows")
    has_enough_raters = (rater_count >= min_raters).alias("enough_raters")
    return means.read().select(
        "movie_id", rater_count.alias("raters"), "mean_rating", has_enough_raters
    )


def stream_favourites(
    spark: SparkSession,
    *,
    feed: str,
    movies: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally update each user's favourite movie in ``output/favourites``.

    Lowering a rating can make any of the user's other movies the favourite, or leave them with
    none, so each user in a batch is recomputed from all their current ratings.
    """
    storage.validate_paths(spark, reads=[feed, movies], extends=[output])
    movies_df = tables.read_movies(spark, movies)
    current = CurrentRatings(spark, output)
    value_schema = _MOVIE | _OPINION | {"title": "string", "release_year": "int"}
    favourites = KeyedTable(spark, f"{output}/favourites", _USER, value_schema)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        _, changed_ratings = current.merge(events, batch_id)
        affected_users = Lookup(
            changed_ratings.select("user_id").distinct(), ["user_id"]
        )
        updated_favourites = user_favourites(
            current.read(batch_id, matching=affected_users), movies_df
        )
        favourites.upsert(
            affected_users.table.join(updated_favourites, "user_id", "left"), batch_id
        )

    run_batches(
        _read_event_stream(spark, feed, options), process_batch, output, options
    )
    return favourites.read()


def stream_report(
    spark: SparkSession,
    *,
    ratings: str,
    feed: str,
    movies: str,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Bootstrap from stored ratings, apply feed events and refresh the CSV in ``output/report``."""
    storage.validate_paths(spark, reads=[ratings, feed, movies], extends=[output])
    movies_df = tables.read_movies(spark, movies)
    current = CurrentRatings(spark, output)
    means = RunningTotals(spark, f"{output}/means", _MOVIE)
    raters = TopMovieRaters(spark, output, current)
    report_path = f"{output}/report"

    def publish_report(candidates: DataFrame) -> None:
        contrarians = select_contrarians(candidates, settings).select("user_id")
        cohort_ratings = current.read(matching=Lookup(contrarians, ["user_id"]))
        report_df = cohort_favourites(cohort_ratings, movies_df, settings.rules).select(
            REPORT_COLUMNS
        )
        # Checkpoint first so the report is unavailable only during the write itself.
        write_report(checkpoint(report_df), report_path, replace=True)

    def publish_from_current_state() -> None:
        top_movies = _build_top_movies_lookup(means, movies_df, settings)
        publish_report(
            users_rating_all(
                current.read(matching=top_movies), top_movies.table, settings
            )
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        before_df, after_df = current.merge(events, batch_id + 1)
        means.add(_compute_movie_increments(before_df, after_df), batch_id + 1)
        publish_report(
            raters.follow(
                _build_top_movies_lookup(means, movies_df, settings),
                after_df,
                settings,
                batch_id,
            )
        )

    if means.latest_version() < 0:
        initial_ratings = current.upsert(
            latest_events(tables.read_merged_ratings(spark, ratings)), 0
        )
        means.add(to_increments(initial_ratings, ["movie_id"]), 0)
    if options.every:
        publish_from_current_state()
    run_batches(
        _read_event_stream(spark, feed, options), process_batch, output, options
    )
    if not storage.is_complete(spark, report_path):
        publish_from_current_state()
    return read_report(spark, report_path)


def _read_event_stream(
    spark: SparkSession, feed: str, options: StreamOptions
) -> DataFrame:
    return tables.stream_table(
        spark, feed, tables.RATING_EVENTS, options.files_per_batch
    )


def _compute_movie_increments(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return to_increments(after_df, ["movie_id"]).union(
        to_increments(before_df, ["movie_id"], sign=-1)
    )


def _build_top_movies_lookup(
    means: RunningTotals, movies: DataFrame, settings: ReportSettings
) -> Lookup:
    eligible_means = means.read().filter(F.col("rows") >= settings.min_raters)
    eligible_movies = eligible_means.join(prepare_catalogue(movies), "movie_id")
    top_movies = top_k(
        eligible_movies, settings.movie_count, get_ranking_order(settings.rules)
    )
    return Lookup(top_movies.select("movie_id"), ["movie_id"])
