"""Merge incoming data into stored tables. Every merge is idempotent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import first_per_group
from crossgrain.plans.inputs import USER_MOVIE_KEYS, prepare_catalogue, counted
from crossgrain.plans.parsing import flag_nulls, select_rejected_rows


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and movie, keeping the latest date (nulls last), then the highest rating."""
    return first_per_group(
        counted(ratings), [F.desc("review_date"), F.desc("rating")], USER_MOVIE_KEYS
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Deduplicate feed events and stored rows in the ``RATING_EVENTS`` schema by user and movie.

    Precedence is latest review date, then latest arrival, then highest event id. A stored row has
    no arrival time or event id, so an event with the same date overrides it. The output retains
    these columns, which makes the merge associative: batching, order and replays cannot change it.
    """
    return first_per_group(counted(events), _precedence_order(), USER_MOVIE_KEYS)


def merge_events(stored: DataFrame, events: DataFrame, is_merged: bool) -> DataFrame:
    """Upsert feed events into the stored ratings using ``latest_events``.

    If the table is already deduplicated (``is_merged``) and the event keys are small enough to
    broadcast, stored rows with no matching event pass through without a shuffle.
    """
    if is_merged:
        event_keys = Lookup(
            counted(events).select(USER_MOVIE_KEYS).distinct(), USER_MOVIE_KEYS
        )
        if event_keys.is_small:
            rows_to_merge = event_keys.matching(stored).unionByName(events)
            return event_keys.missing(stored).unionByName(latest_events(rows_to_merge))
    return latest_events(stored.unionByName(events))


def build_rating_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's rating of each movie.

    An interval runs from ``valid_from`` (inclusive) to ``valid_until`` (exclusive), which is null
    for the current rating. Same-day rows are deduplicated with the ``latest_events`` precedence, so
    a window holds at most one row per day. As in the merge, an undated rating is the oldest; its
    ``valid_from`` is null.
    """
    history_window = Window.partitionBy(*USER_MOVIE_KEYS).orderBy("review_date")
    return (
        first_per_group(
            counted(events), _precedence_order(), [*USER_MOVIE_KEYS, "review_date"]
        )
        .withColumn("previous", F.lag("rating").over(history_window))
        .filter(~F.col("rating").eqNullSafe(F.col("previous")))
        .select(
            *USER_MOVIE_KEYS,
            "rating",
            F.col("review_date").alias("valid_from"),
            F.lead("review_date").over(history_window).alias("valid_until"),
        )
    )


def find_rejected_events(events: DataFrame) -> DataFrame:
    """Return the events that ``latest_events`` drops as invalid, with the rejection ``reason``."""
    return select_rejected_rows(
        flag_nulls(events, ["user_id", "rating"]), events.columns
    )


def with_source(merged: DataFrame) -> DataFrame:
    """Replace the event metadata of merged ratings with a ``source`` column: ``feed`` or ``store``."""
    source = F.when(F.isnull("event_id"), "store").otherwise("feed")
    return merged.select(
        *USER_MOVIE_KEYS, "rating", "review_date", source.alias("source")
    )


def upsert_titles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming titles into the catalogue, recording each movie's ``outcome``."""
    attributes = F.struct("release_year", "title")
    before = prepare_catalogue(stored).select("movie_id", attributes.alias("old"))
    after = prepare_catalogue(incoming).select("movie_id", attributes.alias("new"))
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        before.join(after, "movie_id", "full")
        .withColumn("entry", F.coalesce("new", "old"))
        .select("movie_id", "entry.*", outcome.alias("outcome"))
    )


def replace_movies(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace all stored ratings of each incoming movie with its incoming ratings."""
    incoming_movies = Lookup(incoming.select("movie_id").distinct(), ["movie_id"])
    return incoming_movies.missing(stored).unionByName(incoming)


def summarise_reload(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Summarise the effect of ``replace_movies`` per movie: ``replaced``, ``added`` or ``kept``."""
    stats = F.struct(
        F.count("*").alias("rows_after"), F.avg("rating").alias("mean_after")
    )
    before = stored.groupBy("movie_id").agg(stats.alias("old"))
    after = incoming.groupBy("movie_id").agg(stats.alias("new"))
    outcome = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "kept")
        .otherwise("replaced")
    )
    return (
        before.join(after, "movie_id", "full")
        .withColumn("totals", F.coalesce("new", "old"))
        .select(
            "movie_id",
            outcome.alias("outcome"),
            F.coalesce("old.rows_after", F.lit(0)).alias("rows_before"),
            "totals.*",
        )
    )


def _precedence_order() -> list[Column]:
    return [
        F.desc(name) for name in ("review_date", "received_at", "event_id", "rating")
    ]
