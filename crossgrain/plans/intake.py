"""Data quality checks on incoming files, title lists and feed events, run before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.operators.grouping import fold_groups
from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import first_per_group
from crossgrain.plans.inputs import USER_MOVIE_KEYS
from crossgrain.plans.merging import get_latest_ratings
from crossgrain.plans.parsing import (
    select_valid_rows,
    delivered_movies,
    parse_file_lines,
)
from crossgrain.sources.deliveries import in_subfolder
from crossgrain.sources.scratch import stage
from crossgrain.sources.tables import MOVIES, RATINGS


def file_audit(files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Return one row per delivered file with its ``status``, movie and line counts by parse result."""
    reason = F.col("reason")
    count_exprs = {
        "data_lines": F.count("*") - 1,
        "short_lines": F.count_if(reason == "short"),
        "accepted_lines": F.count_if(reason.isNull()),
        "malformed_lines": F.count_if(~reason.isin("header", "short")),
    }
    line_counts = (
        parse_file_lines(file_lines, keep_headers=True)
        .groupBy("file_path", "movie_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    status = (
        F.when(in_subfolder(), "subfolder")
        .when(F.isnull("data_lines"), "empty")
        .when(F.isnull("movie_id"), "bad_header")
        .otherwise("ok")
    )
    return (
        files.join(line_counts, "file_path", "left")
        .select("file_path", status.alias("status"), "movie_id", *count_exprs)
        .fillna(0, list(count_exprs))
    )


def count_file_duplicates(file_lines: DataFrame) -> DataFrame:
    """Return the files with duplicate ratings, with ``accepted_lines`` and ``repeated_lines``.

    A rating is attributed to the first file containing it, by modification time and then path. Any
    other line with the same user, movie, rating and date is a duplicate, regardless of formatting.
    """
    arrival_order = ["modified_at", "file_path"]
    incoming = stage(
        select_valid_rows(parse_file_lines(file_lines), [*RATINGS, *arrival_order])
    )
    deduplicated = fold_groups(
        incoming, [*RATINGS], lambda df, by: first_per_group(df, arrival_order, by)
    )
    new_line_counts = deduplicated.groupBy("file_path").agg(
        F.count("*").alias("new_lines")
    )
    duplicate_count = F.col("accepted_lines") - F.coalesce("new_lines", F.lit(0))
    return (
        incoming.groupBy("file_path")
        .agg(F.max("movie_id").alias("movie_id"), F.count("*").alias("accepted_lines"))
        .join(new_line_counts, "file_path", "left")
        .filter(duplicate_count > 0)
        .select(
            "file_path",
            "movie_id",
            "accepted_lines",
            duplicate_count.alias("repeated_lines"),
        )
    )


def reconcile(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare users' latest incoming and stored ratings for each incoming movie.

    ``lost_raters`` counts users found only in the stored table: a reload would drop their ratings.
    """
    incoming_movies = Lookup(incoming.select("movie_id").distinct(), ["movie_id"])
    old, new = F.col("old"), F.col("new")
    before = get_latest_ratings(incoming_movies.matching(stored)).withColumnRenamed(
        "rating", "old"
    )
    after = get_latest_ratings(incoming).withColumnRenamed("rating", "new")
    return (
        before.join(after, USER_MOVIE_KEYS, "full")
        .groupBy("movie_id")
        .agg(
            F.count_if(old == new).alias("same_raters"),
            F.count_if(old != new).alias("changed_raters"),
            F.count_if(old.isNull()).alias("new_raters"),
            F.count_if(new.isNull()).alias("lost_raters"),
        )
    )


def find_title_conflicts(parsed_titles: DataFrame) -> DataFrame:
    """Return valid title rows that differ from their movie's loaded row, with the loaded values."""
    loaded = delivered_movies(parsed_titles).withColumnsRenamed(
        {"release_year": "loaded_year", "title": "loaded_title"}
    )
    variants = (
        select_valid_rows(parsed_titles, MOVIES)
        .groupBy(*MOVIES)
        .agg(F.count("*").alias("copies"))
    )
    is_conflict = (F.col("release_year") != F.col("loaded_year")) | (
        F.col("title") != F.col("loaded_title")
    )
    return Lookup(loaded, ["movie_id"]).attach(variants).filter(is_conflict)


def summarise_feed_delays(events: DataFrame) -> DataFrame:
    """Summarise event counts, redeliveries and delay in days for each received date.

    The percentiles are exact. Spark buffers one counter per distinct delay rather than every event.
    """
    received_date = F.col("received_at").cast("date")
    delay = F.datediff(received_date, "review_date")

    def delay_percentile(fraction: float) -> Column:
        return F.expr(
            f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY delay)"
        ).cast("int")

    return (
        events.groupBy(
            "event_id", received_date.alias("received_date"), delay.alias("delay")
        )
        .agg(F.count("*").alias("deliveries"))
        .groupBy("received_date")
        .agg(
            F.count("*").alias("events"),
            F.sum(F.col("deliveries") - 1).alias("redeliveries"),
            delay_percentile(0.5).alias("median_delay"),
            delay_percentile(0.95).alias("p95_delay"),
            F.max("delay").alias("longest_delay"),
        )
    )
