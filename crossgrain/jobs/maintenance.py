"""Jobs that clean or update the stored tables.

Each reads the current table and writes its next version to ``output``, which may be the input
of the next run. Inputs are never modified, so a failed job is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession

from crossgrain.jobs.ingest import load_files, validate_titles
from crossgrain.operators.peeling import bipartite_k_core
from crossgrain.operators.ranking import sort_with_tiebreaker
from crossgrain.plans import merging
from crossgrain.plans.inputs import counted
from crossgrain.settings import DEFAULT_SETTINGS
from crossgrain.sources import tables
from crossgrain.sources.scratch import create_staging_folder
from crossgrain.sources.sinks import write_table
from crossgrain.sources.storage import validate_paths, is_own_output

MIN_CORE_MOVIES = 5

_MERGED = {"crossgrain.one_row_per_pair": True}


def deduplicate_ratings(spark: SparkSession, *, ratings: str, output: str) -> DataFrame:
    """Deduplicate a ratings table, keeping the latest rating per user and movie."""
    validate_paths(spark, reads=[ratings], replaces=[output])
    return write_table(
        merging.get_latest_ratings(tables.read_ratings(spark, ratings)), output
    )


def sort_ratings(spark: SparkSession, *, ratings: str, output: str) -> DataFrame:
    """Rewrite a ratings table sorted by movie and user, preserving all rows and columns.

    Loads produce many small files in arrival order. In a sorted table each task reads few
    movies, so most per-movie aggregation happens before the shuffle, and a scan for the top
    movies skips the row groups of all others.
    """
    validate_paths(spark, reads=[ratings], replaces=[output])
    return write_table(
        sort_with_tiebreaker(spark.read.parquet(ratings), ["movie_id", "user_id"]),
        output,
    )


def extract_core(
    spark: SparkSession,
    *,
    ratings: str,
    output: str,
    min_raters: int = DEFAULT_SETTINGS.min_raters,
    min_movies: int = MIN_CORE_MOVIES,
) -> DataFrame:
    """Filter ratings to the k-core, where all movies and users meet their minimum counts."""
    validate_paths(spark, reads=[ratings], replaces=[output])
    valid_ratings = counted(tables.read_ratings(spark, ratings))
    return write_table(
        bipartite_k_core(
            valid_ratings, {"movie_id": min_raters, "user_id": min_movies}
        ),
        output,
    )


def merge_titles(
    spark: SparkSession, *, movies: str, titles: str, output: str, quarantine: str
) -> DataFrame:
    """Upsert an incoming title list into the movie catalogue."""
    validate_paths(spark, reads=[movies, titles], replaces=[output, quarantine])
    incoming = validate_titles(spark, titles, quarantine)
    return write_table(
        merging.upsert_titles(tables.read_movies(spark, movies), incoming), output
    )


def merge_feed(
    spark: SparkSession, *, ratings: str, feed: str, output: str, quarantine: str
) -> DataFrame:
    """Merge feed events into the ratings; late or duplicate events never overwrite newer ones.

    The merged table keeps each row's event metadata for comparison in the next merge. It is also
    marked as having one row per user and movie, so the next merge shuffles only the rows affected
    by its events.
    """
    validate_paths(spark, reads=[ratings, feed], replaces=[output, quarantine])
    events = tables.read_feed(spark, feed)
    write_table(merging.find_rejected_events(events), quarantine)
    raw = spark.read.parquet(ratings)
    existing = tables.conform_to_schema(
        raw, ratings, tables.RATING_EVENTS, optional=tables.EVENT_METADATA
    )
    is_deduplicated = raw.schema["user_id"].metadata == _MERGED and is_own_output(
        spark, ratings
    )
    merged = merging.merge_events(existing, events, is_deduplicated)
    return merging.with_source(
        write_table(merged.withMetadata("user_id", _MERGED), output)
    )


def build_history(
    spark: SparkSession, *, ratings: str, feed: str, output: str
) -> DataFrame:
    """Write the history of when each rating was created and changed, which a merge discards."""
    validate_paths(spark, reads=[ratings, feed], replaces=[output])
    events = tables.read_merged_ratings(spark, ratings).unionByName(
        tables.read_feed(spark, feed)
    )
    return write_table(merging.build_rating_history(events), output)


def reload_movies(
    spark: SparkSession, *, ratings: str, files: str, output: str, quarantine: str
) -> DataFrame:
    """Replace the ratings of redelivered movies with the contents of their new files.

    Returns a per-movie summary of the reload.
    """
    validate_paths(spark, reads=[ratings, files], replaces=[output, quarantine])
    existing = tables.read_ratings(spark, ratings)
    incoming = load_files(
        spark, files=files, output=create_staging_folder(spark), quarantine=quarantine
    )
    write_table(merging.replace_movies(existing, incoming), output)
    return merging.summarise_reload(existing, incoming)
