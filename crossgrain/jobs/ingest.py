"""Jobs that ingest raw text into tables and export tables back to text.

``files`` is a folder of per-movie rating files; ``lines`` and ``titles`` are text files or
folders of them. Each may also be a ``.parquet`` table of such text. Outputs are overwritten.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrain.plans import intake, parsing
from crossgrain.plans.parsing import (
    FILE_LINE_COLUMNS,
    select_valid_rows,
    divided,
    select_rejected_rows,
)
from crossgrain.sources.deliveries import in_subfolder, open_delivery
from crossgrain.sources.folders import TextFolder
from crossgrain.sources.sinks import write_lines, write_table
from crossgrain.sources.storage import validate_paths
from crossgrain.sources.tables import (
    RATINGS,
    TEXT_LINES,
    read_lines,
    read_rating_lines,
    read_ratings,
)

log = logging.getLogger(__name__)


def consolidate_files(spark: SparkSession, *, files: str, output: str) -> DataFrame:
    """Merge per-movie rating files into one text dataset, appending the movie key to each line."""
    validate_paths(spark, reads=[files], replaces=[output])
    return write_lines(
        parsing.consolidate_lines(open_delivery(spark, files).lines()), output
    )


def pack_files(spark: SparkSession, *, files: str, output: str) -> DataFrame:
    """Pack the raw bytes of a folder's top-level files into one table and return its manifest.

    If named ``*.parquet``, the table can be passed as ``files`` to any other job, which avoids
    opening thousands of small files. The manifest lists each file's name, size and SHA-256.
    """
    validate_paths(spark, reads=[files], replaces=[output])
    folder = TextFolder(spark, files)
    packed = write_table(
        folder.packed(folder.listing().filter(~in_subfolder())), output
    )
    last_blocks = packed.filter(F.col("checksum").isNotNull())
    return last_blocks.select(
        F.col("file_path").alias("file_name"), "size_bytes", "checksum"
    )


def load_files(
    spark: SparkSession, *, files: str, output: str, quarantine: str
) -> DataFrame:
    """Load per-movie rating files into a ratings table, quarantining malformed lines."""
    validate_paths(spark, reads=[files], replaces=[output, quarantine])
    parsed = parsing.parse_file_lines(open_delivery(spark, files).lines())
    return _write_ratings(parsed, FILE_LINE_COLUMNS, output, quarantine)


def load_lines(
    spark: SparkSession, *, lines: str, output: str, quarantine: str
) -> DataFrame:
    """Load consolidated rating text into a ratings table, quarantining malformed lines."""
    validate_paths(spark, reads=[lines], replaces=[output, quarantine])
    parsed = parsing.parse_rating_lines(read_rating_lines(spark, lines))
    return _write_ratings(parsed, TEXT_LINES, output, quarantine)


def load_titles(
    spark: SparkSession, *, titles: str, output: str, quarantine: str
) -> DataFrame:
    """Load the title list into a movie table, quarantining malformed lines."""
    validate_paths(spark, reads=[titles], replaces=[output, quarantine])
    return write_table(validate_titles(spark, titles, quarantine), output)


def export_ratings(
    spark: SparkSession, *, ratings: str, output: str, quarantine: str
) -> DataFrame:
    """Export a ratings table as consolidated text, quarantining rows that contain nulls."""
    validate_paths(spark, reads=[ratings], replaces=[output, quarantine])
    flagged = parsing.flag_nulls(read_ratings(spark, ratings), RATINGS)
    write_table(select_rejected_rows(flagged, RATINGS), quarantine)
    return write_lines(
        parsing.format_rating_lines(select_valid_rows(flagged, RATINGS)), output
    )


def audit_files(spark: SparkSession, *, files: str, output: str) -> DataFrame:
    """Write an audit table of every input file and the parsing outcomes of its lines."""
    validate_paths(spark, reads=[files], replaces=[output])
    delivery = open_delivery(spark, files)
    return write_table(intake.file_audit(delivery.files(), delivery.lines()), output)


def quarantine_files(spark: SparkSession, *, files: str, quarantine: str) -> DataFrame:
    """Quarantine invalid lines of per-movie files with their location and reason; load nothing."""
    validate_paths(spark, reads=[files], replaces=[quarantine])
    parsed = parsing.parse_file_lines(open_delivery(spark, files).lines())
    return write_table(select_rejected_rows(parsed, FILE_LINE_COLUMNS), quarantine)


def quarantine_lines(
    spark: SparkSession, *, lines: str, titles: str, quarantine: str
) -> DataFrame:
    """Quarantine the distinct malformed rating and title lines with their occurrence counts."""
    validate_paths(spark, reads=[lines, titles], replaces=[quarantine])
    bad_ratings, bad_titles = (
        select_rejected_rows(parsed, TEXT_LINES).withColumn("source", F.lit(source))
        for source, parsed in (
            (
                "rating_lines",
                parsing.parse_rating_lines(read_rating_lines(spark, lines)),
            ),
            ("title_lines", parsing.parse_title_lines(read_lines(spark, titles))),
        )
    )
    grouped_lines = bad_ratings.union(bad_titles).groupBy(
        "source", "line_text", "reason"
    )
    return write_table(grouped_lines.agg(F.count("*").alias("copies")), quarantine)


def validate_titles(spark: SparkSession, titles: str, quarantine: str) -> DataFrame:
    """Quarantine the malformed lines of a title list and return the valid movies."""
    parsed = parsing.parse_title_lines(read_lines(spark, titles))
    write_table(select_rejected_rows(parsed, TEXT_LINES), quarantine)
    return parsing.delivered_movies(parsed)


def _write_ratings(
    parsed: DataFrame, quarantine_columns: Collection[str], output: str, quarantine: str
) -> DataFrame:
    with divided(parsed, RATINGS, quarantine_columns) as (ratings, bad_lines):
        quarantined = write_table(bad_lines, quarantine)
        # Sorting by movie lets a scan for the top movies skip nearly all Parquet pages.
        loaded = write_table(ratings.sortWithinPartitions("movie_id"), output)
    if log.isEnabledFor(logging.INFO):
        log.info("Loaded %d ratings into %s", loaded.count(), output)
        log.info("Set %d lines aside in %s", quarantined.count(), quarantine)
    return loaded
