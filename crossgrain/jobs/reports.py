"""Jobs that write the contrarian report as CSV. An existing report is never overwritten."""

import logging

from pyspark.sql import DataFrame, SparkSession

from crossgrain.jobs.ingest import load_files, load_lines, validate_titles
from crossgrain.plans import report as plans
from crossgrain.plans.parsing import select_rejected_rows
from crossgrain.session import run_concurrently
from crossgrain.settings import DEFAULT_SETTINGS, ReportSettings
from crossgrain.sources.scratch import checkpoint, create_staging_folder
from crossgrain.sources.sinks import write_report, write_table
from crossgrain.sources.storage import validate_paths
from crossgrain.sources.tables import REPORT_RUNS, read_movies, read_ratings, read_table

log = logging.getLogger(__name__)


def report(
    spark: SparkSession,
    *,
    ratings: str,
    movies: str,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report each contrarian's favourite movie from the ratings and movies tables."""
    validate_paths(spark, reads=[ratings, movies], creates=[output])
    inputs = read_ratings(spark, ratings), read_movies(spark, movies)
    return write_report(plans.build_contrarian_report(*inputs, settings), output)


def report_from_files(
    spark: SparkSession,
    *,
    files: str,
    titles: str,
    consolidated: str,
    quarantine: str,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Consolidate per-movie rating files into a ratings table and build the report from it."""
    bad_ratings_path = f"{quarantine}/ratings"
    bad_titles_path = f"{quarantine}/titles"
    overwrite_paths = [consolidated, bad_ratings_path, bad_titles_path]
    validate_paths(
        spark, reads=[files, titles], replaces=overwrite_paths, creates=[output]
    )
    ratings, movies = run_concurrently(
        spark,
        lambda: load_files(
            spark, files=files, output=consolidated, quarantine=bad_ratings_path
        ),
        lambda: checkpoint(validate_titles(spark, titles, bad_titles_path)),
    )
    return write_report(
        plans.build_contrarian_report(ratings, movies, settings), output
    )


def report_from_lines(
    spark: SparkSession,
    *,
    lines: str,
    titles: str,
    quarantine: str,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the report from consolidated rating text and the title list.

    The text is parsed once into a staging table to avoid reparsing it on every scan.
    """
    bad_ratings_path = f"{quarantine}/ratings"
    bad_titles_path = f"{quarantine}/titles"
    validate_paths(
        spark,
        reads=[lines, titles],
        replaces=[bad_ratings_path, bad_titles_path],
        creates=[output],
    )
    staging_path = create_staging_folder(spark)
    ratings, movies = run_concurrently(
        spark,
        lambda: load_lines(
            spark, lines=lines, output=staging_path, quarantine=bad_ratings_path
        ),
        lambda: checkpoint(validate_titles(spark, titles, bad_titles_path)),
    )
    return write_report(
        plans.build_contrarian_report(ratings, movies, settings), output
    )


def report_per_year(
    spark: SparkSession,
    *,
    ratings: str,
    movies: str,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one report per review year, into ``review_year=Y`` partitions."""
    validate_paths(spark, reads=[ratings, movies], creates=[output])
    inputs = read_ratings(spark, ratings), read_movies(spark, movies)
    return write_report(
        plans.report_per_year(*inputs, settings), output, split_by=["review_year"]
    )


def report_sweep(
    spark: SparkSession,
    *,
    ratings: str,
    movies: str,
    runs: str,
    quarantine: str,
    output: str,
) -> DataFrame:
    """Write one report per requested combination of R, M and U, into ``run_id=N`` partitions.

    Invalid runs are quarantined with a rejection reason and don't block the others.
    """
    validate_paths(
        spark, reads=[ratings, movies, runs], replaces=[quarantine], creates=[output]
    )
    requested_runs = read_table(spark, runs, REPORT_RUNS)
    invalid_count = write_table(
        select_rejected_rows(plans.validate_runs(requested_runs), REPORT_RUNS),
        quarantine,
    ).count()
    if invalid_count:
        log.warning(
            "Skipped %d invalid runs; they are listed in %s", invalid_count, quarantine
        )
    inputs = read_ratings(spark, ratings), read_movies(spark, movies)
    return write_report(
        plans.report_sweep(*inputs, requested_runs), output, split_by=["run_id"]
    )
