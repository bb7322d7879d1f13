"""Queries for the contrarian report, its variants and its diagnostics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from crossgrain.jobs import reports as jobs
from crossgrain.plans import report as plans
from crossgrain.queries.folder import DataFolder, outputs, store
from crossgrain.settings import DEFAULT_SETTINGS, LEGACY_RULES, ReportSettings


def contrarian_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the favourite movies of the users who rated the top movies lowest.

    Returns one row per contrarian with a favourite, read back from the CSV report.
    """
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    return jobs.report(
        spark, ratings=data.ratings, movies=data.movies, settings=settings, **out
    )


def contrarian_report_legacy_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the report under the legacy rules, for comparison with older reports.

    These rules count rows instead of distinct raters, break ties by title and sort IDs as strings.
    """
    legacy_settings = replace(settings, rules=LEGACY_RULES)
    return contrarian_report(
        spark, data_dir, settings=legacy_settings, output_dir=output_dir
    )


def contrarian_report_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the report end to end from per-movie rating files and the title list.

    Also writes the consolidated ratings table and the quarantined lines.
    """
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "consolidated", "quarantine", "output")
    return jobs.report_from_files(
        spark, files=data.files, titles=data.titles, settings=settings, **out
    )


def contrarian_report_from_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the report from consolidated rating text and titles, quarantining malformed lines."""
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "quarantine", "output")
    return jobs.report_from_lines(
        spark, lines=data.lines, titles=data.titles, settings=settings, **out
    )


def contrarian_report_per_year(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build one report per review year, to track how contrarians and their favourites change."""
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "output")
    return jobs.report_per_year(
        spark, ratings=data.ratings, movies=data.movies, settings=settings, **out
    )


def contrarian_report_sweep(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build one report per (min_raters, movie_count, user_count) setting in ``report_runs``.

    Runs share scans of the ratings. Invalid runs are quarantined without failing the job.
    """
    data = DataFolder(spark, data_dir)
    out = outputs(spark, output_dir, "quarantine", "output")
    return jobs.report_sweep(
        spark, ratings=data.ratings, movies=data.movies, runs=data.runs, **out
    )


def report_funnel(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the records at each stage, to diagnose a report with fewer than ``user_count`` rows."""
    return plans.build_report_funnel(*store(spark, data_dir), settings)


def ranking_remainders(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return eligible movies and users below the cutoff, flagging those excluded by a tie-break."""
    return plans.get_ranked_below_cutoff(*store(spark, data_dir), settings)


def report_rule_differences(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the report's users and favourites under the legacy and standard rules."""
    return plans.compare_report_rules(*store(spark, data_dir), settings)
