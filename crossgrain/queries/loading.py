"""Loading, auditing and exporting delivered text."""

from pyspark.sql import DataFrame, SparkSession

from crossgrain.jobs import incremental, ingest
from crossgrain.plans import intake
from crossgrain.plans.parsing import parse_title_lines
from crossgrain.queries.folder import DataFolder, outputs
from crossgrain.sources.deliveries import open_delivery
from crossgrain.sources.tables import read_lines


def consolidate_rating_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the per-movie files into one text dataset, appending the movie key to each line.

    A file has its movie key only in the header, so this makes every line self-contained.
    Lines too short to be a rating are dropped; no other validation is applied.
    """
    folder = DataFolder(spark, data_dir)
    output_paths = outputs(spark, output_dir, "output")
    return ingest.consolidate_files(spark, files=folder.files, **output_paths)


def load_rating_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the per-movie files into a typed ratings table.

    Writes one row per valid line, including duplicates. Invalid lines are quarantined with
    their file path and line number.
    """
    folder = DataFolder(spark, data_dir)
    output_paths = outputs(spark, output_dir, "output", "quarantine")
    return ingest.load_files(spark, files=folder.files, **output_paths)


def load_rating_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the consolidated rating text into a typed ratings table.

    Every line is either loaded or quarantined.
    """
    folder = DataFolder(spark, data_dir)
    output_paths = outputs(spark, output_dir, "output", "quarantine")
    return ingest.load_lines(spark, lines=folder.lines, **output_paths)


def load_titles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the title list into a typed movies table.

    Writes one row per movie. Commas in titles are preserved, and an unknown year becomes 1000.
    """
    folder = DataFolder(spark, data_dir)
    output_paths = outputs(spark, output_dir, "output", "quarantine")
    return ingest.load_titles(spark, titles=folder.titles, **output_paths)


def incremental_file_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the files incrementally by arrival date, each exactly once.

    Returns one row per day with its load counts and the table's cumulative totals. A run with
    the same ``output_dir`` resumes where the previous one finished or was interrupted.
    """
    output_paths = outputs(spark, output_dir, "output", "quarantine", "ledger")
    return incremental.load_new_files(
        spark, files=DataFolder(spark, data_dir).files, **output_paths
    )


def export_consolidated_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the stored ratings as consolidated text, for consumers that require that format.

    The format cannot represent nulls, so incomplete rows are quarantined.
    """
    folder = DataFolder(spark, data_dir)
    output_paths = outputs(spark, output_dir, "output", "quarantine")
    return ingest.export_ratings(spark, ratings=folder.ratings, **output_paths)


def rating_file_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report each delivered file's read status, movie id and line counts by parse outcome.

    Empty files and files in subfolders are included so that none is silently skipped.
    """
    folder = DataFolder(spark, data_dir)
    output_paths = outputs(spark, output_dir, "output")
    return ingest.audit_files(spark, files=folder.files, **output_paths)


def rating_file_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return every rejected line of the per-movie files with its file path, line number and reason.

    This is the error report to send back to the data provider.
    """
    folder = DataFolder(spark, data_dir)
    output_paths = outputs(spark, output_dir, "quarantine")
    return ingest.quarantine_files(spark, files=folder.files, **output_paths)


def rating_file_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that contain duplicates of earlier ratings in the delivery.

    Loads do not deduplicate, so a file that was sent twice doubles the weight of its ratings.
    """
    return intake.count_file_duplicates(
        open_delivery(spark, DataFolder(spark, data_dir).files).lines()
    )


def text_line_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the rejected lines of the rating text and title list, with reason and frequency.

    Identical lines are grouped and counted to highlight systematic errors.
    """
    folder = DataFolder(spark, data_dir)
    output_paths = outputs(spark, output_dir, "quarantine")
    return ingest.quarantine_lines(
        spark, lines=folder.lines, titles=folder.titles, **output_paths
    )


def title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title lines superseded by a conflicting line for the same movie.

    They are valid but dropped by deduplication, so they appear in neither the movies table nor
    its quarantine.
    """
    lines = read_lines(spark, DataFolder(spark, data_dir).titles)
    return intake.find_title_conflicts(parse_title_lines(lines))
