"""Writers for Parquet, text and CSV output.

Most return a DataFrame backed by the written files, so downstream steps see the same data as
other readers. Only this library's own output is overwritten; a folder containing any other
file is rejected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from crossgrain.sources import storage

REPORT_SCHEMA = "user_id bigint, title string, release_year int, review_date date"

_FILE_OPTIONS = {
    "mapreduce.output.basename": storage.FILE_PREFIX,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}
# Use RFC 4180 quoting and disable whitespace trimming to preserve titles exactly.
_CSV_OPTIONS = {
    "header": False,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous output."""
    _create_overwrite_writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_partitioned_table(
    frame: DataFrame, path: str, split_by: Sequence[str], max_page_rows: int
) -> None:
    """Write a partitioned Parquet table with small pages, overwriting any previous output."""
    storage.require_replaceable(frame.sparkSession, path, split_by)
    writer = _create_writer(frame).option("parquet.page.row.count.limit", max_page_rows)
    writer.partitionBy(*split_by).parquet(path, mode="overwrite")


def append_table(frame: DataFrame, path: str, max_file_rows: int) -> None:
    """Append to a Parquet table, writing at most ``max_file_rows`` rows per file."""
    _create_writer(frame).option("maxRecordsPerFile", max_file_rows).parquet(
        path, mode="append"
    )


def write_partitions(frame: DataFrame, path: str, split_by: Sequence[str]) -> None:
    """Write Parquet with dynamic partition overwrite, so retries replace earlier attempts."""
    writer = (
        _create_writer(frame)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*split_by)
    )
    writer.parquet(path, mode="overwrite")


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the ``line_text`` column as a text dataset, overwriting any previous output."""
    _create_overwrite_writer(lines.select("line_text"), path).text(path)
    return lines.sparkSession.read.text(path).toDF("line_text")


def write_report(
    report: DataFrame, path: str, split_by: Sequence[str] = (), replace: bool = False
) -> DataFrame:
    """Write a headerless CSV report, partitioned by the ``split_by`` columns.

    Fails if the report already exists, unless ``replace`` is set.
    """
    writer = (
        _create_overwrite_writer(report, path)
        if replace
        else _create_writer(report).mode("errorifexists")
    )
    writer.options(**_CSV_OPTIONS).partitionBy(*split_by).csv(path)
    return read_report(report.sparkSession, path, report.schema).select(report.columns)


def read_report(
    spark: SparkSession, path: str, schema: StructType | str = REPORT_SCHEMA
) -> DataFrame:
    """Read a CSV report. Titles are never null, so an empty title is read as an empty string."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path).fillna({"title": ""})


def _create_writer(frame: DataFrame) -> DataFrameWriter:
    return frame.write.options(**_FILE_OPTIONS)


def _create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    storage.require_replaceable(frame.sparkSession, path)
    return _create_writer(frame).mode("overwrite")
