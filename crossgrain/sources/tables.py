"""Table schemas and readers that enforce them."""

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from crossgrain.session import get_core_count, has_low_parallelism
from crossgrain.sources import storage

Schema = dict[str, str]

RATINGS: Schema = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "int",
    "review_date": "date",
}
EVENT_METADATA: Schema = {"received_at": "timestamp_ntz", "event_id": "bigint"}
RATING_EVENTS: Schema = RATINGS | EVENT_METADATA
MOVIES: Schema = {"movie_id": "bigint", "release_year": "int", "title": "string"}
REPORT_RUNS: Schema = {
    "run_id": "bigint",
    "min_raters": "int",
    "movie_count": "int",
    "user_count": "int",
}
ARCHIVED_FILES: Schema = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "body": "string",
}
LISTED_FILES: Schema = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "size_bytes": "bigint",
}
# Each row holds the lines that start in one byte range of a file, plus the file's header line.
FILE_BLOCKS: Schema = LISTED_FILES | {
    "start": "bigint",
    "lines_before": "bigint",
    "header": "binary",
    "content": "binary",
}
PACKED_BLOCKS: Schema = FILE_BLOCKS | {"checksum": "string"}
TEXT_LINES: Schema = {"line_text": "string"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def is_archive(path: str) -> bool:
    """Check whether a text input is a Parquet archive, based on its extension."""
    return path.rstrip("/").endswith(".parquet")


def read_table(
    spark: SparkSession, path: str, schema: Schema, optional: Collection[str] = ()
) -> DataFrame:
    """Read Parquet as ``schema``. A missing column is an error unless it is ``optional``."""
    return conform_to_schema(
        spark.read.parquet(storage.require_exists(spark, path)), path, schema, optional
    )


def read_output(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table that a job appends to; it is empty until the first write."""
    paths = [path] if storage.exists(spark, path) else []
    return spark.read.schema(to_ddl(schema)).parquet(*paths).select(*schema)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader, overriding Spark's default of skipping files over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new Parquet files in a folder."""
    try:
        source_schema = spark.read.parquet(storage.require_exists(spark, path)).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        source_schema = to_ddl(schema)
    # The file source accepts only folders and globs, so pass a single file as a glob.
    source_path = path if storage.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    return conform_to_schema(
        _create_stream_reader(spark, files_per_batch)
        .schema(source_schema)
        .parquet(source_path),
        path,
        schema,
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw ratings, including nulls and duplicates."""
    return read_table(spark, path, RATINGS)


def read_merged_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings with their event metadata, which is null for ratings not from the feed."""
    return read_table(spark, path, RATING_EVENTS, optional=EVENT_METADATA)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed events received so far, including duplicates."""
    return read_table(spark, path, RATING_EVENTS)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue, which has one row per movie."""
    return read_table(spark, path, MOVIES)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, a folder of text files or a ``.parquet`` table as ``line_text`` rows."""
    if is_archive(path):
        return read_table(spark, path, TEXT_LINES)
    return spark.read.text(storage.require_exists(spark, path)).toDF("line_text")


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but repartition low-parallelism input so parsing uses all cores."""
    lines = read_lines(spark, path)
    return (
        lines.repartition(get_core_count(spark))
        if has_low_parallelism(lines)
        else lines
    )


def conform_to_schema(
    df: DataFrame, path: str, schema: Schema, optional: Collection[str] = ()
) -> DataFrame:
    """Cast data read from ``path`` to ``schema``; missing ``optional`` columns become null."""
    source_cols = set(df.columns)
    missing_cols = [
        name for name in schema if name not in source_cols and name not in optional
    ]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    return df.selectExpr(
        *(
            f"CAST({name if name in source_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )
