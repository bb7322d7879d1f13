"""Input and output paths for the queries."""

from pyspark.sql import DataFrame, SparkSession

from crossgrain.sources import storage
from crossgrain.sources.scratch import new_scratch_path
from crossgrain.sources.tables import read_movies, read_ratings


class DataFolder:
    """A folder with one ``<table>.parquet`` per table.

    Delivered text may instead be stored raw: ``rating_files`` as a folder of text files,
    ``rating_lines`` and ``title_lines`` as a text file or a folder of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.ratings = f"{path}/ratings.parquet"
        self.movies = f"{path}/movies.parquet"
        self.feed = f"{path}/rating_feed.parquet"
        self.runs = f"{path}/report_runs.parquet"

    @property
    def files(self) -> str:
        """The path of the per-movie rating files."""
        return self._packed_or_plain("rating_files")

    @property
    def lines(self) -> str:
        """The path of the consolidated rating text."""
        return self._packed_or_plain("rating_lines")

    @property
    def titles(self) -> str:
        """The path of the title list."""
        return self._packed_or_plain("title_lines")

    def _packed_or_plain(self, name: str) -> str:
        parquet_path = f"{self._path}/{name}.parquet"
        return (
            parquet_path
            if storage.exists(self._spark, parquet_path)
            else f"{self._path}/{name}"
        )


def outputs(
    spark: SparkSession, output_dir: str | None, *param_names: str
) -> dict[str, str]:
    """Map a job's output parameters to paths under ``output_dir`` or a new scratch folder."""
    root = output_dir or new_scratch_path(spark)
    return {name: f"{root}/{name}" for name in param_names}


def read_stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings table from ``data_dir``."""
    return read_ratings(spark, DataFolder(spark, data_dir).ratings)


def read_stored_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movies table from ``data_dir``."""
    return read_movies(spark, DataFolder(spark, data_dir).movies)


def store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ratings and movies tables from ``data_dir``."""
    return read_stored_ratings(spark, data_dir), read_stored_movies(spark, data_dir)
