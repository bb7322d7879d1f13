"""Read deliveries of per-movie rating files as numbered lines.

The movie ID appears only in a file's header, so it must be propagated to every line. Small
files are read whole, which avoids a shuffle. A popular movie's file can make up a large share
of the delivery, so large files are split into blocks and processed in parallel to limit skew.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrain.functions.fields import (
    split_into_line_blocks,
    header_key,
    parse_integer_field,
    lines_of,
)
from crossgrain.operators.lookup import Lookup
from crossgrain.session import (
    get_core_count,
    has_low_parallelism,
    get_shuffle_partitions,
)
from crossgrain.sources import storage, tables
from crossgrain.sources.folders import BLOCK_BYTES, TextFolder
from crossgrain.sources.scratch import checkpoint, measure
from crossgrain.sources.sinks import append_table

LINE_COLUMNS = [
    "file_path",
    "modified_at",
    "movie_key",
    "movie_id",
    "line_no",
    "line_text",
]

_BLOCK_LINES = 4096


def in_subfolder() -> Column:
    """Check whether ``file_path`` is in a subfolder of the delivery; such files are skipped."""
    return F.col("file_path").contains("/")


class Delivery(ABC):
    """A set of rating files.

    Lines are returned with ``LINE_COLUMNS``. ``line_no`` starts at 1 for the header,
    ``movie_key`` is the raw header text before the colon, and ``movie_id`` is that key parsed
    as an integer, or null if invalid.
    """

    # Whether a running ``arrivals`` stream discovers new files without being recreated.
    follows_arrivals = True

    @abstractmethod
    def files(self) -> DataFrame:
        """Return ``file_path`` and ``modified_at`` for all files, even empty or nested ones."""

    @abstractmethod
    def lines(self, only: DataFrame | None = None) -> DataFrame:
        """Return the lines of top-level files; ``only`` selects a subset of ``files``."""

    @abstractmethod
    def arrivals(self, files_per_batch: int, state_path: str) -> DataFrame:
        """Stream incoming files of any age, storing state in ``state_path`` if needed."""

    @abstractmethod
    def lines_of_batch(self, batch: DataFrame) -> DataFrame:
        """Return the lines of one micro-batch from ``arrivals``."""


def open_delivery(spark: SparkSession, path: str) -> Delivery:
    """Open the delivery at ``path``, either a folder of text files or a ``.parquet`` archive."""
    return (
        ArchiveDelivery(spark, path)
        if tables.is_archive(path)
        else FolderDelivery(spark, path)
    )


class ArchiveDelivery(Delivery):
    """A Parquet archive with either one row per file (text in ``body``) or packed blocks."""

    def __init__(self, spark: SparkSession, path: str, large_file_bytes: int = 1 << 20):
        self._spark = spark
        self._path = path
        self._large_file_bytes = large_file_bytes
        archive_df = spark.read.parquet(storage.require_exists(spark, path))
        self._in_blocks = (
            "checksum" in archive_df.columns and "body" not in archive_df.columns
        )
        self._schema = (
            tables.PACKED_BLOCKS if self._in_blocks else tables.ARCHIVED_FILES
        )
        self._rows = tables.conform_to_schema(archive_df, path, self._schema)

    def files(self) -> DataFrame:
        files = (
            self._rows.filter(F.col("start") == 0) if self._in_blocks else self._rows
        )
        return files.select("file_path", "modified_at")

    def lines(self, only: DataFrame | None = None) -> DataFrame:
        if only is None:
            return self.lines_of_batch(self._rows)
        # The time range filter is pushed down to the scan so it can skip row groups.
        bound_exprs = (agg("modified_at").cast("string") for agg in (F.min, F.max))
        bounds = (
            F.lit(bound).cast("timestamp_ntz")
            for bound in measure(only, span=F.array(*bound_exprs)).span
        )
        in_range_df = self._rows.filter(F.col("modified_at").between(*bounds))
        return self.lines_of_batch(_filter_by_files(in_range_df, only))

    def arrivals(self, files_per_batch: int, state_path: str) -> DataFrame:
        return tables.stream_table(
            self._spark, self._path, self._schema, files_per_batch
        )

    def lines_of_batch(self, batch: DataFrame) -> DataFrame:
        files = batch.filter(~in_subfolder())
        if self._in_blocks:
            return _explode_blocks(files)
        if has_low_parallelism(files):
            return _repartition_and_explode_bodies(files, get_core_count(self._spark))
        is_large = F.octet_length("body") > self._large_file_bytes
        large_file_lines = _repartition_and_explode_bodies(
            files.filter(is_large), get_shuffle_partitions(self._spark)
        )
        return _explode_bodies(files.filter(~is_large)).union(large_file_lines)


class FolderDelivery(Delivery):
    """A folder of regular files, all read as UTF-8 text regardless of name or size.

    The file listing is computed on first access to the files or lines, then cached.
    """

    follows_arrivals = False

    def __init__(self, spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES):
        self._spark = spark
        self._folder = TextFolder(spark, path, block_bytes)

    @cached_property
    def _listing(self) -> DataFrame:
        return self._folder.listing()

    def files(self) -> DataFrame:
        return self._listing.select("file_path", "modified_at")

    def lines(self, only: DataFrame | None = None) -> DataFrame:
        return self.lines_of_batch(
            self._listing if only is None else _filter_by_files(self._listing, only)
        )

    def arrivals(self, files_per_batch: int, state_path: str) -> DataFrame:
        # Spark's file source skips hidden files, so stream manifests of the new files instead.
        storage.make_folder(self._spark, state_path)
        known_files = tables.read_output(self._spark, state_path, tables.LISTED_FILES)
        new_files = checkpoint(
            self._folder.listing().join(known_files, "file_path", "anti")
        )
        if not new_files.isEmpty():
            append_table(new_files.hint("rebalance"), state_path, files_per_batch)
        return tables.stream_table(self._spark, state_path, tables.LISTED_FILES, 1)

    def lines_of_batch(self, batch: DataFrame) -> DataFrame:
        return _explode_blocks(self._folder.blocks(batch.filter(~in_subfolder())))


def _filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    return Lookup(files.select("file_path"), ["file_path"], stored=True).matching(
        df, False
    )


def _strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def _with_header(df: DataFrame, text: Column) -> DataFrame:
    keyed_df = df.withColumn("movie_key", header_key(text))
    return keyed_df.withColumn(
        "movie_id", parse_integer_field(F.col("movie_key"), "bigint")
    )


def _explode_lines(df: DataFrame, text_col: str, line_offset: Column) -> DataFrame:
    lines = df.select(
        "*", F.posexplode(lines_of(F.col(text_col))).alias("index", "line_text")
    )
    line_no = line_offset.cast("bigint") + F.col("index") + 1
    return lines.withColumn("line_no", line_no).select(LINE_COLUMNS)


def _explode_bodies(files: DataFrame) -> DataFrame:
    """Explode each ``body`` into lines without a shuffle."""
    return _explode_lines(_with_header(files, F.col("body")), "body", F.lit(0))


def _repartition_and_explode_bodies(files: DataFrame, num_partitions: int) -> DataFrame:
    """Split each ``body`` into blocks, repartition them and explode them into lines."""
    indexed_blocks = F.posexplode(
        split_into_line_blocks(F.col("body"), _BLOCK_LINES)
    ).alias("block_no", "block")
    blocks = (
        _with_header(files, F.col("body"))
        .select("file_path", "modified_at", "movie_key", "movie_id", indexed_blocks)
        .repartition(num_partitions, "file_path", "block_no")
    )
    return _explode_lines(blocks, "block", F.col("block_no") * _BLOCK_LINES)


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode ``FILE_BLOCKS`` rows into lines without a shuffle."""
    header, text = (F.col(name).cast("string") for name in ("header", "content"))
    text = F.when(F.col("start") == 0, _strip_byte_order_mark(text)).otherwise(text)
    keyed_df = _with_header(
        blocks.withColumn("text", text), _strip_byte_order_mark(header)
    )
    return _explode_lines(keyed_df, "text", F.col("lines_before"))
