"""List a folder of text files and read them as line-aligned blocks on the executors."""

import hashlib
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossgrain.session import get_core_count
from crossgrain.sources import raw_files, storage
from crossgrain.sources.scratch import checkpoint, measure
from crossgrain.sources.tables import (
    FILE_BLOCKS,
    LISTED_FILES,
    PACKED_BLOCKS,
    Schema,
    to_ddl,
)

BLOCK_BYTES = 4 << 20

_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 10_000


class TextFolder:
    """Reader for a folder's regular files, regardless of name or size, without decompression.

    Executors open the files through ``pyarrow.fs``, which supports mounted file systems, HDFS
    and common object stores.
    """

    def __init__(self, spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES):
        if not storage.is_folder(spark, storage.require_exists(spark, path)):
            raise NotADirectoryError(f"input is not a folder: {path}")
        self._spark = spark
        self._root = storage.qualify_path(spark, path)
        self._block_bytes = block_bytes

    def listing(self) -> DataFrame:
        """Return a ``LISTED_FILES`` snapshot of the folder, including empty and nested files."""
        root = self._root

        def list_file_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files = raw_files.list_files(root)
            while rows := list(itertools.islice(files, _BATCH_ROWS)):
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), ["path", "size", "micros"]
                )

        single_partition_df = self._spark.range(1, numPartitions=1)
        listing_df = single_partition_df.mapInArrow(
            list_file_batches, "path string, size bigint, micros bigint"
        )
        modified_at = F.timestamp_micros("micros").cast("timestamp_ntz")
        return checkpoint(
            listing_df.select("path", modified_at, "size").toDF(*LISTED_FILES)
        )

    def blocks(self, files: DataFrame) -> DataFrame:
        """Read the given files as ``FILE_BLOCKS`` rows, without opening any other file.

        A large file's blocks are distributed across tasks. Their line offsets come from a
        separate pass that counts line endings, so the text is never shuffled or persisted.
        """
        block_bytes = self._block_bytes
        file_size = F.col("size_bytes")
        stats = measure(
            files, bytes=F.sum(file_size + _OPEN_COST_BYTES), largest=F.max(file_size)
        )
        num_partitions = max(
            get_core_count(self._spark), (stats.bytes or 0) // _TASK_BYTES
        )

        def count_block_lines(file: pa.NativeFile, block: dict) -> Iterator[dict]:
            text = raw_files.read_lines(
                file, block["size_bytes"], block["start"], block["stop"]
            )
            yield {"lines": raw_files.count_line_ends(text)}

        def read_block(file: pa.NativeFile, block: dict) -> Iterator[dict]:
            size = block["size_bytes"]
            start = block["start"]
            stop = block["stop"]
            yield {
                "header": raw_files.read_lines(file, size, 0, 1),
                "content": raw_files.read_lines(file, size, start, stop),
            }

        offsets = F.sequence(F.lit(0).cast("bigint"), file_size - 1, F.lit(block_bytes))
        ranges = files.where(file_size > 0).withColumn("start", F.explode(offsets))
        ranges = ranges.withColumn("stop", F.col("start") + block_bytes)
        splits = ranges.where(file_size <= block_bytes).withColumn(
            "lines_before", F.lit(0).cast("bigint")
        )
        if (stats.largest or 0) > block_bytes:
            large_file_ranges = ranges.where(file_size > block_bytes).repartition(
                num_partitions, "file_path", "start"
            )
            line_counts = self._visit(
                large_file_ranges,
                count_block_lines,
                dict(ranges.dtypes) | {"lines": "bigint"},
            )
            running_total = F.sum("lines").over(
                Window.partitionBy("file_path").orderBy("start")
            )
            splits = splits.union(
                line_counts.withColumn("lines", running_total - F.col("lines"))
            )
        return self._visit(
            splits.repartition(num_partitions, "file_path", "start"),
            read_block,
            FILE_BLOCKS,
        )

    def packed(self, files: DataFrame) -> DataFrame:
        """Read the given files as ``PACKED_BLOCKS`` rows, with at least one block per file.

        The last block holds the SHA-256 checksum of the whole file. The checksum must be
        computed sequentially, so each file is read by a single task.
        """
        block_bytes = self._block_bytes
        stats = measure(files, bytes=F.sum(F.col("size_bytes") + _OPEN_COST_BYTES))
        num_partitions = max(
            get_core_count(self._spark), (stats.bytes or 0) // _TASK_BYTES
        )

        def pack_file(file: pa.NativeFile, _: dict) -> Iterator[dict]:
            size = file.size()
            digest = hashlib.sha256()
            line_offset = 0
            metadata = {
                "size_bytes": size,
                "header": raw_files.read_lines(file, size, 0, 1),
            }
            for start in range(0, max(size, 1), block_bytes):
                content = raw_files.read_lines(file, size, start, start + block_bytes)
                digest.update(content)
                checksum = digest.hexdigest() if start + block_bytes >= size else None
                offsets = {"start": start, "lines_before": line_offset}
                yield metadata | offsets | {"content": content, "checksum": checksum}
                line_offset += raw_files.count_line_ends(content)

        return self._visit(
            files.repartition(num_partitions, "file_path"), pack_file, PACKED_BLOCKS
        )

    def _visit(
        self,
        df: DataFrame,
        read_fn: Callable[[pa.NativeFile, dict], Iterator[dict]],
        schema: Schema,
    ) -> DataFrame:
        """Open each row's file and emit the row merged with each result of ``read_fn``."""
        root = self._root
        arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(schema)))

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, path = raw_files.resolve_filesystem(root)
            buffer, buffered_bytes = [], 0
            for row in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                with file_system.open_input_file(f"{path}/{row['file_path']}") as file:
                    for result in read_fn(file, row):
                        buffer.append(row | result)
                        buffered_bytes += len(result.get("content", b""))
                        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                            buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

        return df.mapInArrow(read_partition, to_ddl(schema))
