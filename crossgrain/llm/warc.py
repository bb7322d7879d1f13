"""A deterministic, sharded WARC writer and the matching reader.

An archive is a folder of ``pages-<range>-<number>.warc.gz`` files and a Parquet ``manifest``.
A task writes each file under a temporary name and renames it on completion. Writes are idempotent:
every task attempt produces the same bytes, so the order of renames doesn't matter. Spark commits
the manifest after all tasks have succeeded, and readers open only the files that it lists.
"""

import hashlib
import io
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossgrain.llm import warc_records
from crossgrain.llm.columns import range_index
from crossgrain.llm.texts import iter_rows, encode_utf8
from crossgrain.llm.warc_records import Capture
from crossgrain.operators.salting import salted_join
from crossgrain.session import get_shuffle_partitions
from crossgrain.sources import storage
from crossgrain.sources.raw_files import resolve_filesystem
from crossgrain.sources.scratch import measure, stage
from crossgrain.sources.sinks import write_table

MANIFEST = "manifest"

_MANIFEST_FIELDS = "file string, records bigint, bytes bigint, sha256 string, first_url string, last_url string"
_RECORD_FIELDS = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, target_uri string, record_id string, refers_to_record string, file string"
)
_KEY_TYPE = "struct<url: string, page_id: bigint>"
_HEADER_BYTES = 512
_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 500_000
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding settings for an archive, independent of the cluster and its configuration.

    Attributes:
        range_bytes: the approximate uncompressed size that one task sorts and writes.
        min_ranges: the minimum number of tasks that a small input is spread over.
        file_bytes: the maximum compressed file size, which only a single-page file may exceed.
        compression: the gzip level.
    """

    range_bytes: int = 1 << 30
    min_ranges: int = 16
    file_bytes: int = 128 << 20
    compression: int = 4


DEFAULT_LAYOUT = ArchiveLayout()
UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_TIME,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Records are globally sorted by URL and id. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: pages with the smallest id become response records, and the rest become
    revisit records that refer to the first response. Null ids sort last. Null html is written as
    an empty payload, and a missing URL as ``about:blank``. Duplicate rows each get a record with
    a unique id. Other columns are not stored. An empty input produces an empty manifest.

    ``folder`` must be a new path on storage that executors can access through ``pyarrow.fs``.
    """
    spark = pages.sparkSession
    storage.validate_paths(spark, reads=[], creates=[folder])
    folder = storage.qualify_path(spark, folder)
    payload = encode_utf8(F.col("html"))
    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        F.sha2(payload, 256).alias("content"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        payload.alias("payload"),
    )
    metadata = stage(records.drop("sha1", "payload"))
    bounds = _compute_range_bounds(metadata, layout)
    partitioned = (
        records.unionByName(
            _build_revisit_markers(metadata, min_revisit_bytes),
            allowMissingColumns=True,
        )
        .withColumn("range", range_index(_sort_key(), bounds, _KEY_TYPE))
        .repartitionById(len(bounds) + 1, F.col("range"))
        .sortWithinPartitions("range", _sort_key(), "url", "page_id", "content", "sha1")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_FIELDS))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, rows in groupby(iter_rows(batches), itemgetter("range")):
            entries = list(_write_range(rows, folder, range_id, date, layout))
            yield pa.RecordBatch.from_pylist(entries, schema)

    return write_table(
        partitioned.mapInArrow(write_partition, _MANIFEST_FIELDS),
        f"{folder}/{MANIFEST}",
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive as one row per page; ``payload`` is null for revisit records.

    Files are streamed. The read fails if a record's digests don't match, a file's record count
    differs from the manifest, or the archive was never committed.
    """
    folder = storage.qualify_path(spark, folder)
    if not storage.is_complete(spark, f"{folder}/{MANIFEST}"):
        raise FileNotFoundError(f"{folder} has no committed manifest")
    fields = _RECORD_FIELDS + (", payload binary" if payloads else "")
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in iter_rows(batches):
            for pages in _read_file(folder, entry["file"], entry["records"]):
                yield pa.RecordBatch.from_pylist(pages, schema)

    manifest = spark.read.schema(_MANIFEST_FIELDS).parquet(f"{folder}/{MANIFEST}")
    files = manifest.select("file", "records").repartition(
        get_shuffle_partitions(spark)
    )
    return files.mapInArrow(read_partition, fields)


def _sort_key() -> Column:
    url = F.coalesce("url", F.lit(""))
    page_id = F.coalesce("page_id", F.lit(2**63 - 1))
    return F.struct(url.alias("url"), page_id.alias("page_id"))


def _compute_range_bounds(metadata: DataFrame, layout: ArchiveLayout) -> list[dict]:
    """Compute boundary keys that partition the pages into ranges of roughly equal byte size.

    Spark's range partitioner resamples in every job. To stay deterministic, pages are sampled by
    the hash of their key, with probability proportional to their size.
    """
    record_bytes = F.col("payload_bytes") + _HEADER_BYTES
    total_bytes = measure(metadata, bytes=F.sum(record_bytes)).bytes or 1
    num_ranges = max(layout.min_ranges, math.ceil(total_bytes / layout.range_bytes))
    num_samples = min(_SAMPLES_PER_RANGE * num_ranges, _MAX_SAMPLES)
    is_sampled = (
        F.pmod(F.xxhash64(_sort_key()), F.lit(total_bytes)) < record_bytes * num_samples
    )
    keys = (
        metadata.where(is_sampled)
        .select(_sort_key().alias("key"))
        .select("key.*")
        .distinct()
    )
    sample = sorted(keys.collect())
    split_indices = {len(sample) * i // num_ranges for i in range(1, num_ranges)} - {0}
    return [sample[index - 1].asDict() for index in sorted(split_indices)]


def _build_revisit_markers(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Build one marker row per distinct revisit page, referencing its ``original``.

    Each marker sorts directly before its page. A join would shuffle all payloads a second time.
    """
    precedence = F.struct(F.col("page_id").isNull().alias("nameless"), "page_id", "url")
    originals = stage(
        metadata.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("content")
        .agg(F.min(precedence).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    is_response = F.col("original.page_id").eqNullSafe(F.col("page_id"))
    revisits = salted_join(metadata, originals, ["content"]).where(~is_response)
    return revisits.select("page_id", "url", "content", "original").distinct()


class _ArchiveFile:
    """An archive file that is written to a temporary path and renamed on commit."""

    def __init__(self, folder: str, file_name: str, info_member: bytes):
        self._system, path = resolve_filesystem(folder)
        self._temporary = f"{path}/.{file_name}.{uuid.uuid4().hex}.open"
        self._final = f"{path}/{file_name}"
        self._system.create_dir(path)
        self._stream = self._system.open_output_stream(
            self._temporary, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self._entry = {"file": file_name, "records": 0}
        self.size = 0
        self._write(info_member)

    def add(self, member: bytes, url: str | None) -> None:
        """Append a page's compressed record."""
        self._write(member)
        self._entry["records"] += 1
        self._entry.setdefault("first_url", url)
        self._entry["last_url"] = url

    def commit(self) -> dict:
        """Rename the file to its final path and return its manifest entry."""
        self._stream.close()
        self._system.move(self._temporary, self._final)
        return self._entry | {"bytes": self.size, "sha256": self._digest.hexdigest()}

    def abandon(self) -> None:
        """Remove the temporary file, unless it was committed."""
        if not self._stream.closed:
            self._stream.close()
            self._system.delete_file(self._temporary)

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)


def _iter_gzip_members(
    rows: Iterator[dict], date: str, level: int
) -> Iterator[tuple[bytes, str | None]]:
    """Yield each page's compressed record and URL from sorted page rows and revisit markers."""
    for (page_id, url, _), group in groupby(
        rows, itemgetter("page_id", "url", "content")
    ):
        refers_to, duplicate_counter = None, count()
        for row in group:
            if original := row["original"]:
                refers_to = Capture(original["page_id"], original["url"])
                continue
            payload_args = (
                row["sha1"],
                row["payload_bytes"],
                refers_to or row["payload"],
            )
            record = warc_records.build_page_record(
                Capture(page_id, url), next(duplicate_counter), date, *payload_args
            )
            yield warc_records.compress(record, level), url


def _write_range(
    rows: Iterator[dict], folder: str, range_id: int, date: str, layout: ArchiveLayout
) -> Iterator[dict]:
    """Write sorted rows, rolling over to a new file when a record would exceed the size limit."""
    current_file, file_index = None, 0
    try:
        for member, url in _iter_gzip_members(rows, date, layout.compression):
            if (
                current_file is None
                or current_file.size + len(member) > layout.file_bytes
            ):
                if current_file is not None:
                    yield current_file.commit()
                file_name = f"pages-{range_id:06d}-{file_index:05d}.warc.gz"
                info_record = warc_records.build_info_record(file_name, date)
                info_member = warc_records.compress(info_record, layout.compression)
                current_file = _ArchiveFile(folder, file_name, info_member)
                file_index += 1
            current_file.add(member, url)
        yield current_file.commit()
    finally:
        if current_file is not None:
            current_file.abandon()


def _read_file(
    folder: str, file_name: str, expected_count: int
) -> Iterator[list[dict]]:
    """Yield a file's pages in batches of bounded size."""
    filesystem, path = resolve_filesystem(folder)
    batch, batch_bytes, page_count = [], 0, 0
    with filesystem.open_input_stream(f"{path}/{file_name}", "gzip") as stream:
        for page_count, page in enumerate(
            warc_records.read_pages(io.BufferedReader(stream)), 1
        ):
            batch.append(page | {"file": file_name})
            batch_bytes += len(page["payload"] or b"") + _HEADER_BYTES
            if batch_bytes >= _BATCH_BYTES or page_count == expected_count:
                yield batch
                batch, batch_bytes = [], 0
    if page_count != expected_count:
        raise ValueError(
            f"{file_name} holds {page_count} pages, but its manifest lists {expected_count}"
        )
