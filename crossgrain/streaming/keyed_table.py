"""Versioned Parquet tables that support streaming upserts without a full rewrite."""

import logging
from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import first_per_group
from crossgrain.session import get_shuffle_partitions
from crossgrain.sources import storage
from crossgrain.sources.scratch import measure
from crossgrain.sources.sinks import write_partitioned_table, write_table
from crossgrain.sources.tables import Schema, to_ddl

log = logging.getLogger(__name__)

FOLD_EVERY = 8

_PAGE_ROWS = 1000
# An empty table that stores the schema, since an empty version has no file to infer it from.
_COLUMNS = "columns"


class KeyedTable:
    """A table with one row per key, stored as numbered versions that hold only changed rows.

    Version n is built from version n - 1 and one micro-batch, and is committed once its folder is
    complete. Replaying a batch is therefore idempotent, and readers never see a partial version.
    Every 8th version compacts the last 8, every 64th the last 64, and so on, which keeps the
    number of folders to read logarithmic in the number of batches. A row whose values are all
    null is a tombstone that deletes its key.

    Each version is hash-partitioned on the first key column, with one bucket per shuffle
    partition, and sorted by the last key column. A lookup of a few keys thus reads only the
    matching buckets, or only the matching pages of each. Folder names record the bucket count,
    so it can increase as the table grows.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Schema, values: Schema):
        self._spark = spark
        self._path = path
        self.keys = list(keys)
        self._values = list(values)
        self._schema = keys | values

    @staticmethod
    def open(spark: SparkSession, path: str) -> "KeyedTable":
        """Open the table at ``path``, reading its key columns from the schema metadata."""
        schemaless_table = KeyedTable(spark, path, {}, {})
        version = schemaless_table.latest_version()
        if version < 0:
            raise FileNotFoundError(f"no stream has written a table to {path}")
        keys, values = {}, {}
        for field in spark.read.parquet(f"{path}/{_COLUMNS}").drop("version").schema:
            target_schema = keys if field.metadata["is_key"] else values
            target_schema[field.name] = field.dataType.simpleString()
        return KeyedTable(spark, path, keys, values)

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        for version in self._versions():
            if storage.is_complete(self._spark, self._folder(version)):
                return version
        return -1

    def read(
        self, version: int | None = None, matching: Lookup | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``matching`` filters on a subset of the key columns before any shuffle.
        """
        layer_versions = _get_layer_versions(
            self.latest_version() if version is None else version
        )
        df = self._scan(layer_versions, matching)
        if matching and layer_versions:
            df = matching.matching(df, skewed=len(matching.on) < len(self.keys))
        if len(layer_versions) > 1:
            df = self._newest(df)
        return df.dropna(how="all", subset=self._values).drop("version")

    def upsert(self, rows: DataFrame, version: int) -> DataFrame:
        """Upsert ``rows`` (one per key) as ``version`` and return them as stored."""
        if storage.exists(self._spark, self._folder(version + 1)):
            raise RuntimeError(f"{self._path} is ahead of the stream's checkpoint")
        typed_columns = (
            F.col(name)
            .cast(data_type)
            .alias(name, metadata={"is_key": name in self.keys})
            for name, data_type in self._schema.items()
        )
        layer_df = rows.select(
            *typed_columns, F.lit(version).cast("bigint").alias("version")
        )
        versions_to_compact = sorted(
            set(_get_layer_versions(version - 1)) - set(_get_layer_versions(version))
        )
        if versions_to_compact:
            layer_df = self._newest(
                layer_df.unionByName(self._scan(versions_to_compact))
            )
        if version == 0:
            write_table(layer_df.limit(0), f"{self._path}/{_COLUMNS}")
        bucketed_df = layer_df.withColumn(
            "bucket", self._bucket(get_shuffle_partitions(self._spark))
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys[::-1]
        )
        write_partitioned_table(
            sorted_df, self._folder(version), ["bucket"], _PAGE_ROWS
        )
        return self._scan([version]).filter(F.col("version") == version).drop("version")

    def superseded(self) -> list[str]:
        """List the folders no longer needed to read the latest version or replay its batch."""
        latest = self.latest_version()
        required_versions = {
            *_get_layer_versions(latest),
            *_get_layer_versions(latest - 1),
        }
        return [
            self._folder(n)
            for n in self._versions()
            if n < latest and n not in required_versions
        ]

    def _versions(self) -> list[int]:
        names = storage.list_child_names(self._spark, self._path)
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)

    def _folder(self, version: int) -> str:
        return f"{self._path}/{version:010d}"

    def _bucket(self, num_buckets: int) -> Column:
        bucket_key = self.keys[0]
        bucket_id = F.pmod(
            F.xxhash64(F.col(bucket_key).cast(self._schema[bucket_key])),
            F.lit(num_buckets),
        )
        return F.concat(bucket_id, F.lit(f"-of-{num_buckets}"))

    def _scan(
        self, versions: Sequence[int], matching: Lookup | None = None
    ) -> DataFrame:
        folders = [self._folder(version) for version in versions]
        if matching and self.keys[0] in matching.on:
            folders = list(self._bucket_folders(folders, matching.table))
        reader = self._spark.read.schema(to_ddl(self._schema | {"version": "bigint"}))
        return reader.parquet(*folders, recursiveFileLookup=True)

    def _bucket_folders(self, folders: Sequence[str], keys: DataFrame) -> Iterator[str]:
        """Prune the version folders to the buckets that may contain any of ``keys``."""

        @cache
        def get_matching_buckets(num_buckets: int) -> list[str]:
            return measure(
                keys, touched=F.collect_set(self._bucket(num_buckets))
            ).touched

        for folder in folders:
            names = storage.list_child_names(self._spark, folder)
            if first_bucket := next(
                (name for name in names if name.startswith("bucket=")), None
            ):
                paths = (
                    f"{folder}/bucket={bucket}"
                    for bucket in get_matching_buckets(int(first_bucket.split("-")[-1]))
                )
                yield from (path for path in paths if storage.exists(self._spark, path))
            else:
                yield folder

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_group(rows, [F.desc("version")], self.keys)


class RunningTotals(KeyedTable):
    """Running rating count (``rows``), sum (``stars``) and ``mean_rating`` for each key.

    The columns named in ``bitmaps`` are aggregated across increments with a bitwise OR.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Schema, bitmaps: Sequence[str] = ()
    ):
        self._merges = dict.fromkeys(["rows", "stars"], F.sum) | dict.fromkeys(
            bitmaps, F.bit_or
        )
        values = dict.fromkeys(self._merges, "bigint") | {"mean_rating": "double"}
        super().__init__(spark, path, keys, values)

    def add(self, increments: DataFrame, version: int) -> None:
        """Write ``version`` by applying increments, which may be negative or share a key."""
        totals_df = self._summed(increments)
        if version > 0:
            changes_lookup = Lookup(totals_df, self.keys)
            previous_df = self.read(version - 1, matching=changes_lookup).drop(
                "mean_rating"
            )
            totals_df = self._summed(changes_lookup.table.unionByName(previous_df))
        self.upsert(
            totals_df.withColumn("mean_rating", F.col("stars") / F.col("rows")), version
        )

    def _summed(self, increments: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self._merges.items()
        )
        return increments.groupBy(self.keys).agg(*agg_exprs)


def snapshot_table(spark: SparkSession, *, table: str, output: str) -> DataFrame:
    """Export the current rows of a keyed table as plain Parquet for external readers."""
    storage.validate_paths(spark, reads=[table], replaces=[output])
    source = KeyedTable.open(spark, table)
    for folder in source.superseded():
        log.info("The stream no longer needs %s", folder)
    return write_table(source.read(), output)


def to_increments(ratings: DataFrame, keys: Sequence[str], sign: int = 1) -> DataFrame:
    """Convert ratings to ``RunningTotals`` increments; a ``sign`` of -1 retracts them."""
    stars = F.col("rating").cast("bigint") * sign
    return ratings.select(*keys, F.lit(sign).alias("rows"), stars.alias("stars"))


def _get_layer_versions(version: int) -> list[int]:
    """Return the versions needed to reconstruct the table as of ``version``, newest first."""
    layer_versions = []
    while version >= 0:
        layer_versions.append(version)
        span = 1
        while version and version % (span * FOLD_EVERY) == 0:
            span *= FOLD_EVERY
        version -= span
    return layer_versions
