"""Helpers for running streaming queries with ``foreachBatch``.

On restart, Spark replays the unfinished batch with the same id and input. Every write is keyed
by that id and overwrites any earlier attempt, so no input is lost or duplicated. A job stores its
checkpoint and its tables in one folder because they are only valid together.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrain.sources.sinks import write_table

# There is no watermark, so state is never evicted and must be stored on disk.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger options for a streaming job.

    Attributes:
        files_per_batch: the maximum number of input files per micro-batch.
        every: a trigger interval such as ``"1 minute"``. If unset, the job processes the
            available input and returns; run it again to resume.
    """

    files_per_batch: int = 10_000
    every: str | None = None

    def pause(self, spark: SparkSession) -> timedelta:
        """Parse ``every`` as a Spark SQL interval."""
        return spark.range(1).select(F.expr(f"INTERVAL '{self.every}'")).first()[0]


DEFAULT_STREAM_OPTIONS = StreamOptions()


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    options: StreamOptions,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint in ``folder``."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _use_state_store_defaults(stream.sparkSession):
        query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Write ``df`` to the ``batch_id=N`` partition of a Parquet table and return it as stored."""
    return write_table(df, f"{table_path}/batch_id={batch_id}")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas a partial
    aggregation combines them before the shuffle. The current timestamp is fixed per batch, so a
    row is new if and only if its first-seen and last-seen timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset state store configs; a query copies them when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
