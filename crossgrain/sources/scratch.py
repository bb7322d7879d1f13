"""Checkpoint, stage and cache intermediate results so they tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession

from crossgrain.session import get_core_count
from crossgrain.sources.sinks import write_table
from crossgrain.sources.storage import make_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder: on a cluster the executors would
    not share it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="crossgrain-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage for persistent output."""
    return f"{get_checkpoint_root(spark)}/output-{uuid.uuid4().hex}"


def create_staging_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    return make_temporary_folder(spark, get_checkpoint_root(spark))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, truncating its lineage."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame, such as the ratings, as a temporary Parquet table.

    This has more setup overhead than ``checkpoint``, but the output is several times smaller
    and supports column pruning and predicate pushdown.
    """
    return write_table(frame, create_staging_folder(frame.sparkSession))


def stage_small(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame that is small relative to the shuffle partition count.

    Coalesces to one file per core to avoid writing a tiny file per shuffle partition.
    """
    return stage(frame.coalesce(get_core_count(frame.sparkSession)))


def measure(frame: DataFrame, **aggregates: Column) -> Row:
    """Collect named global aggregates as a single row for driver-side decisions."""
    return frame.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).collect()[0]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the context; lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
