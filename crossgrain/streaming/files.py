"""Streaming ingestion of rating files into a single table."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from crossgrain.plans.parsing import FILE_LINE_COLUMNS, divided, parse_file_lines
from crossgrain.sources.deliveries import open_delivery
from crossgrain.sources.storage import validate_paths
from crossgrain.sources.tables import RATINGS, Schema, read_output
from crossgrain.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    append_batch,
    run_batches,
)

TRACED_RATINGS: Schema = {"file_path": "string", "line_no": "bigint"} | RATINGS


def stream_files(
    spark: SparkSession,
    *,
    files: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append each incoming rating file to a ratings table exactly once.

    Ratings are written to ``output/ratings`` with their source file and line number. Malformed
    lines are written to ``output/quarantine``.
    """
    validate_paths(spark, reads=[files], extends=[output])
    delivery = open_delivery(spark, files)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed_lines = parse_file_lines(delivery.lines_of_batch(batch))
        with divided(parsed_lines, TRACED_RATINGS, FILE_LINE_COLUMNS) as (
            ratings,
            bad_lines,
        ):
            append_batch(ratings, f"{output}/ratings", batch_id)
            append_batch(bad_lines, f"{output}/quarantine", batch_id)

    def run_stream(options: StreamOptions) -> None:
        file_stream = delivery.arrivals(options.files_per_batch, f"{output}/arrivals")
        run_batches(file_stream, process_batch, output, options)

    while options.every and not delivery.follows_arrivals:
        run_stream(replace(options, every=None))
        time.sleep(options.pause(spark).total_seconds())
    run_stream(options)
    return read_output(spark, f"{output}/ratings", TRACED_RATINGS)
