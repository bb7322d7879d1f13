"""Incremental, exactly-once loading of rating files by arrival date.

A load consists of the unprocessed files of one arrival date. It has its own partition,
``load_date=D/load_no=N``, in the ratings table, the quarantine and the ledger of loaded files;
``load_no`` is incremented when more files arrive for a previously loaded date. The ledger is
written last and acts as the commit. A load that fails before committing reuses the same partition
on retry and overwrites any partial output.

The ledger also records each file's movie id and row count, so no run rescans earlier loads.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossgrain.operators.lookup import Lookup
from crossgrain.plans.parsing import FILE_LINE_COLUMNS, divided, parse_file_lines
from crossgrain.sources import storage
from crossgrain.sources.deliveries import Delivery, in_subfolder, open_delivery
from crossgrain.sources.scratch import checkpoint, measure
from crossgrain.sources.sinks import write_partitions
from crossgrain.sources.tables import RATINGS, Schema, read_output

LOAD: Schema = {"load_date": "date", "load_no": "int"}
LOADED_RATINGS: Schema = RATINGS | {"file_path": "string"} | LOAD
LEDGER: Schema = {
    "file_path": "string",
    "movie_id": "bigint",
    "rows_loaded": "bigint",
} | LOAD


def load_new_files(
    spark: SparkSession,
    *,
    files: str,
    output: str,
    quarantine: str,
    ledger: str,
    days_per_pass: int = 31,
) -> DataFrame:
    """Incrementally load new rating files, oldest arrival date first.

    A backlog is processed in batches of ``days_per_pass`` days, reading only their new files.
    Returns the load history: one row per day with its file and row counts and the running totals.
    """
    if days_per_pass < 1:
        raise ValueError(f"days_per_pass must be at least 1, not {days_per_pass}")
    storage.validate_paths(spark, reads=[files], extends=[output, quarantine, ledger])
    delivery = open_delivery(spark, files)
    pending_files = checkpoint(
        _find_pending_files(delivery, read_output(spark, ledger, LEDGER))
    )
    load_dates = sorted(measure(pending_files, days=F.collect_set("load_date")).days)
    for start in range(0, len(load_dates), days_per_pass):
        batch_days = load_dates[start : start + days_per_pass]
        batch_files = pending_files.filter(
            F.col("load_date").between(batch_days[0], batch_days[-1])
        )
        file_loads = batch_files.drop("modified_at")
        lines = Lookup(file_loads, ["file_path"], stored=True).attach(
            delivery.lines(only=batch_files)
        )
        parsed = parse_file_lines(lines)
        with divided(parsed, LOADED_RATINGS, [*FILE_LINE_COLUMNS, *LOAD]) as (
            ratings,
            bad_lines,
        ):
            write_partitions(ratings, output, list(LOAD))
            write_partitions(bad_lines.hint("rebalance", *LOAD), quarantine, list(LOAD))
            write_partitions(
                _build_ledger_entries(file_loads, ratings).hint("rebalance", *LOAD),
                ledger,
                list(LOAD),
            )
    return _summarise_load_history(read_output(spark, ledger, LEDGER))


def _find_pending_files(delivery: Delivery, ledger: DataFrame) -> DataFrame:
    latest_loads = ledger.groupBy("load_date").agg(F.max("load_no").alias("load_no"))
    new_files = (
        delivery.files()
        .filter(~in_subfolder())
        .join(ledger, "file_path", "anti")
        .withColumn("load_date", F.col("modified_at").cast("date"))
    )
    with_load_no = Lookup(latest_loads, ["load_date"]).attach(new_files, "left")
    return with_load_no.withColumn("load_no", F.coalesce("load_no", F.lit(0)) + 1)


def _build_ledger_entries(files: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build one ledger row per loaded file, including files with no valid ratings."""
    row_counts = ratings.groupBy("file_path", "movie_id").agg(
        F.count("*").alias("rows_loaded")
    )
    return files.join(row_counts, "file_path", "left").fillna({"rows_loaded": 0})


def _summarise_load_history(ledger: DataFrame) -> DataFrame:
    new_movie_counts = (
        ledger.filter(F.isnotnull("movie_id"))
        .groupBy("movie_id")
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .agg(F.count("*").alias("new_movies"))
    )
    cumulative_window = Window.orderBy("load_date")
    return (
        ledger.groupBy("load_date")
        .agg(F.count("*").alias("files"), F.sum("rows_loaded").alias("rows_loaded"))
        .join(new_movie_counts, "load_date", "left")
        .fillna(0)
        .withColumn("total_rows", F.sum("rows_loaded").over(cumulative_window))
        .withColumn("total_movies", F.sum("new_movies").over(cumulative_window))
        .drop("new_movies")
    )
