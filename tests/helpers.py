"""Helpers for building small test tables and comparing results."""

import contextlib
import importlib.util
import io
import math
import os
from dataclasses import dataclass, field
from datetime import UTC
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from crossgrain.operators.lookup import BROADCAST_SETTING
from crossgrain.queries import QUERIES
from crossgrain.sources import tables

NO_BROADCAST = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}

SCHEMAS = {
    "ratings": tables.RATINGS,
    "movies": tables.MOVIES,
    "rating_feed": tables.RATING_EVENTS,
    "rating_files": tables.ARCHIVED_FILES,
    "rating_lines": tables.TEXT_LINES,
    "title_lines": tables.TEXT_LINES,
    "report_runs": tables.REPORT_RUNS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


@dataclass
class Scenario:
    """An input data folder and the session settings to query it with."""

    path: str
    settings: dict[str, str] = field(default_factory=dict)


def get_sample_folder(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, table, rows):
    return spark.createDataFrame(
        to_arrow_table(table, rows), tables.to_ddl(SCHEMAS[table])
    )


def write_parquet(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), path)
    return str(path)


def write_data_folder(folder, **rows_by_table):
    """Write every table to ``folder``; tables not provided are written empty."""
    for table in SCHEMAS:
        write_parquet(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def write_text_files(folder, contents_by_name):
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def write_delivery(folder, files):
    """Write ``rating_files`` rows to disk as text files with their modification times."""
    write_text_files(folder, {name: content for name, _, content in files})
    for name, modified_at, _ in files:
        os.utime(folder / name, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    return str(folder)


def get_reference_sql(query_name):
    """Return the reference SQL for a query, or None if it has none."""
    module = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query_name.upper(), None)


def run_sql(data_dir, sql):
    """Run a DuckDB query over a data folder and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def sort_rows(rows):
    """Return the rows as tuples, sorted by their non-float values."""

    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted((tuple(row) for row in rows), key=sort_key)


def collect_sorted(df):
    return sort_rows(df.collect())


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12), (
                    actual_row,
                    expected_row,
                )
            else:
                assert left == right, (actual_row, expected_row)


def assert_matches_sql(df, data_dir, sql):
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def get_physical_plan(df):
    """Return the physical plan as text, from the root operator down to the scans."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_scanned_rows(df):
    """Count the rows output by Parquet scans; ``df`` must have been collected with AQE off."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    parquet_scans = (
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)
