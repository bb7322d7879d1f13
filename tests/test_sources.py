"""Test deliveries, sinks and path validation. The malformed text used here is synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from crossgrain.sources import scratch, tables
from crossgrain.sources.deliveries import ArchiveDelivery, FolderDelivery
from crossgrain.sources.raw_files import count_line_ends, read_lines
from crossgrain.sources.sinks import (
    REPORT_SCHEMA,
    read_report,
    write_report,
    write_table,
)
from crossgrain.sources.storage import FILE_PREFIX, validate_paths
from tests.helpers import (
    collect_sorted,
    write_delivery,
    write_parquet,
    write_text_files,
)
from tests.odd_data import TITLES, make_edge_case_tables

FILES = make_edge_case_tables(seed=3)["rating_files"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("delivery") / "in box+1%", FILES)


@pytest.fixture(params=["folder", "split folder", "archive", "split archive"])
def delivery(request, spark, folder, tmp_path, configure):
    """Provide FILES as a folder or archive; split variants read files over 2,000 bytes in blocks."""
    split_threshold = 2000 if "split" in request.param else 1 << 20
    if "split" in request.param:
        configure("spark.sql.files.maxPartitionBytes", "1000")
    if "folder" in request.param:
        return FolderDelivery(spark, folder, split_threshold)
    archive = write_parquet(tmp_path / "f.parquet", "rating_files", FILES)
    return ArchiveDelivery(spark, archive, split_threshold)


def test_lines_include_line_number_and_header(delivery):
    expected = []
    for name, modified_at, body in FILES:
        lines = (
            []
            if "/" in name
            else [line.decode() for line in body.encode().splitlines()]
        )
        for line_no, line in enumerate(lines, 1):
            expected.append((name, modified_at, lines[0].split(":")[0], line_no, line))
    assert collect_sorted(delivery.lines().drop("movie_id")) == sorted(expected)


def test_lists_files_and_filters_by_modification_day(delivery):
    assert collect_sorted(delivery.files()) == sorted(file[:2] for file in FILES)
    selected_files_df = delivery.files().filter(
        F.dayofmonth("modified_at").between(3, 6)
    )
    loaded_paths_df = (
        delivery.lines(only=selected_files_df).select("file_path").distinct()
    )
    assert collect_sorted(loaded_paths_df) == sorted(
        (name,)
        for name, modified_at, body in FILES
        if 3 <= modified_at.day <= 6 and body and "/" not in name
    )


def test_large_file_is_split_across_tasks(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "100000")
    body = "17:\n" + "".join(f"{line_no}\n" for line_no in range(2, 200_001))
    archive = write_parquet(
        tmp_path / "f.parquet", "rating_files", [("hot", datetime.now(), body)]
    )
    folder = write_text_files(tmp_path / "in", {"hot": body})
    for source in (
        ArchiveDelivery(spark, archive),
        FolderDelivery(spark, folder, 20_000),
    ):
        lines_df = source.lines().withColumn("task", F.spark_partition_id())
        valid_df = lines_df.filter("movie_id = 17 AND string(line_no) = line_text")
        rows_per_task = [
            row["count"] for row in valid_df.groupBy("task").count().collect()
        ]
        assert sum(rows_per_task) == 199_999
        assert max(rows_per_task) < sum(rows_per_task) / 3


@given(st.lists(st.sampled_from([b"\r", b"\n", b"ab", b"x" * 4094])), st.integers(1, 5))
def test_each_line_is_read_exactly_once_for_any_block_size(fragments, num_blocks):
    text = b"".join(fragments)
    block_size = len(text) // num_blocks + 1
    file = pa.BufferReader(text)
    blocks = [
        read_lines(file, len(text), offset, offset + block_size)
        for offset in range(0, len(text), block_size)
    ]
    assert [
        line for block in blocks for line in block.splitlines(True)
    ] == text.splitlines(True)
    assert sum(map(count_line_ends, blocks)) == len((text + b"end").splitlines()) - 1


@pytest.mark.parametrize("limit", [2, 1000])
def test_byte_order_mark_is_stripped_from_header(spark, tmp_path, limit):
    folder = write_text_files(tmp_path, {"a.txt": "\ufeff7:\nline"})
    lines_df = FolderDelivery(spark, folder, limit).lines()
    assert collect_sorted(lines_df.select("movie_id", "line_text")) == [
        (7, "7:"),
        (7, "line"),
    ]


def test_excluded_files_are_never_opened(spark, tmp_path):
    folder = write_text_files(
        tmp_path, {"a.txt": "7:", "b.txt": "8:", "old/c.txt": "9:"}
    )
    delivery = FolderDelivery(spark, folder)
    selected_files_df = delivery.files().filter("file_path <> 'b.txt'")
    for name in ("b.txt", "old/c.txt"):
        (tmp_path / name).unlink()
    assert collect_sorted(
        delivery.lines(only=selected_files_df).select("line_text")
    ) == [("7:",)]


def test_folder_delivery_requires_existing_directory(spark, folder):
    with pytest.raises(FileNotFoundError):
        FolderDelivery(spark, f"{folder}/nowhere")
    with pytest.raises(NotADirectoryError):
        FolderDelivery(spark, f"{folder}/m1.txt")


def test_report_titles_round_trip_through_standard_csv(spark, tmp_path):
    titles = [*TITLES, "a\r\nb", "a\rb", '\\"', "\t", "x" * 5000]
    dates = [None, date(1, 1, 1), date(1582, 10, 10), date(2023, 3, 7)]
    rows = [(user, title, 1000, dates[user % 4]) for user, title in enumerate(titles)]
    path = tmp_path / "report"
    assert (
        collect_sorted(
            write_report(spark.createDataFrame(rows, REPORT_SCHEMA), str(path))
        )
        == rows
    )

    records = []
    for part_file in path.glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.reader(csv_file)
    assert sorted(records) == sorted(
        [str(u), t, str(y), str(d or "")] for u, t, y, d in rows
    )


def test_report_is_overwritten_only_when_replace_is_set(spark, tmp_path):
    path = str(tmp_path / "report")
    first_df, second_df = (
        spark.createDataFrame([(n, "T", 2000, None)], REPORT_SCHEMA) for n in (1, 2)
    )
    write_report(first_df, path)
    with pytest.raises(AnalysisException):
        write_report(second_df, path)
    write_report(second_df, path, replace=True)
    assert collect_sorted(read_report(spark, path)) == [(2, "T", 2000, None)]


def test_rejects_table_missing_required_columns(spark, tmp_path):
    movies_path = write_parquet(tmp_path / "movies.parquet", "movies", [])
    with pytest.raises(ValueError, match="user_id, rating, review_date"):
        tables.read_ratings(spark, movies_path)


@pytest.mark.parametrize(
    "outputs", [["in"], ["in/out"], ["."], ["a", "a/b"], ["a/../in/"]]
)
def test_outputs_may_not_overlap_inputs_or_each_other(spark, tmp_path, outputs):
    source = write_text_files(tmp_path / "in", {"part-0": ""})
    with pytest.raises(ValueError, match="overlaps"):
        validate_paths(
            spark, reads=[source], replaces=[f"{tmp_path}/{name}" for name in outputs]
        )


def test_complete_and_partial_outputs_can_be_overwritten(spark, tmp_path):
    complete_path = str(tmp_path / "done")
    partial_path = str(tmp_path / "stopped")
    write_table(spark.range(5), complete_path)
    write_text_files(
        tmp_path / "stopped", {"_temporary/0": "", f"{FILE_PREFIX}-00000": "cut off"}
    )
    validate_paths(
        spark, [], replaces=[complete_path, partial_path, f"{complete_path}2"]
    )
    for path in (complete_path, partial_path):
        assert collect_sorted(write_table(spark.range(1), path)) == [(0,)]


@pytest.mark.parametrize("name", ["notes", "notes/today", "foreign table", "mixed"])
def test_unrelated_files_are_never_overwritten(spark, tmp_path, name):
    spark.range(5).write.parquet(str(tmp_path / "foreign table"))
    write_table(spark.range(5), str(tmp_path / "mixed"))
    write_text_files(tmp_path, {"notes/today": "", "mixed/notes": ""})
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        validate_paths(spark, [], replaces=[f"{tmp_path}/{name}"])
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), f"{tmp_path}/{name}")
    assert set(tmp_path.rglob("*")) == paths_before


def test_staged_tables_use_unique_directories_under_checkpoint_root(spark):
    first_file, second_file = (
        scratch.stage(spark.range(0, 1, 1, 1)).inputFiles()[0] for _ in range(2)
    )
    assert Path(first_file).parent != Path(second_file).parent
    assert Path(first_file).parents[1] == Path(scratch.get_checkpoint_root(spark))


class SessionStub:
    """Minimal SparkSession stub for resolving the checkpoint directory."""

    def __init__(self, master, settings):
        checkpoint_dirs = [None]
        self.conf = settings
        self.sparkContext = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )


def test_cluster_requires_configured_checkpoint_directory():
    configured_session = SessionStub(
        "yarn", {scratch.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert scratch.new_scratch_path(configured_session).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SessionStub("yarn", {}))
