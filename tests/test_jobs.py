"""Batch job tests on synthetic data in real files: side outputs, reruns and failure recovery."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from crossgrain import ReportSettings
from crossgrain.jobs import incremental, ingest, maintenance, reports
from crossgrain.queries import upkeep_sql
from crossgrain.sources.tables import RATINGS
from tests.helpers import (
    assert_matches_sql,
    sort_rows,
    collect_sorted,
    write_data_folder,
    write_parquet,
    write_text_files,
)
from tests.odd_data import make_edge_case_tables

EDGE_CASE_TABLES = make_edge_case_tables(seed=4)
DAY = date(2021, 5, 6)
BODIES = {
    "a.txt": "1:\n 11,5,2021-05-06\n12,4,2021-05-06\n1,2,3,4\n",
    "b.txt": "2:resent\r\n11,2,2021-05-06\r\n1,2,34,5\r\n12,5,2021-05-06",
    "old/a.txt": "1:\n11,1,2020-01-01\n",
    "empty.txt": "",
}
LOADED = [(11, 1, 5, DAY), (11, 2, 2, DAY), (12, 1, 4, DAY), (12, 2, 5, DAY)]
REJECTED = [("a.txt", 4, "1,2,3,4", "short"), ("b.txt", 3, "1,2,34,5", "bad_date")]


@pytest.fixture
def files(tmp_path):
    return write_text_files(tmp_path / "files", BODIES)


@pytest.fixture
def titles(tmp_path):
    write_text_files(
        tmp_path, {"titles.txt": '1,NULL,Old, One\n2,2004,Say "Two"\n3,abcd,X\n'}
    )
    return str(tmp_path / "titles.txt")


@pytest.fixture
def odd(tmp_path):
    return write_data_folder(tmp_path / "odd", **EDGE_CASE_TABLES)


def read_output_lines(folder):
    part_files = Path(folder).glob("part-*")
    return sorted(
        line for path in part_files for line in path.read_text("utf-8").splitlines()
    )


def deliver_file(folder, file_name, arrival_day, content):
    write_text_files(Path(folder), {file_name: content})
    os.utime(
        f"{folder}/{file_name}",
        (0, datetime(2024, 1, arrival_day, 23, 59, tzinfo=UTC).timestamp()),
    )


def test_consolidation_appends_movie_key_and_overwrites_output(spark, files, paths):
    outputs = paths("output")
    ingest.consolidate_files(spark, files=files, **outputs)
    write_text_files(Path(files), {"a.txt": " x :\nanything at all"})
    ingest.consolidate_files(spark, files=files, **outputs)
    assert read_output_lines(outputs["output"]) == [
        "1,2,34,5,2",
        "11,2,2021-05-06,2",
        "12,5,2021-05-06,2",
        "anything at all, x ",
    ]


def test_missing_input_preserves_existing_output(spark, files, paths):
    outputs = paths("output")
    ingest.consolidate_files(spark, files=files, **outputs)
    with pytest.raises(FileNotFoundError):
        ingest.consolidate_files(spark, files=f"{files}-gone", **outputs)
    assert len(read_output_lines(outputs["output"])) == 5


def test_empty_folder_loads_no_rows(spark, tmp_path, paths):
    empty_folder = write_text_files(tmp_path / "empty", {})
    assert ingest.load_files(
        spark, files=empty_folder, **paths("output", "quarantine")
    ).isEmpty()


def test_audit_reports_every_file_in_folder(spark, files, paths):
    assert collect_sorted(
        ingest.audit_files(spark, files=files, **paths("output"))
    ) == [
        ("a.txt", "ok", 1, 3, 1, 2, 0),
        ("b.txt", "ok", 2, 3, 0, 2, 1),
        ("empty.txt", "empty", None, 0, 0, 0, 0),
        ("old/a.txt", "subfolder", None, 0, 0, 0, 0),
    ]


def test_report_from_files_writes_all_outputs_and_refuses_to_overwrite(
    spark, files, titles, paths
):
    outputs = paths("consolidated", "quarantine", "output")
    job_kwargs = dict(
        files=files, titles=titles, settings=ReportSettings(2, 2, 2), **outputs
    )
    reports.report_from_files(spark, **job_kwargs)
    expected_lines = [
        '11,"Old, One",1000,2021-05-06',
        '12,"Say ""Two""",2004,2021-05-06',
    ]
    assert read_output_lines(outputs["output"]) == expected_lines
    assert (
        collect_sorted(spark.read.parquet(f"{outputs['quarantine']}/ratings"))
        == REJECTED
    )
    assert collect_sorted(spark.read.parquet(f"{outputs['quarantine']}/titles")) == [
        ("3,abcd,X", "bad_year")
    ]

    write_text_files(Path(files), {"c.txt": "1:\n13,1,2021-05-06"})
    with pytest.raises(FileExistsError):
        reports.report_from_files(spark, **job_kwargs)
    assert read_output_lines(outputs["output"]) == expected_lines
    assert collect_sorted(spark.read.parquet(outputs["consolidated"])) == LOADED


def test_report_from_lines_reads_consolidated_text(spark, files, titles, paths):
    lines_path = paths("lines")["lines"]
    ingest.consolidate_files(spark, files=files, output=lines_path)
    outputs = paths("quarantine", "output")
    settings = ReportSettings(2, 2, 1)
    report_df = reports.report_from_lines(
        spark, lines=lines_path, titles=titles, settings=settings, **outputs
    )
    assert collect_sorted(report_df) == [(11, "Old, One", 1000, DAY)]
    quarantined_df = spark.read.parquet(f"{outputs['quarantine']}/ratings")
    assert collect_sorted(quarantined_df) == [("1,2,34,5,2", "bad_date")]


def test_export_and_load_round_trip_is_lossless(spark, tmp_path, paths):
    boundary_rows = [
        (-(2**63), 2**63 - 1, -(2**31), date(1, 1, 1)),
        (0, 0, 2**31 - 1, date.max),
    ]
    rows = EDGE_CASE_TABLES["ratings"] + boundary_rows + [(1, 1, 1, date(1582, 10, 10))]
    ratings_path = write_parquet(tmp_path / "ratings.parquet", "ratings", rows)
    text_path, quarantine_path = paths("text", "nulls").values()
    ingest.export_ratings(
        spark, ratings=ratings_path, output=text_path, quarantine=quarantine_path
    )
    loaded_df = ingest.load_lines(
        spark, lines=text_path, **paths("output", "quarantine")
    )
    assert collect_sorted(loaded_df) == sort_rows(
        row for row in rows if None not in row
    )
    quarantined_df = spark.read.parquet(quarantine_path).drop("reason")
    assert collect_sorted(quarantined_df) == sort_rows(
        row for row in rows if None in row
    )


def test_loaded_and_quarantined_counts_sum_to_input_count(spark, odd, paths):
    outputs = paths("output", "quarantine")
    loaded_df = ingest.load_lines(spark, lines=f"{odd}/rating_lines.parquet", **outputs)
    quarantined_df = spark.read.parquet(outputs["quarantine"])
    assert loaded_df.count() + quarantined_df.count() == len(
        EDGE_CASE_TABLES["rating_lines"]
    )


def test_sweep_partitions_reports_by_run_and_quarantines_invalid_runs(
    spark, odd, paths
):
    outputs = paths("quarantine", "output")
    inputs = {name: f"{odd}/{name}.parquet" for name in ("ratings", "movies")}
    result_df = reports.report_sweep(
        spark, runs=f"{odd}/report_runs.parquet", **inputs, **outputs
    )
    partitions = {path.name for path in Path(outputs["output"]).glob("run_id=*")}
    assert (
        partitions
        == {f"run_id={row.run_id}" for row in result_df.collect()}
        >= {"run_id=3"}
    )
    invalid_df = spark.read.parquet(outputs["quarantine"]).select("run_id", "reason")
    assert collect_sorted(invalid_df) == [
        (8, "movie_count_below_1"),
        (9, "user_count_below_1"),
    ]


def test_merge_feed_in_overlapping_batches_matches_single_merge(
    spark, odd, tmp_path, paths
):
    events = EDGE_CASE_TABLES["rating_feed"]
    ratings_path = f"{odd}/ratings.parquet"
    for batch_id, batch in enumerate([events[1000:], events[:1200], events[1000:]]):
        feed_path = write_parquet(
            tmp_path / f"feed{batch_id}.parquet", "rating_feed", batch
        )
        output_path = str(tmp_path / f"merged{batch_id}")
        merged_df = maintenance.merge_feed(
            spark,
            ratings=ratings_path,
            feed=feed_path,
            output=output_path,
            **paths("quarantine"),
        )
        ratings_path = output_path
    assert_matches_sql(merged_df, odd, upkeep_sql.UPSERT_RATING_FEED)
    quarantined_df = spark.read.parquet(paths("quarantine")["quarantine"]).drop(
        "reason"
    )
    assert collect_sorted(quarantined_df) == sort_rows(
        e for e in batch if None in (e[0], e[2])
    )


def test_merge_titles_is_idempotent(spark, odd, paths):
    first_path, second_path = paths("first", "second").values()
    job_kwargs = dict(titles=f"{odd}/title_lines.parquet", **paths("quarantine"))
    first_df = maintenance.merge_titles(
        spark, movies=f"{odd}/movies.parquet", output=first_path, **job_kwargs
    )
    second_df = maintenance.merge_titles(
        spark, movies=first_path, output=second_path, **job_kwargs
    )
    assert collect_sorted(first_df.drop("outcome")) == collect_sorted(
        second_df.drop("outcome")
    )
    assert {row.outcome for row in first_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
        "kept",
    }
    assert {row.outcome for row in second_df.collect()} == {"unchanged", "kept"}


def test_reload_replaces_all_ratings_per_movie_and_is_idempotent(
    spark, files, tmp_path, paths
):
    unaffected_rows = [(None, 3, None, None)] * 2
    ratings_path = write_parquet(
        tmp_path / "ratings.parquet", "ratings", [(99, 1, 1, DAY), *unaffected_rows]
    )
    for output_path in paths("first", "second").values():
        maintenance.reload_movies(
            spark,
            ratings=ratings_path,
            files=files,
            output=output_path,
            **paths("quarantine"),
        )
        assert (
            collect_sorted(spark.read.parquet(output_path)) == LOADED + unaffected_rows
        )
        ratings_path = output_path


def test_incremental_load_processes_each_file_once(spark, tmp_path, paths):
    folder = str(tmp_path / "in")
    outputs = paths("output", "quarantine", "ledger")
    deliver_file(folder, "a.txt", 2, BODIES["a.txt"])
    deliver_file(folder, "empty.txt", 3, "")
    deliver_file(folder, "old/a.txt", 4, BODIES["old/a.txt"])
    expected_history = [(date(2024, 1, 2), 1, 2, 2, 1), (date(2024, 1, 3), 1, 0, 2, 1)]
    for _ in range(2):
        assert (
            collect_sorted(incremental.load_new_files(spark, files=folder, **outputs))
            == expected_history
        )

    deliver_file(folder, "b.txt", 2, BODIES["b.txt"])
    expected_history = [(date(2024, 1, 2), 2, 4, 4, 2), (date(2024, 1, 3), 1, 0, 4, 2)]
    assert (
        collect_sorted(incremental.load_new_files(spark, files=folder, **outputs))
        == expected_history
    )
    assert (
        collect_sorted(spark.read.parquet(outputs["output"]).select(*RATINGS)) == LOADED
    )
    assert collect_sorted(spark.read.parquet(outputs["ledger"])) == [
        ("a.txt", 1, 2, date(2024, 1, 2), 1),
        ("b.txt", 2, 2, date(2024, 1, 2), 2),
        ("empty.txt", None, 0, date(2024, 1, 3), 1),
    ]


@pytest.mark.parametrize("stop_before", ["quarantine", "ledger"])
def test_incremental_load_resumes_after_interruption(
    spark, tmp_path, paths, monkeypatch, stop_before
):
    folder = str(tmp_path / "in")
    outputs = paths("output", "quarantine", "ledger")
    deliver_file(folder, "a.txt", 1, BODIES["a.txt"])
    deliver_file(folder, "b.txt", 2, BODIES["b.txt"])
    original_write = incremental.write_partitions
    written_paths = []

    def fail_on_second_write(df, path, split_by):
        if path == outputs[stop_before] and path in written_paths:
            raise InterruptedError
        written_paths.append(path)
        original_write(df, path, split_by)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "write_partitions", fail_on_second_write)
        incremental.load_new_files(spark, files=folder, days_per_pass=1, **outputs)

    history_df = incremental.load_new_files(spark, files=folder, **outputs)
    assert collect_sorted(history_df) == [
        (date(2024, 1, 1), 1, 2, 2, 1),
        (date(2024, 1, 2), 1, 2, 4, 2),
    ]
    assert (
        collect_sorted(spark.read.parquet(outputs["output"]).select(*RATINGS)) == LOADED
    )
    assert (
        collect_sorted(
            spark.read.parquet(outputs["quarantine"]).drop(*incremental.LOAD)
        )
        == REJECTED
    )
