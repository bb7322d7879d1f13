"""Test that streaming matches batch results regardless of batching, input order or restarts."""

import os
import random
import threading
import time
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crossgrain import ReportSettings
from crossgrain.operators.lookup import Lookup
from crossgrain.queries import loading_sql, streams_sql
from crossgrain.sources.deliveries import FolderDelivery
from crossgrain.streaming import current, files, keyed_table, totals
from crossgrain.streaming.keyed_table import KeyedTable, snapshot_table
from crossgrain.streaming.runner import StreamOptions, run_batches
from tests.helpers import (
    assert_matches_sql,
    sort_rows,
    collect_sorted,
    count_scanned_rows,
    write_data_folder,
    write_parquet,
    write_text_files,
)
from tests.odd_data import make_edge_case_tables

EDGE_CASE_TABLES = make_edge_case_tables(seed=5)
ONE_FILE_AT_A_TIME = StreamOptions(files_per_batch=1)


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture
def run_interrupted(spark, tmp_path, monkeypatch):
    """Stream a table as three files, restarting between the second batch's write and commit."""

    def run(module, job, input_param, table, **job_kwargs):
        input_dir = tmp_path / "inbox.parquet"
        job_kwargs |= {input_param: str(input_dir), "output": str(tmp_path / "out")}

        def write_input_file(index):
            path = write_parquet(
                input_dir / f"{index}.parquet", table, EDGE_CASE_TABLES[table][index::3]
            )
            # Set each file's mtime a year before the previous one to simulate a backup restore.
            os.utime(path, (0, 1_700_000_000 - index * 365 * 86_400))

        def run_until_failure(stream, process_batch, *args):
            def process_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise InterruptedError("stopped before the commit")

            run_batches(stream, process_then_fail, *args)

        write_input_file(0)
        write_input_file(1)
        with monkeypatch.context() as patch:
            patch.setattr(module, "run_batches", run_until_failure)
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                job(spark, **job_kwargs, options=ONE_FILE_AT_A_TIME)
        write_input_file(2)
        return job(spark, **job_kwargs, options=ONE_FILE_AT_A_TIME)

    return run


def read_side_output(spark, tmp_path, name):
    return spark.read.parquet(str(tmp_path / "out" / name)).drop("batch_id")


def event(event_id, user, movie, rating, day):
    return (user, movie, rating, date(2024, 1, day), datetime(2024, 2, 1), event_id)


def test_stream_files_matches_batch(spark, tmp_path, odd, run_interrupted):
    result_df = run_interrupted(files, files.stream_files, "files", "rating_files")
    assert_matches_sql(result_df, odd, streams_sql.STREAM_RATING_FILES)
    quarantined_df = read_side_output(spark, tmp_path, "quarantine")
    assert_matches_sql(quarantined_df, odd, loading_sql.RATING_FILE_REJECTS)


def test_streams_small_and_large_files_from_folder(
    spark, tmp_path, odd, monkeypatch, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    monkeypatch.setattr(
        files, "open_delivery", lambda *args: FolderDelivery(*args, 3000)
    )
    input_files = [(name, body) for name, _, body in EDGE_CASE_TABLES["rating_files"]]
    for new_files in ([], input_files[::2], input_files[1::2], []):
        folder = write_text_files(tmp_path / "inbox", dict(new_files))
        result_df = files.stream_files(
            spark, files=folder, output=str(tmp_path / "out")
        )
    assert_matches_sql(result_df, odd, streams_sql.STREAM_RATING_FILES)


def test_stream_top_movies_matches_batch(spark, tmp_path, odd, run_interrupted):
    movies_path = f"{odd}/movies.parquet"
    result_df = run_interrupted(
        totals, totals.stream_top_movies, "ratings", "ratings", movies=movies_path
    )
    assert_matches_sql(result_df, odd, streams_sql.STREAM_TOP_MOVIES)
    assert collect_sorted(
        read_side_output(spark, tmp_path, "top_movies")
    ) == collect_sorted(result_df)
    assert not (tmp_path / "out/checkpoint/state").exists()


def test_stream_daily_ratings_matches_batch(spark, tmp_path, odd, run_interrupted):
    result_df = run_interrupted(
        totals, totals.stream_daily_ratings, "feed", "rating_feed"
    )
    assert_matches_sql(result_df, odd, streams_sql.STREAM_DAILY_RATINGS)
    events = set(EDGE_CASE_TABLES["rating_feed"])
    late_events = [e for e in events if None not in e and (e[4].date() - e[3]).days > 7]
    assert collect_sorted(read_side_output(spark, tmp_path, "late")) == sort_rows(
        late_events
    )
    quarantined_df = read_side_output(spark, tmp_path, "quarantine").drop("reason")
    assert collect_sorted(quarantined_df) == sort_rows(e for e in events if None in e)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_movie_means_matches_batch(spark, tmp_path, odd, run_interrupted):
    result_df = run_interrupted(
        current, current.stream_movie_means, "feed", "rating_feed"
    )
    assert_matches_sql(result_df, odd, streams_sql.STREAM_MOVIE_MEANS)
    quarantined_df = read_side_output(spark, tmp_path, "quarantine").drop("reason")
    assert collect_sorted(quarantined_df) == sort_rows(
        e for e in EDGE_CASE_TABLES["rating_feed"] if None in (e[0], e[2])
    )


def test_stream_favourites_matches_batch(odd, run_interrupted):
    job = current.stream_favourites
    movies_path = f"{odd}/movies.parquet"
    result_df = run_interrupted(current, job, "feed", "rating_feed", movies=movies_path)
    assert_matches_sql(result_df, odd, streams_sql.STREAM_USER_FAVOURITES)


def test_stream_report_matches_batch(odd, run_interrupted):
    table_paths = {name: f"{odd}/{name}.parquet" for name in ("ratings", "movies")}
    result_df = run_interrupted(
        current, current.stream_report, "feed", "rating_feed", **table_paths
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, odd, streams_sql.STREAM_CONTRARIAN_REPORT)


def test_lowered_ratings_update_or_remove_favourite(spark, tmp_path, paths):
    movies_path = write_parquet(
        tmp_path / "movies.parquet", "movies", [(1, 2001, "A"), (2, 2002, "B")]
    )
    steps = [
        ([event(1, 7, 1, 5, 1), event(2, 7, 2, 4, 1), event(3, 7, 404, 3, 1)], ["A"]),
        ([event(4, 7, 1, 1, 9)], ["B"]),
        ([event(5, 7, 1, 5, 2), event(6, 7, 2, 2, 9)], []),
    ]
    for index, (events, expected_titles) in enumerate(steps):
        write_parquet(tmp_path / "feed" / f"{index}.parquet", "rating_feed", events)
        feed_path = str(tmp_path / "feed")
        favourites_df = current.stream_favourites(
            spark, feed=feed_path, movies=movies_path, **paths("output")
        )
        assert [row.title for row in favourites_df.collect()] == expected_titles


def test_report_updates_users_with_or_without_top_list_changes(spark, tmp_path):
    initial_ratings = [
        (user, 1, rating, None) for user, rating in enumerate([5, 4, 5])
    ] + [(9, 2, 3, None)]
    job_kwargs = {
        "ratings": write_parquet(tmp_path / "r.parquet", "ratings", initial_ratings),
        "movies": write_parquet(
            tmp_path / "m.parquet", "movies", [(1, 2001, "A"), (2, 2002, "B")]
        ),
        "feed": str(tmp_path / "feed"),
        "output": str(tmp_path / "out"),
        "settings": ReportSettings(1, 1, 2),
    }
    steps = [((7, 1, 3), {7, 1}), ((2, 1, 2), {2, 7}), ((9, 2, 5), {9})]
    for index, (change, expected_users) in enumerate(steps):
        events = [event(index, *change, day=1)]
        write_parquet(tmp_path / "feed" / f"{index}.parquet", "rating_feed", events)
        assert {
            row.user_id for row in current.stream_report(spark, **job_kwargs).collect()
        } == expected_users


def test_partially_written_report_is_republished_without_new_events(spark, tmp_path):
    report_df = current.stream_report(
        spark,
        ratings=write_parquet(tmp_path / "r.parquet", "ratings", [(7, 1, 3, None)]),
        movies=write_parquet(tmp_path / "m.parquet", "movies", [(1, 2001, "A")]),
        feed=write_text_files(tmp_path / "feed", {}),
        output=write_text_files(tmp_path / "out", {"report/_temporary/0": ""}),
        settings=ReportSettings(1, 1, 1),
    )
    assert collect_sorted(report_df) == [(7, "A", 2001, None)]


def test_long_running_job_publishes_on_startup_and_on_new_events(spark, tmp_path):
    job_kwargs = {
        "ratings": write_parquet(tmp_path / "r.parquet", "ratings", [(7, 1, 3, None)]),
        "movies": write_parquet(
            tmp_path / "m.parquet", "movies", [(1, 2001, "A"), (2, 2002, "B")]
        ),
        "feed": write_text_files(tmp_path / "feed", {}),
        "output": str(tmp_path / "out"),
        "settings": ReportSettings(1, 1, 1),
        "options": StreamOptions(every="100 milliseconds"),
    }

    def wait_for_report(marker_path):
        deadline = time.monotonic() + 120
        while not (tmp_path / "out" / marker_path).exists():
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)
        return "".join(
            part_file.read_text()
            for part_file in (tmp_path / "out/report").glob("part-*")
        )

    job_thread = threading.Thread(
        target=current.stream_report, args=[spark], kwargs=job_kwargs
    )
    job_thread.start()
    try:
        assert wait_for_report("report/_SUCCESS") == "7,A,2001,\n"
        staged_path = write_parquet(
            tmp_path / "upload", "rating_feed", [event(1, 7, 2, 5, 1)]
        )
        Path(staged_path).rename(tmp_path / "feed" / "0.parquet")
        assert wait_for_report("checkpoint/commits/0") == "7,B,2002,2024-01-01\n"
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join(60)


def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), {"key": "int"}, {"value": "int"})
    rng, state, expected_states = random.Random(1), {}, []
    for version in range(10):
        changes = {
            key: rng.choice([None, version, version])
            for key in rng.sample(range(12), 5)
        }
        updates_df = spark.createDataFrame(list(changes.items()), "key int, value int")
        assert dict(table.upsert(updates_df, version).collect()) == changes
        state = {
            key: value for key, value in (state | changes).items() if value is not None
        }
        expected_states.append(state)

    assert [
        dict(table.read(version).collect()) for version in range(10)
    ] == expected_states
    assert len({Path(file).parents[1] for file in table.read().inputFiles()}) == 3
    key_lookup = Lookup(
        spark.createDataFrame([(key,) for key in range(6)], "key int"), ["key"]
    )
    assert dict(table.read(matching=key_lookup).collect()) == {
        k: v for k, v in state.items() if k < 6
    }

    assert sorted(int(Path(folder).name) for folder in table.superseded()) == list(
        range(1, 8)
    )
    snapshot_df = snapshot_table(
        spark, table=str(tmp_path), output=f"{tmp_path}-snapshot"
    )
    assert dict(snapshot_df.collect()) == state


def test_keyed_table_ignores_partial_writes_and_rejects_stale_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"key": "int"}, {"value": "int"})
    assert table.latest_version() == -1
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        KeyedTable.open(spark, str(tmp_path))
    updates_df = spark.createDataFrame([(1, 1)], "key int, value int")
    table.upsert(updates_df, 0)
    write_text_files(tmp_path, {"0000000001/part-0.parquet": "cut off"})
    assert collect_sorted(table.read()) == [(1, 1)]
    with pytest.raises(RuntimeError, match="ahead"):
        table.upsert(updates_df, 0)


def test_selective_key_lookup_scans_small_fraction_of_rows(spark, tmp_path, configure):
    table = KeyedTable(
        spark, str(tmp_path), {"user": "long", "movie": "long"}, {"stars": "int"}
    )
    initial_df = spark.range(640_000).selectExpr(
        "id div 10 AS user", "id % 997 AS movie", "3 AS stars"
    )
    updates_df = initial_df.filter("user < 3").withColumn("stars", initial_df.stars + 1)
    for version, (num_buckets, df) in enumerate([(32, initial_df), (4, updates_df)]):
        configure("spark.sql.shuffle.partitions", num_buckets)
        table.upsert(df, version)
    configure("spark.sql.adaptive.enabled", "false")
    for keys_df, expected_count in (
        (updates_df["user", "movie"], 30),
        (spark.range(1).toDF("movie"), 642),
    ):
        matched_df = table.read(matching=Lookup(keys_df, keys_df.columns))
        assert len(matched_df.collect()) == expected_count
        assert count_scanned_rows(matched_df) < 640_000 / 8
