"""Test the physical plan properties that determine performance at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crossgrain.jobs import maintenance
from crossgrain.plans import (
    contrarians,
    favourites,
    merging,
    movies,
    parsing,
    report,
    support,
)
from crossgrain.queries.folder import DataFolder, store
from crossgrain.sources.tables import RATINGS, TEXT_LINES
from tests.helpers import get_physical_plan, get_sample_folder


@pytest.fixture(scope="module")
def tables(spark):
    return store(spark, get_sample_folder("sf0.01"))


def get_plan_operators(df):
    """Return the physical plan's operator names, from the root down to the scans."""
    return re.findall(r"^[ :+-]*(\w+)", get_physical_plan(df), re.MULTILINE)


def test_prefilter_shuffles_once_by_movie_and_prunes_date_column(tables):
    plan = get_physical_plan(support.prefilter_movies(tables[0], [50, 900]))
    assert re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", plan) == ["movie_id"]
    assert plan.count("Exchange") == 1
    assert "review_date" not in plan


def test_contrarians_use_one_filtered_scan_without_global_sort(tables, monkeypatch):
    plans = []
    original_checkpoint = contrarians.checkpoint
    monkeypatch.setattr(
        contrarians,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plan = "".join([get_physical_plan(contrarians.contrarians(*tables)), *plans])
    assert plan.count("FileScan") == 1
    assert "In(movie_id" in plan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_rating_distribution_scans_once_and_rescans_borderline_movies(
    tables, monkeypatch
):
    plans, original_checkpoint = [], movies.checkpoint
    for module in (movies, support):
        monkeypatch.setattr(
            module,
            "checkpoint",
            lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
        )
    plan = "".join(
        [get_physical_plan(movies.compute_rating_distribution(tables[0])), *plans]
    )
    assert plan.count("FileScan") == 2


def test_report_pushes_down_contrarian_user_filter_for_favourites(tables):
    plan = get_physical_plan(report.build_contrarian_report(*tables))
    assert "In(user_id" in plan
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_window_group_limit_runs_before_single_shuffle(tables):
    for result_df in (
        favourites.user_favourites(*tables),
        merging.get_latest_ratings(tables[0]),
    ):
        operators = get_plan_operators(result_df)
        assert operators.count("Exchange") == 1
        assert "WindowGroupLimit" in operators[operators.index("Exchange") :]


def test_second_merge_shuffles_only_rows_affected_by_feed(spark, paths, monkeypatch):
    plans = []
    original_write = maintenance.write_table
    monkeypatch.setattr(
        maintenance,
        "write_table",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    data = DataFolder(spark, get_sample_folder("sf0.001"))
    first_path, second_path, quarantine_path = paths(
        "first", "second", "rejects"
    ).values()
    for input_path, output_path in (
        (data.ratings, first_path),
        (first_path, second_path),
    ):
        maintenance.merge_feed(
            spark,
            ratings=input_path,
            feed=data.feed,
            output=output_path,
            quarantine=quarantine_path,
        )
    assert re.findall(r"BroadcastHashJoin .*(Left\w+)", plans[-1]) == [
        "LeftAnti",
        "LeftSemi",
    ]


def test_catalogue_above_threshold_is_not_broadcast(tables, no_broadcast):
    plan = get_physical_plan(favourites.user_favourites(*tables))
    assert re.search(r"SortMergeJoin \[movie_id#\w+, _salt", plan)
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan)) == {"_slot"}


def test_valid_and_quarantined_rows_share_one_input_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = spark.range(40).select(
        F.format_string("7,3,2021-01-%02d,1", "id").alias("line_text")
    )
    parsed_df = parsing.parse_rating_lines(
        lines_df.mapInArrow(count_rows, lines_df.schema)
    )
    with parsing.divided(parsed_df, RATINGS, TEXT_LINES) as (valid_df, quarantined_df):
        assert (valid_df.count(), quarantined_df.count()) == (31, 9)
    assert rows_read.value == 40


def test_sort_ratings_orders_movie_ids_across_files(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ratings_path = f"{get_sample_folder('sf0.01')}/ratings.parquet"
    maintenance.sort_ratings(spark, ratings=ratings_path, output=str(tmp_path))
    ids_per_file = [
        pq.read_table(path)["movie_id"].to_pylist()
        for path in sorted(tmp_path.glob("part*"))
    ]
    movie_ids = [movie_id for ids in ids_per_file for movie_id in ids]
    assert len(ids_per_file) == 8
    assert movie_ids == sorted(movie_ids)
