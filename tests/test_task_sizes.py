"""Test that stages with roughly one row per rating scale by task count rather than task size."""

import re

import pytest

from crossgrain import session
from crossgrain.operators.lookup import Lookup
from crossgrain.plans import trends
from crossgrain.queries import QUERIES
from tests.helpers import (
    assert_matches_sql,
    get_physical_plan,
    get_reference_sql,
    write_data_folder,
)
from tests.odd_data import make_edge_case_tables

EDGE_CASE_TABLES = make_edge_case_tables(seed=3)


@pytest.fixture
def plan_in_small_tasks(spark, tmp_path, monkeypatch):
    """Run a query with a low TASK_ROWS, check it against its reference SQL and return its plan."""
    folder = write_data_folder(tmp_path, **EDGE_CASE_TABLES)

    def run(query_name, row_count):
        monkeypatch.setattr(
            session,
            "TASK_ROWS",
            max(1, row_count // (2 * get_default_task_count(spark))),
        )
        result_df = QUERIES[query_name](spark, folder)
        plan = get_physical_plan(result_df)
        assert_matches_sql(result_df, folder, get_reference_sql(query_name))
        return plan

    return run


def get_default_task_count(spark):
    return max(session.get_core_count(spark), session.get_shuffle_partitions(spark))


def get_min_shuffle_partitions(plan, key):
    """Return the minimum partition count among shuffles whose first partition key is ``key``."""
    return min(
        map(int, re.findall(rf"Exchange hashpartitioning\({key}#.*, (\d+)\), ", plan))
    )


def test_duplicate_line_detection_scales_partitions(
    spark, tmp_path, plan_in_small_tasks
):
    line_count = QUERIES["load_rating_files"](spark, str(tmp_path)).count()
    plan = plan_in_small_tasks("rating_file_repeats", line_count)
    assert get_min_shuffle_partitions(plan, "user_id") > get_default_task_count(spark)


def test_duplicate_counting_scales_partitions(spark, plan_in_small_tasks):
    plan = plan_in_small_tasks(
        "ratings_quality_report", len(EDGE_CASE_TABLES["ratings"])
    )
    assert get_min_shuffle_partitions(plan, "user_id") > get_default_task_count(spark)


def test_per_user_movie_ranking_scales_partitions(spark, plan_in_small_tasks):
    plan = plan_in_small_tasks("top_movies_per_user", len(EDGE_CASE_TABLES["ratings"]))
    assert get_min_shuffle_partitions(plan, "user_id") > get_default_task_count(spark)


def test_lookup_shuffle_join_scales_partitions(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    task_count = 2 * get_default_task_count(spark)
    facts_df = spark.range(50 * task_count).selectExpr("id % 10 AS key", "id")
    joined_df = Lookup(spark.range(5).toDF("key"), ["key"], stored=True).attach(
        facts_df
    )
    assert get_min_shuffle_partitions(get_physical_plan(joined_df), "key") == task_count
    assert joined_df.count() == 25 * task_count


def test_first_ratings_and_monthly_rankings_scale_partitions(
    spark, monkeypatch, plan_in_small_tasks
):
    staged_plans, original_stage = [], trends.stage
    monkeypatch.setattr(
        trends,
        "stage",
        lambda df: staged_plans.append(get_physical_plan(df)) or original_stage(df),
    )
    plan = plan_in_small_tasks("top_movies_by_month", len(EDGE_CASE_TABLES["ratings"]))
    assert min(
        get_min_shuffle_partitions(staged_plans[0], key)
        for key in ("user_id", "movie_id")
    ) > get_default_task_count(spark)
    assert re.search(r"hashpartitioning\(movie_id#.*REPARTITION_BY_NUM", plan)


def test_tie_counting_scales_partitions(spark, plan_in_small_tasks):
    plan = plan_in_small_tasks("favourite_tie_kinds", len(EDGE_CASE_TABLES["ratings"]))
    assert get_min_shuffle_partitions(plan, "user_id") > get_default_task_count(spark)
