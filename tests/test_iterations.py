"""Iterative algorithms avoid per-user shuffles and match the join fallback for large catalogues."""

import re
from datetime import date

import pytest

from crossgrain.models.audiences import audience_groups
from crossgrain.operators.bipartite import NODE_VALUES_SETTING, BipartiteGraph
from crossgrain.session import get_core_count
from tests.helpers import assert_same_rows, create_df

# User 0 has rated every movie, and user 99 only one.
RATINGS = [
    (user, movie, 1 + (user * movie + movie) % 5, date(2020 + (user + movie) % 5, 1, 1))
    for user in range(30)
    for movie in range(20)
    if user == 0 or (user + movie) % 3 == 0
] + [(99, 1, 5, date(2020, 1, 1))] * 2


@pytest.fixture
def shuffled_sides(monkeypatch, configure):
    """Record which graph sides have their node values shuffled to join with the edges.

    Also lowers the Arrow batch size so that a user's edges span several batches.
    """
    sides = []
    original_join = BipartiteGraph._join_in_place

    def join_spy(graph, values, node):
        sides.append(node)
        return original_join(graph, values, node)

    monkeypatch.setattr(BipartiteGraph, "_join_in_place", join_spy)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return sides


def test_audience_groups_avoid_user_shuffle_and_match_join_fallback(
    spark, configure, shuffled_sides
):
    ratings_df = create_df(spark, "ratings", RATINGS)
    partition_local_rows = audience_groups(ratings_df, 3, sweeps=2).collect()
    assert shuffled_sides == []
    configure(NODE_VALUES_SETTING, "0")
    assert_same_rows(
        partition_local_rows, audience_groups(ratings_df, 3, sweeps=2).collect()
    )
    assert shuffled_sides == ["user_id"] * 2
