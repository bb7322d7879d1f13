"""Test top-list margins, rating shifts and monthly rankings against reference calculations."""

import itertools
import math
from datetime import date
from fractions import Fraction

import pytest

from crossgrain import ReportSettings
from crossgrain.plans.movies import compute_top_list_margins
from crossgrain.plans.trends import compute_rating_shifts, top_movies_by_month
from tests.helpers import assert_same_rows, create_df, collect_sorted


def get_movie_rank(movie, ratings, years):
    """Return a movie's zero-based rank by mean desc, year desc, then id (titles are all equal)."""
    ranked_movies = sorted(
        ratings,
        key=lambda m: (-Fraction(sum(ratings[m]), len(ratings[m])), -years[m], m),
    )
    return ranked_movies.index(movie)


def compute_margins(spark, ratings_by_movie, movie_count, years=(2000, 2000)):
    rows = [
        (u, m, r, None)
        for m, ratings in enumerate(ratings_by_movie)
        for u, r in enumerate(ratings)
    ]
    movies_df = create_df(
        spark, "movies", [(movie, year, "T") for movie, year in enumerate(years)]
    )
    margins_df = compute_top_list_margins(
        create_df(spark, "ratings", rows), movies_df, ReportSettings(1, movie_count)
    )
    return [
        margin
        for _, margin in collect_sorted(margins_df.select("movie_id", "ratings_needed"))
    ]


@pytest.mark.parametrize("years", [(1, 3, 2, 4, 5), (5, 4, 3, 2, 1), (1, 1, 1, 1, 1)])
def test_margins_match_brute_force_reranking(spark, years):
    ratings = dict(
        enumerate([[5] * 28, [5, 4] * 7, [5, 4], [5, 4, 4] * 3, [1, 2, 3] * 5])
    )

    def count_ratings_needed(movie):
        is_top = get_movie_rank(movie, ratings, years) < 2
        for num_added in itertools.count():
            updated_ratings = ratings | {
                movie: ratings[movie] + [1 if is_top else 5] * num_added
            }
            if (get_movie_rank(movie, updated_ratings, years) < 2) != is_top:
                return num_added

    assert compute_margins(spark, ratings.values(), 2, years) == [
        count_ratings_needed(movie) for movie in ratings
    ]


@pytest.mark.parametrize("movie_count", [1, 2])
def test_margin_is_null_when_cutoff_cannot_be_crossed(spark, movie_count):
    assert compute_margins(spark, [[5, 5], [1, 1]], movie_count) == [None, None]


def test_detects_low_rating_spike_after_zero_variance_history(spark):
    ratings_by_month = {1: [5] * 50, 2: [5] * 10, 3: [5] * 9, 7: [1] * 10}
    rows = [
        (u, 1, r, date(2023, m, 9))
        for m, ratings in ratings_by_month.items()
        for u, r in enumerate(ratings)
    ]
    shifts_df = compute_rating_shifts(create_df(spark, "ratings", rows))
    actual = shifts_df.selectExpr(
        "month(month_start)", "shift", "thin_evidence"
    ).collect()
    expected_shift = -4 / math.sqrt((1 / 10 + 1 / 69) / 12)
    assert_same_rows(
        actual, [(2, 0.0, False), (3, 0.0, True), (7, expected_shift, False)]
    )


def test_detects_rating_spike_for_movie_with_few_prior_ratings(spark):
    ratings_by_month = {1: [2, 3, 2, 3], 2: [5] * 60}
    rows = [
        (u, 1, r, date(2023, m, 9))
        for m, ratings in ratings_by_month.items()
        for u, r in enumerate(ratings)
    ]
    (shift_row,) = compute_rating_shifts(create_df(spark, "ratings", rows)).collect()
    assert (
        shift_row.earlier_rows == 4 and shift_row.shift > 9 and shift_row.thin_evidence
    )


def test_movie_reentering_top_list_is_flagged_as_new(spark):
    rows = [(1, 1, 4, 1), (2, 1, 4, 3), (1, 2, 5, 4), (2, 2, 1, 9)]
    ratings_df = create_df(
        spark, "ratings", [(u, m, r, date(2023, month, 9)) for u, m, r, month in rows]
    )
    movies_df = create_df(spark, "movies", [(1, 2000, "A"), (2, 2000, "B")])
    monthly_top_df = top_movies_by_month(
        ratings_df, movies_df, min_raters=1, movie_count=1
    )
    actual = collect_sorted(
        monthly_top_df.selectExpr("month(month_start)", "movie_id", "is_new")
    )
    assert actual == [(1, 1, True), (3, 1, False), (4, 2, True), (9, 1, True)]
