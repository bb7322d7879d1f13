"""Test the report rules against hand-computed results on a small dataset."""

from dataclasses import replace
from datetime import date

import pytest

from crossgrain import LEGACY_RULES, ReportSettings, Rules
from crossgrain.plans import movies as movie_plans
from crossgrain.plans import report
from crossgrain.plans.contrarians import contrarians, users_rating_all
from crossgrain.plans.favourites import (
    favourite_candidates,
    classify_ties,
    user_favourites,
)
from crossgrain.plans.movies import top_movies
from crossgrain.plans.support import filter_movies_by_min_support, supported_movies
from tests.helpers import create_df, collect_sorted
from tests.odd_data import make_edge_case_tables

MOVIES = [
    (1, 2000, "Zeta"),
    (2, 2004, "Beta"),
    (3, 2003, "Alpha"),
    (4, None, "Old, One"),
    (5, 2001, "Gamma"),
    (6, 2005, "Kappa"),
    (7, 2005, "Iota"),
    (8, 1990, "Aaa"),
    (9, 2010, "Zulu"),
]
USER_RATINGS = [
    (9, 1, 5),
    (10, 1, 5),
    (100, 1, 5),
    (9, 2, 4),
    (10, 2, 4),
    (100, 2, 4),
    (9, 3, 4),
    (10, 3, 4),
    (100, 3, 4),
    (9, 4, 3),
    (10, 4, 3),
    (200, 5, 5),
    (10, 6, 5),
    (10, 7, 5),
    (10, 8, 5),
    (9, 9, 5),
    (300, 1, 5),
    (300, 1, 5),
]
SMALL_SETTINGS = ReportSettings(min_raters=2, movie_count=2, user_count=3)


def day(day_of_month):
    return date(2005, 1, day_of_month)


def settings_with_rules(**rule_flags):
    return replace(SMALL_SETTINGS, rules=Rules(**rule_flags))


def ids(df, column):
    return [row[column] for row in df.orderBy("position").collect()]


@pytest.fixture
def ratings(spark):
    return create_df(
        spark, "ratings", [(*row, day(n)) for n, row in enumerate(USER_RATINGS, 1)]
    )


@pytest.fixture
def movies(spark):
    return create_df(spark, "movies", MOVIES)


@pytest.mark.parametrize(
    "counts", [{"movie_count": 0}, {"user_count": 0}, {"user_count": -1}]
)
def test_settings_reject_counts_below_one(counts):
    with pytest.raises(ValueError, match="at least 1"):
        ReportSettings(**counts)


def test_duplicates_increase_row_count_but_not_distinct_raters(ratings, movies):
    assert collect_sorted(filter_movies_by_min_support(ratings, 5)) == [
        (1, 5, 4, False)
    ]
    assert collect_sorted(supported_movies(ratings, 5)) == []
    assert collect_sorted(supported_movies(ratings, 4)) == [(1, 5.0)]
    row_count_settings = replace(
        settings_with_rules(support_counts_rows=True), min_raters=5
    )
    assert ids(top_movies(ratings, movies, row_count_settings), "movie_id") == [1]


def test_support_is_exact_above_prefilter_limit(spark):
    rows = [
        (user, movie, 3, None) for movie in (2999, 3000) for user in range(movie)
    ] * 2
    assert collect_sorted(
        supported_movies(create_df(spark, "ratings", rows), 3000)
    ) == [(3000, 3.0)]


@pytest.mark.parametrize("with_raters", [False, True])
@pytest.mark.parametrize("impostors", [1, 6])
def test_movies_below_min_raters_do_not_displace_others(
    spark, monkeypatch, impostors, with_raters
):
    monkeypatch.setattr(movie_plans, "_SPARE_PLACES", 2)
    rows = [(7, movie, 5, None) for movie in range(10, 10 + impostors)] * 3
    rows += [(user, movie, 5 - movie, None) for user in range(3) for movie in (1, 2, 3)]
    movies_df = create_df(
        spark, "movies", [(movie, 2000 + movie // 3, "T") for movie in range(16)]
    )
    args = create_df(spark, "ratings", rows), movies_df, ReportSettings(3, 2)
    assert ids(top_movies(*args, with_raters=with_raters), "movie_id") == [1, 2]


def test_grouped_top_movies_fills_group_with_too_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(movie_plans, "_SPARE_PLACES", 1)
    rows = [(7, movie, 5, None) for movie in (1, 2, 3)] * 2
    rows += [(user, movie, 3, None) for user in (7, 8) for movie in (4, 5)]
    movies_df = create_df(
        spark, "movies", [(movie, 2000 + movie // 5, "T") for movie in range(6)]
    )
    top_df = top_movies(
        create_df(spark, "ratings", rows),
        movies_df,
        ReportSettings(2, 1),
        ["release_year"],
    )
    assert collect_sorted(top_df.select("release_year", "movie_id")) == [
        (2000, 4),
        (2001, 5),
    ]


def test_top_candidates_are_counted_exactly_above_prefilter_limit(spark, monkeypatch):
    monkeypatch.setattr(movie_plans, "_SPARE_PLACES", 1)
    rater_counts = {1: 1099, 2: 1100, 3: 1100}
    rows = [
        (user, movie, 6 - movie, None)
        for movie in rater_counts
        for user in range(rater_counts[movie])
    ] * 2
    movies_df = create_df(
        spark, "movies", [(movie, 2000, "T") for movie in rater_counts]
    )
    top_df = top_movies(
        create_df(spark, "ratings", rows), movies_df, ReportSettings(1100, 1), (), True
    )
    assert collect_sorted(top_df.select("movie_id", "raters")) == [(2, 1100)]


def test_movie_ties_break_by_year_or_title(ratings, movies):
    assert ids(top_movies(ratings, movies, SMALL_SETTINGS), "movie_id") == [1, 2]
    by_title_df = top_movies(
        ratings, movies, settings_with_rules(movie_ties_ignore_year=True)
    )
    assert ids(by_title_df, "movie_id") == [1, 3]


def test_coverage_counts_distinct_top_movies_by_default(ratings, movies):
    top_df = top_movies(ratings, movies, SMALL_SETTINGS)
    expected = [(9, 2, 4.5), (10, 2, 4.5), (100, 2, 4.5)]
    assert collect_sorted(users_rating_all(ratings, top_df, SMALL_SETTINGS)) == expected
    by_row_count_df = users_rating_all(
        ratings, top_df, settings_with_rules(coverage_counts_rows=True)
    )
    assert collect_sorted(by_row_count_df) == [*expected, (300, 2, 5.0)]


def test_user_ties_break_by_numeric_or_string_id(ratings, movies):
    assert ids(contrarians(ratings, movies, SMALL_SETTINGS), "user_id") == [9, 10, 100]
    by_string_id_df = contrarians(
        ratings, movies, settings_with_rules(user_ids_sort_as_text=True)
    )
    assert ids(by_string_id_df, "user_id") == [10, 100, 9]


def test_coverage_uses_actual_top_list_size_when_below_movie_count(ratings, movies):
    assert ids(
        contrarians(ratings, movies, replace(SMALL_SETTINGS, movie_count=50)), "user_id"
    ) == [9, 10]


def test_favourite_candidates_and_tie_classification(ratings, movies):
    subset_df = ratings.filter("user_id <= 100")
    candidates_df = favourite_candidates(subset_df, movies).select(
        "user_id", "movie_id"
    )
    assert collect_sorted(candidates_df) == [
        (9, 1),
        (9, 9),
        (10, 1),
        (10, 6),
        (10, 7),
        (10, 8),
        (100, 1),
    ]
    assert collect_sorted(classify_ties(subset_df, movies)) == [
        (9, 2, 2010, 1, "by_year"),
        (10, 4, 2005, 2, "by_title"),
        (100, 1, 2000, 1, "unique"),
    ]


def test_unmatched_top_rated_movie_yields_no_favourite_and_null_dates_sort_last(
    spark, movies
):
    rows = [(1, 404, 5, day(1)), (1, 1, 4, day(1)), (2, 404, 5, day(1))]
    rows += [
        (2, 4, 5, None),
        (2, 4, 5, day(9)),
        (2, 4, 5, day(8)),
        (3, 1, None, day(1)),
    ]
    favourites_df = user_favourites(create_df(spark, "ratings", rows), movies)
    assert collect_sorted(favourites_df) == [(2, 4, 5, day(8), "Old, One", 1000)]


def test_title_tiebreak_applies_within_latest_year_or_across_years(ratings, movies):
    zulu_row = (9, "Zulu", 2010, day(16))
    zeta_row = (100, "Zeta", 2000, day(3))
    default_df = report.build_contrarian_report(ratings, movies, SMALL_SETTINGS)
    assert collect_sorted(default_df) == [
        zulu_row,
        (10, "Iota", 2005, day(14)),
        zeta_row,
    ]
    across_years_df = report.build_contrarian_report(
        ratings, movies, settings_with_rules(title_ties_span_years=True)
    )
    assert collect_sorted(across_years_df) == [
        zulu_row,
        (10, "Aaa", 1990, day(15)),
        zeta_row,
    ]


def test_funnel_and_below_cutoff_rows_follow_legacy_rules(ratings, movies):
    settings = ReportSettings(
        min_raters=5, movie_count=2, user_count=3, rules=LEGACY_RULES
    )
    funnel = dict(report.build_report_funnel(ratings, movies, settings).collect())
    assert [
        funnel[stage] for stage in ("top_movies", "rated_all_top", "report_rows")
    ] == [1, 4, 3]
    assert collect_sorted(
        report.get_ranked_below_cutoff(ratings, movies, settings)
    ) == [("user", 9, 5.0, True)]


def test_partitioning_does_not_change_the_report(spark):
    rows_by_table = make_edge_case_tables(seed=2)
    ratings, movies = (
        create_df(spark, table, rows_by_table[table]) for table in ("ratings", "movies")
    )
    repartitioned_dfs = (
        ratings.repartition(num_partitions) for num_partitions in (1, 7, 64)
    )
    first, *others = (
        collect_sorted(report.build_contrarian_report(df, movies))
        for df in repartitioned_dfs
    )
    assert first
    assert others == [first, first]
