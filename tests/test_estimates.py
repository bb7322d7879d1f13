"""Tests that compare sketch-based estimates with exact results."""

import numpy as np
import pandas as pd
import pytest

from crossgrain.queries import sketches
from tests.helpers import get_sample_folder, write_data_folder
from tests.odd_data import make_edge_case_tables


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_folder("sf0.1")
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=6)
    )


@pytest.fixture(scope="module")
def ratings(folder):
    ratings_pdf = pd.read_parquet(
        f"{folder}/ratings.parquet", dtype_backend="numpy_nullable"
    )
    return ratings_pdf.dropna(subset=["user_id", "rating"])


def test_approx_movie_support(spark, folder, ratings):
    result = (
        sketches.approx_movie_support(spark, folder).toPandas().sort_values("movie_id")
    )
    exact = ratings.groupby("movie_id").user_id.agg(["size", "nunique"])
    assert list(result.movie_id) == list(exact.index)
    assert list(result.rating_rows) == list(exact["size"])
    exact_raters = exact["nunique"].to_numpy()
    error = abs(result.approx_raters - exact_raters)
    assert (error <= np.maximum(0.05 * exact_raters, 2)).mean() >= 0.95
    assert (error <= np.maximum(0.15 * exact_raters, 3)).all()
    assert result.approx_raters.between(1, result.rating_rows).all()
    assert (result.enough_raters == (result.approx_raters >= 50)).all()


def test_approx_most_rated_movies(spark, folder, ratings):
    result = sketches.approx_most_rated_movies(spark, folder).collect()
    exact = ratings.movie_id.value_counts()
    total = len(ratings)
    assert {row.movie_id for row in result} >= set(exact[exact >= 0.002 * total].index)
    for movie_id, estimate, reported_total in result:
        assert exact[movie_id] >= 0.001 * total
        assert abs(estimate - exact[movie_id]) <= 0.001 * total
        assert reported_total == total


def test_approx_threshold_quantiles(spark, folder, ratings):
    result = sketches.approx_threshold_quantiles(spark, folder).toPandas()
    by_movie = ratings.groupby("movie_id")
    by_user = ratings.groupby("user_id")
    exact = {
        "movie_raters": by_movie.user_id.nunique(),
        "movie_mean": by_movie.rating.sum() / by_movie.size(),
        "user_rows": by_user.size(),
        "user_mean": by_user.rating.sum() / by_user.size(),
    }
    assert set(result.measure) == set(exact)
    for measure, quantiles in result.sort_values("pct").groupby("measure"):
        values = np.sort(exact[measure].to_numpy(float))
        ranks = np.arange(1, len(values) + 1)
        assert list(quantiles.pct) == [1, 5, 25, 50, 75, 95, 99]
        assert quantiles.estimate.is_monotonic_increasing
        assert (quantiles.population == len(values)).all()
        for row in quantiles.itertuples():
            within_tolerance = (
                abs(ranks - len(values) * row.pct / 100) <= 0.005 * len(values) + 1
            )
            assert row.estimate in values[within_tolerance]


def test_approx_active_raters(spark, folder, ratings):
    result = sketches.approx_active_raters(spark, folder).collect()
    dated_ratings = ratings.dropna()
    months = dated_ratings.review_date.map(lambda day: day.year * 12 + day.month)
    assert len(result) == months.nunique()
    for row in result:
        age_months = row.month_start.year * 12 + row.month_start.month - months
        assert row.month_start.day == 1
        assert row.rating_rows == (age_months == 0).sum()
        lookback_months = {
            "month_raters": 0,
            "year_raters": 11,
            "raters_so_far": age_months.max(),
        }
        for column, lookback in lookback_months.items():
            exact = dated_ratings.user_id[age_months.between(0, lookback)].nunique()
            assert abs(row[column] - exact) <= max(0.05 * exact, 3)
