"""Model tests: held-out accuracy, data leakage and behaviour on sparse data."""

from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crossgrain.jobs import learning
from crossgrain.models.audiences import audience_groups
from crossgrain.models.dislike import predict_dislike
from crossgrain.models.segments import rater_segments
from crossgrain.session import run_concurrently
from tests.helpers import (
    create_df,
    collect_sorted,
    get_sample_folder,
    write_data_folder,
)
from tests.odd_data import make_edge_case_tables

USER_MOVIE_KEY = ["user_id", "movie_id"]
EDGE_CASE_TABLES = make_edge_case_tables(seed=7)
EARLY, LATE = date(2020, 1, 1), date(2023, 7, 1)


@pytest.fixture(scope="module")
def sample():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def odd_with_another_future(tmp_path_factory):
    rows = [
        (u, m, 1, d) if r is not None and d and d >= LATE else (u, m, r, d)
        for u, m, r, d in reversed(EDGE_CASE_TABLES["ratings"])
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("future"), **EDGE_CASE_TABLES | {"ratings": rows}
    )


def counted_rows(folder):
    ratings_pdf = pd.read_parquet(
        f"{folder}/ratings.parquet", dtype_backend="numpy_nullable"
    )
    return ratings_pdf.dropna(subset=["user_id", "rating"])


def rmse(errors):
    return float(np.sqrt((errors**2).mean()))


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def run_query_on_folders(spark, query, *folders):
    return run_concurrently(
        spark, *(partial(query, spark, folder) for folder in folders)
    )


def make_polarised_ratings():
    """Return training and held-out ratings for two user groups with opposite preferences.

    Each user rates alternate movies 5 and the rest 1. A few ratings per user are held out.
    """
    pairs = [(user, movie) for user in range(120) for movie in range(12)]
    rows = [(2**40 + u, m, 5 if u % 2 == m % 2 else 1, EARLY) for u, m in pairs]
    holdout_mask = [(user // 2 + movie // 2) % 6 == 0 for user, movie in pairs]
    train_rows = [
        row
        for row, is_holdout in zip(rows, holdout_mask, strict=True)
        if not is_holdout
    ]
    return train_rows, [
        row for row, is_holdout in zip(rows, holdout_mask, strict=True) if is_holdout
    ]


def test_saved_model_recommends_movies_preferred_by_each_group(spark, tmp_path, paths):
    train_rows, holdout_rows = make_polarised_ratings()
    folder = write_data_folder(
        tmp_path, ratings=train_rows, movies=[(m, 2000, "T") for m in range(12)]
    )
    ratings_path = f"{folder}/ratings.parquet"
    movies_path = f"{folder}/movies.parquet"
    model_df = learning.fit_tastes(
        spark, ratings=ratings_path, output=paths("tastes")["tastes"]
    )
    assert dict(model_df.groupBy("kind").count().collect()) == {
        "user": 120,
        "movie": 12,
    }
    recommendations_df = learning.recommend(
        spark,
        ratings=ratings_path,
        movies=movies_path,
        count=1,
        **paths("tastes", "output"),
    )
    assert collect_sorted(recommendations_df.select(USER_MOVIE_KEY)) == [
        row[:2] for row in holdout_rows if row[2] == 5
    ]


def test_own_ratings_of_top_movies_do_not_leak_into_dislike_score(spark):
    train_rows, _ = make_polarised_ratings()
    ratings_df = create_df(spark, "ratings", train_rows)
    top_movies_df = spark.createDataFrame([(11,)], "movie_id long")
    is_target_user = F.col("user_id") == 2**40
    flipped_rating = F.when(is_target_user & (F.col("movie_id") == 11), 5).otherwise(
        F.col("rating")
    )
    before, after = (
        predict_dislike(df, top_movies_df).where(is_target_user).first()
        for df in (ratings_df, ratings_df.withColumn("rating", flipped_rating))
    )
    assert (before.dislikes, after.dislikes) == (True, False)
    assert before.score == pytest.approx(after.score, abs=1e-9)


@pytest.mark.parametrize("users", [1, 9])
def test_predict_dislike_handles_identical_users(spark, users):
    rows = [(user, movie, 5, None) for user in range(users) for movie in range(6)]
    top_movies_df = spark.createDataFrame([(0,)], "movie_id long")
    scores = [
        row.score
        for row in predict_dislike(
            create_df(spark, "ratings", rows), top_movies_df
        ).collect()
    ]
    assert len(scores) == users
    assert all(0 <= score <= 0.5 for score in scores)


def test_segmentation_handles_fewer_rating_profiles_than_segments(spark):
    rows = [
        (user, movie, 1 + user % 2, None)
        for user in range(6)
        for movie in range(5 + user)
    ]
    segments_df = rater_segments(create_df(spark, "ratings", rows))
    assert segments_df.select("segment").distinct().count() == 2
    assert segments_df.select("segment", F.col("user_id") % 2).distinct().count() == 2


def test_movie_without_shared_fans_forms_singleton_group(spark):
    isolated_rows = [
        (1, 100, 5, None),
        (1, 100, 4, None),
        (2, 101, 6, None),
        (2, 0, 3, None),
    ]
    groups_df = audience_groups(
        create_df(spark, "ratings", [*make_polarised_ratings()[0], *isolated_rows]),
        1,
        sweeps=1,
    )
    connected_movies = [(movie, 50, 0) for movie in range(12)]
    assert collect_sorted(groups_df) == [
        *connected_movies,
        (100, 1, 100),
        (101, 1, 101),
    ]
