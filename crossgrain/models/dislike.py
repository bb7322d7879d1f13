"""Predict whether a user dislikes the top movies from their other ratings."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.models.factors import dot
from crossgrain.operators.lookup import Lookup
from crossgrain.plans.inputs import counted
from crossgrain.session import run_concurrently
from crossgrain.sources.scratch import checkpoint, measure

# A user dislikes the top movies if their mean rating of them is at or below this threshold.
MAX_DISLIKE_RATING = 3

# Pseudo-count of average ratings that shrinks per-movie and per-user statistics towards zero.
_DAMPING = 3
_REG_PARAM = 1e-3


def predict_dislike(
    ratings: DataFrame,
    top_movies: DataFrame,
    min_other_ratings: int = 5,
    num_folds: int = 3,
) -> DataFrame:
    """Return a ``dislikes`` label and a predicted ``score`` for each user who rated a top movie.

    The score is a logistic regression probability. Features exclude top-movie ratings to avoid
    label leakage, and each fold of users is scored by a model trained on the other folds, so
    the scores reflect performance on unseen users.
    """
    top_ids = Lookup(top_movies.select("movie_id"), ["movie_id"])
    labels = (
        top_ids.matching(counted(ratings))
        .groupBy("user_id")
        .agg((F.avg("rating") <= MAX_DISLIKE_RATING).alias("dislikes"))
    )
    features = _build_rating_features(
        top_ids.missing(counted(ratings)), min_other_ratings
    )
    examples = checkpoint(labels.join(features, "user_id"))
    fold = F.pmod(F.hash("user_id"), F.lit(num_folds))
    fit_jobs = (
        partial(_fit_log_odds, examples.filter(fold != index))
        for index in range(num_folds)
    )
    log_odds = F.array(*run_concurrently(ratings.sparkSession, *fit_jobs))
    return examples.select(
        "user_id", "dislikes", (1 / (1 + F.exp(-log_odds[fold]))).alias("score")
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds as an expression over ``habits``."""
    if examples.isEmpty():
        return F.lit(0.0)
    training = examples.select(
        array_to_vector("habits").alias("features"),
        F.col("dislikes").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=_REG_PARAM, maxIter=20, tol=1e-4).fit(training)
    return dot("habits", F.lit(model.coefficients.toArray().tolist())) + model.intercept


def _build_rating_features(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Build ``habits``, a feature array of how each user's ratings deviate from movie means."""
    movie_totals = checkpoint(
        ratings.groupBy("movie_id").agg(
            F.count("*").alias("rows"), F.sum("rating").alias("stars")
        )
    )
    stats = measure(
        movie_totals, movies=F.count("*"), mean=F.sum("stars") / F.sum("rows")
    )
    global_mean = stats.mean or 0.0
    deviation_sum = F.col("stars") - global_mean * F.col("rows")
    movie_biases = movie_totals.select(
        "movie_id", (deviation_sum / (F.col("rows") + _DAMPING)).alias("acclaim")
    )

    damped_count = F.count("*") + _DAMPING
    movie_bias = F.col("acclaim")
    positive_bias = F.greatest(movie_bias, F.lit(0.0))
    residual = F.col("rating") - global_mean - movie_bias

    user_bias = F.sum(residual) / damped_count
    mean_squared_residual = F.sum(residual * residual) / damped_count
    high_rated_residual = F.sum(residual * positive_bias) / (F.sum(positive_bias) + 1)
    # Negative for users whose residuals decrease as the movie bias increases.
    slope = (
        F.sum(residual * movie_bias)
        - F.sum(residual) * F.sum(movie_bias) / damped_count
    ) / (F.sum(movie_bias * movie_bias) - F.sum(movie_bias) ** 2 / damped_count + 1)
    features = F.array(
        user_bias,
        mean_squared_residual,
        high_rated_residual,
        slope,
        F.log(damped_count),
    )
    return (
        Lookup(movie_biases, ["movie_id"], stats.movies, stored=True)
        .attach(ratings)
        .groupBy("user_id")
        .agg(features.alias("habits"), F.count("*").alias("rows"))
        .filter(F.col("rows") >= min_ratings)
        .drop("rows")
    )
