"""Jobs that train and evaluate the latent factor model and generate recommendations."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crossgrain.models import prediction
from crossgrain.models.factors import (
    FACTOR_DEFAULTS,
    FactorModel,
    FactorSettings,
    fit_factors,
)
from crossgrain.sources.sinks import write_table
from crossgrain.sources.storage import validate_paths
from crossgrain.sources.tables import read_movies, read_ratings

log = logging.getLogger(__name__)


def fit_tastes(
    spark: SparkSession,
    *,
    ratings: str,
    output: str,
    settings: FactorSettings = FACTOR_DEFAULTS,
) -> DataFrame:
    """Fit and save a bias and a latent factor vector for every user and movie."""
    validate_paths(spark, reads=[ratings], replaces=[output])
    return write_table(
        fit_factors(read_ratings(spark, ratings), settings).to_table(), output
    )


def evaluate_tastes(
    spark: SparkSession,
    *,
    ratings: str,
    output: str,
    errors: str,
    hold_out_from: date = prediction.HOLD_OUT_FROM,
    settings: FactorSettings = FACTOR_DEFAULTS,
) -> DataFrame:
    """Evaluate the model on a time-based split, comparing its RMSE to a movie-mean baseline."""
    validate_paths(spark, reads=[ratings], replaces=[output, errors])
    training, held_out = prediction.split_by_date(
        read_ratings(spark, ratings), hold_out_from
    )
    model = fit_factors(training, settings)
    predictions = write_table(prediction.predict_held_out(model, held_out), output)
    metrics = write_table(
        prediction.prediction_errors(predictions, training), errors
    ).first()
    log.info("%s held-out ratings: RMSE %s, against %s for movie means", *metrics)
    return predictions


def recommend(
    spark: SparkSession,
    *,
    tastes: str,
    ratings: str,
    movies: str,
    output: str,
    count: int = 10,
) -> DataFrame:
    """Recommend unrated movies to every user in a saved factor model."""
    validate_paths(spark, reads=[tastes, ratings, movies], replaces=[output])
    model = FactorModel.from_table(spark.read.parquet(tastes))
    inputs = read_ratings(spark, ratings), read_movies(spark, movies)
    return write_table(prediction.recommend(model, *inputs, count), output)
