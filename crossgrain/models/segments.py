"""Segment users by their rating distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrain.operators.clustering import cluster
from crossgrain.plans.inputs import STARS, counted
from crossgrain.sources.scratch import checkpoint


def rater_segments(
    ratings: DataFrame, num_segments: int = 8, min_ratings: int = 5
) -> DataFrame:
    """Assign each active user a ``segment`` by k-means on their rating distribution ``profile``."""
    rating = F.col("rating")
    rating_count = F.count("*")
    distribution = F.array(
        *(F.count_if(rating == stars) / rating_count for stars in STARS)
    )
    profiles = (
        counted(ratings)
        .filter(rating.between(min(STARS), max(STARS)))
        .groupBy("user_id")
        .agg(rating_count.alias("rating_rows"), distribution.alias("profile"))
        .filter(F.col("rating_rows") >= min_ratings)
    )
    segmented, _ = cluster(checkpoint(profiles), F.col("profile"), num_segments)
    return segmented.withColumnRenamed("cluster", "segment")
