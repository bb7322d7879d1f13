"""Item-item movie similarity based on the users who liked each movie."""

from pyspark.sql import DataFrame

from crossgrain.operators.overlap import most_similar_sets
from crossgrain.plans.inputs import get_distinct_likes


def find_similar_movies(
    ratings: DataFrame, k: int = 10, min_fans: int = 50, min_common_fans: int = 2
) -> DataFrame:
    """For each movie with enough fans, return the top ``k`` by Jaccard similarity of fan sets."""
    likes = get_distinct_likes(ratings).withColumnsRenamed(
        {"movie_id": "item", "user_id": "member"}
    )
    return most_similar_sets(likes, k, min_fans, min_common_fans).withColumnsRenamed(
        {"item": "movie_id", "other": "other_movie_id", "common": "common_fans"}
    )
