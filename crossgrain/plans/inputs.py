"""Rating filters and movie catalogue preparation shared by all analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.operators.lookup import Lookup

# Sentinel for a missing release year, so the movie sorts last when ties are broken by recency.
UNKNOWN_YEAR = 1000
# Expected rating values.
STARS = range(1, 6)
# Minimum rating that counts as a like.
MIN_LIKE_RATING = 4

USER_MOVIE_KEYS = ["user_id", "movie_id"]


def is_valid_rating() -> Column:
    """Check that user and rating are non-null. Duplicates and out-of-range ratings are valid."""
    return F.col("user_id").isNotNull() & F.col("rating").isNotNull()


def counted(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings: rows with a non-null user and rating."""
    return ratings.filter(is_valid_rating())


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings with a non-null review date."""
    return counted(ratings).filter(F.col("review_date").isNotNull())


def get_distinct_likes(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user, movie) pairs rated at least ``MIN_LIKE_RATING``."""
    return (
        counted(ratings)
        .filter(F.col("rating") >= MIN_LIKE_RATING)
        .select(USER_MOVIE_KEYS)
        .distinct()
    )


def prepare_catalogue(movies: DataFrame) -> DataFrame:
    """Return the movie catalogue with null release years replaced by ``UNKNOWN_YEAR``."""
    year = F.coalesce("release_year", F.lit(UNKNOWN_YEAR)).alias("release_year")
    return movies.select("movie_id", year, "title")


def with_titles(ratings: DataFrame, movies: DataFrame, how: str = "inner") -> DataFrame:
    """Add title and release year to ratings, using a join that tolerates skew on ``movie_id``."""
    return Lookup(prepare_catalogue(movies), ["movie_id"], stored=True).attach(
        ratings, how
    )
