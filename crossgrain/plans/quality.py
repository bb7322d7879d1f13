"""Data quality checks that test the stored tables against the assumptions of the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.operators.grouping import sum_groups
from crossgrain.operators.lookup import Lookup
from crossgrain.plans.inputs import USER_MOVIE_KEYS, STARS, prepare_catalogue, counted


def build_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per check with its ``failed_rows``; a rating can fail several checks."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")))

    row_checks = {
        "null_user": F.isnull("user_id"),
        "null_rating": F.isnull("rating"),
        "out_of_range": ~F.col("rating").isin(*STARS),
    }
    # Pre-aggregate by movie and year to keep the catalogue join small.
    totals = ratings.groupBy(
        "movie_id", F.year("review_date").alias("review_year")
    ).agg(
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(name) for name, condition in row_checks.items()),
    )
    failure_counts = totals.join(
        movies.withColumn("listed", F.lit(True)), "movie_id", "left"
    ).agg(
        F.sum("rows").alias("total_rows"),
        *(F.sum(name).alias(name) for name in row_checks),
        count_rows_where(F.isnull("review_year")).alias("null_date"),
        count_rows_where(F.isnull("listed")).alias("unlisted_movie"),
        count_rows_where(F.col("review_year") < F.col("release_year")).alias(
            "before_release"
        ),
    )
    duplicate_counts = (
        sum_groups(ratings.withColumn("rows", F.lit(1)), USER_MOVIE_KEYS, ["rows"])
        .groupBy(USER_MOVIE_KEYS)
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("variants"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(F.col("rows") - F.col("variants")).alias("exact_copy"),
            F.sum(F.when(F.isnotnull("user_id"), F.col("rows") - 1)).alias(
                "repeated_pair"
            ),
        )
    )
    return _unpivot_checks(failure_counts).unionByName(
        _unpivot_checks(duplicate_counts)
    )


def find_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the user-movie pairs with multiple rows, along with their rating and date ranges."""
    return (
        counted(ratings)
        .groupBy(USER_MOVIE_KEYS)
        .agg(
            F.count("*").alias("rating_rows"),
            F.min("rating").alias("lowest_rating"),
            F.max("rating").alias("highest_rating"),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
        )
        .filter(F.col("rating_rows") > 1)
    )


def find_catalogue_mismatches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movies that are rated but ``unlisted``, or in the catalogue but ``unrated``."""
    rating_counts = (
        counted(ratings).groupBy("movie_id").agg(F.count("*").alias("rating_rows"))
    )
    mismatch_type = F.when(F.isnull("title"), "unlisted").when(
        F.isnull("rating_rows"), "unrated"
    )
    return (
        rating_counts.join(movies, "movie_id", "full")
        .select("movie_id", mismatch_type.alias("problem"), "title", "rating_rows")
        .filter(F.isnotnull("problem"))
        .fillna({"rating_rows": 0})
    )


def find_ambiguous_titles(movies: DataFrame) -> DataFrame:
    """Return the movies that share a title and year; ``namesakes`` counts the other matches."""
    title_keys = ["title", "release_year"]
    catalogue = prepare_catalogue(movies)
    title_counts = catalogue.groupBy(title_keys).agg(
        (F.count("*") - 1).alias("namesakes")
    )
    duplicate_titles = Lookup(title_counts.filter(F.col("namesakes") > 0), title_keys)
    return duplicate_titles.attach(catalogue).select(
        "movie_id", *title_keys, "namesakes"
    )


def _unpivot_checks(totals: DataFrame) -> DataFrame:
    checks = totals.fillna(0).unpivot("total_rows", None, "check_name", "failed_rows")
    return checks.select("check_name", "failed_rows", "total_rows")
