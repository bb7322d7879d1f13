"""Analyses of the contrarian cohort: top-rated movies, recommendations and nearest neighbours.

A user's top-rated ("loved") movies are those to which they gave their own highest rating.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import top_k
from crossgrain.operators.unseen import top_k_unseen
from crossgrain.plans.contrarians import contrarians, get_user_ratings
from crossgrain.plans.favourites import get_top_rated_rows, favourite_candidates
from crossgrain.plans.inputs import USER_MOVIE_KEYS, prepare_catalogue, counted
from crossgrain.plans.movies import tiebreak_order
from crossgrain.settings import DEFAULT_SETTINGS, ReportSettings
from crossgrain.sources.scratch import checkpoint


class Cohort:
    """The contrarian users and their ratings, checkpointed for reuse across analyses."""

    def __init__(
        self,
        ratings: DataFrame,
        movies: DataFrame,
        settings: ReportSettings = DEFAULT_SETTINGS,
    ):
        self._everyone = counted(ratings)
        self._movies = movies
        self._max_members = settings.user_count
        members = contrarians(ratings, movies, settings)
        self.ratings = checkpoint(get_user_ratings(ratings, members, self._max_members))

    def favourite_candidates(self) -> DataFrame:
        """Return the members' top-rated rows for catalogue movies, before tie-breaking."""
        return favourite_candidates(self.ratings, self._movies, self._max_members)

    def loved_movies(self) -> DataFrame:
        """Return catalogue movies top-rated by any member, with cohort and overall mean ratings."""
        cohort_means = self.ratings.groupBy("movie_id").agg(
            F.avg("rating").alias("contrarian_mean")
        )
        movie_lookup = Lookup(
            self._lovers()["movie_id", "title", "release_year", "lovers"], ["movie_id"]
        )
        movie_ratings = movie_lookup.narrow(self._everyone)
        overall_means = movie_ratings.groupBy("movie_id").agg(
            F.avg("rating").alias("overall_mean")
        )
        return movie_lookup.table.join(cohort_means, "movie_id").join(
            overall_means, "movie_id"
        )

    def suggestions(self, k: int = 10) -> DataFrame:
        """Recommend to each member the ``k`` unseen movies top-rated by the most other members."""
        recommendations = top_k_unseen(
            readers=self.ratings.select("user_id").distinct(),
            offers=self._lovers(),
            seen=self.ratings,
            k=k,
            order=[F.desc("lovers"), *tiebreak_order()],
            reader="user_id",
            item="movie_id",
        )
        return recommendations.select(
            "user_id", "position", "movie_id", "title", "lovers"
        )

    def neighbours(self, k: int = 10, min_common_movies: int = 5) -> DataFrame:
        """Return each member's ``k`` nearest users by mean absolute score difference on co-rated movies.

        A score is a user's highest rating of a movie. Only the cohort's movies are considered,
        and each score joins to at most one row per member, so the cost is linear in the ratings.
        """
        member_scores = self.ratings.groupBy(USER_MOVIE_KEYS).agg(
            F.max("rating").alias("own_score")
        )
        member_lookup = Lookup(member_scores, ["movie_id"])
        scores = (
            member_lookup.narrow(self._everyone)
            .groupBy(F.col("user_id").alias("neighbour_id"), "movie_id")
            .agg(F.max("rating").cast("bigint").alias("score"))
        )
        if member_lookup.is_small:
            # A broadcastable lookup bounds the scores per neighbour, so the window is safe.
            # Most neighbours have too few scores; the rest join the members without another shuffle.
            score_count = F.count("*").over(Window.partitionBy("neighbour_id"))
            scores = scores.withColumn("scored", score_count).filter(
                F.col("scored") >= min_common_movies
            )
        distances = (
            member_lookup.attach(scores)
            .filter(F.col("user_id") != F.col("neighbour_id"))
            .groupBy("user_id", "neighbour_id")
            .agg(
                F.count("*").alias("common_movies"),
                F.avg(F.abs(F.col("score") - F.col("own_score"))).alias("mean_gap"),
            )
            .filter(F.col("common_movies") >= min_common_movies)
        )
        order = ["mean_gap", F.desc("common_movies"), "neighbour_id"]
        nearest = top_k(distances, k, order, ["user_id"])
        return nearest.select(
            "user_id", "position", "neighbour_id", "common_movies", "mean_gap"
        )

    def _lovers(self) -> DataFrame:
        return (
            get_top_rated_rows(self.ratings, self._max_members)
            .groupBy("movie_id")
            .agg(F.count_distinct("user_id").alias("lovers"))
            .join(prepare_catalogue(self._movies), "movie_id")
        )
