"""Score propagation on the user-movie bipartite graph for a fixed number of iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.operators.bipartite import BipartiteGraph
from crossgrain.operators.lookup import Lookup
from crossgrain.plans.inputs import USER_MOVIE_KEYS, counted, get_distinct_likes
from crossgrain.sources.scratch import checkpoint, measure, stage


def bias_adjusted_means(
    ratings: DataFrame, iterations: int = 10, damping: float = 5
) -> DataFrame:
    """Compute mean movie ratings adjusted for user bias and small sample sizes.

    Movie and user biases are fitted alternately, each shrunk towards zero by a pseudo-count of
    ``damping`` average ratings. ``adjusted_mean`` is the global mean plus the movie's bias.
    """
    with _build_rating_graph(ratings, iterations) as graph:
        global_mean = measure(graph.edges, mean=F.avg("rating")).mean or 0.0

        def estimate_bias(other_bias: str) -> Column:
            return F.sum(F.col("rating") - global_mean - F.col(other_bias)) / (
                F.count("*") + damping
            )

        movie_bias = estimate_bias("user_bias").alias("movie_bias")
        user_bias = estimate_bias("movie_bias").alias("user_bias")
        edges = graph.edges.withColumn("user_bias", F.lit(0.0))
        for _ in range(iterations - 1):
            movies = edges.groupBy("movie_id").agg(movie_bias)
            edges = graph.from_major(
                graph.from_minor(movies).groupBy("user_id").agg(user_bias)
            )
        return checkpoint(
            edges.groupBy("movie_id").agg(
                F.count("*").alias("rating_rows"),
                F.avg("rating").alias("mean_rating"),
                (global_mean + movie_bias).alias("adjusted_mean"),
            )
        )


def consensus_weights(ratings: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each user's ``weight``, down-weighting users who deviate from the consensus.

    A movie's consensus is its weighted mean rating, and a user's weight is 1 / (1 + their mean
    squared deviation from the consensus). Low weights indicate contrarian users.
    """
    rating = F.col("rating")
    consensus = (F.sum(F.col("weight") * rating) / F.sum("weight")).alias("consensus")
    residual = rating - F.col("consensus")
    weight = (1 / (1 + F.avg(residual * residual))).alias("weight")
    with _build_rating_graph(ratings, iterations) as graph:
        edges = graph.edges.withColumn("weight", F.lit(1.0))
        for _ in range(iterations):
            with_consensus = graph.from_minor(edges.groupBy("movie_id").agg(consensus))
            users = with_consensus.groupBy("user_id").agg(
                F.count("*").alias("rating_rows"), weight
            )
            edges = graph.from_major(users)
        return checkpoint(users)


def personalised_pagerank(
    ratings: DataFrame,
    seeds: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Score movies by personalised PageRank from the ``seeds`` over likes; the scores sum to 1.

    Probability mass propagates from users to the movies they like and on to those movies' other
    fans. In each iteration the random walk restarts at the seeds with probability ``restart_prob``.
    """
    _check_iterations(iterations)
    seed_lookup = Lookup(
        seeds.select("user_id", F.lit(1.0).alias("start")), ["user_id"]
    )
    edges = seed_lookup.attach(stage(get_distinct_likes(ratings)), "left").fillna(
        {"start": 0.0}
    )
    seed_mass, degree = F.max("start"), F.count("*")
    to_user = (F.sum("to_movie") / degree).alias("to_user")
    to_movie = (
        ((1 - restart_prob) * F.sum("to_user") + restart_prob * seed_mass) / degree
    ).alias("to_movie")
    with BipartiteGraph(edges, major="user_id", minor="movie_id") as graph:
        users = graph.edges.groupBy("user_id").agg(
            (seed_mass / degree).alias("to_movie")
        )
        for _ in range(iterations - 1):
            movies = graph.from_major(users).groupBy("movie_id").agg(to_user)
            users = graph.from_minor(movies).groupBy("user_id").agg(to_movie)
        masses = (
            graph.from_major(users)
            .groupBy("movie_id")
            .agg(F.sum("to_movie").alias("mass"))
        )
        reached_movies = checkpoint(masses.filter(F.col("mass") > 0))
    # Each seed starts with a mass of 1. The update is linear, so normalising at the end is enough.
    score = F.col("mass") / reached_movies.agg(F.sum("mass")).scalar()
    return reached_movies.select("movie_id", score.alias("score"))


def _build_rating_graph(ratings: DataFrame, iterations: int) -> BipartiteGraph:
    _check_iterations(iterations)
    edges = counted(ratings).select(*USER_MOVIE_KEYS, "rating")
    return BipartiteGraph(edges, major="user_id", minor="movie_id")


def _check_iterations(iterations: int) -> None:
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
