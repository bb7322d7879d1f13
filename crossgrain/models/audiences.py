"""Groups of movies that the same users like, by local moves that raise modularity.

A fan of n movies links every two of them with weight 1 / (n - 1). These links are never listed.
A movie's links into a group follow from how many movies each of its fans has there, so a sweep
costs two sums over the likes, however many movies one user likes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.operators.bipartite import Arrays, GroupedGraph, NodeAggregation
from crossgrain.operators.lookup import Lookup
from crossgrain.plans.inputs import get_distinct_likes
from crossgrain.session import estimate_task_count
from crossgrain.sources.scratch import checkpoint, stage

# If all movies moved at once, neighbours would trade places for ever.
_MOVING_PERCENT = 70
# A link of weight 1 counts as this many whole units.
_FIXED_POINT_SCALE = 10_000_000


def audience_groups(ratings: DataFrame, groups: int = 8, sweeps: int = 8) -> DataFrame:
    """``fans`` and ``group_id``, the lowest movie id in its group, for each movie with a fan.

    Linked movies start in one of ``groups`` groups by hash. A movie whose fans like nothing else
    stays alone. Links are summed as whole numbers, so reruns agree on any cluster.
    """
    if groups < 1 or sweeps < 1:
        raise ValueError("there must be at least one group and one sweep")
    edges = stage(get_distinct_likes(ratings))
    start = F.pmod(F.xxhash64("movie_id"), F.lit(groups)).cast("int")
    by_fan = edges.repartition(
        estimate_task_count(ratings.sparkSession, edges.count()), "user_id"
    )
    with GroupedGraph(by_fan, major="user_id", minor="movie_id") as graph:
        movies = checkpoint(
            graph.edges.select("movie_id").distinct().withColumn("group", start)
        )
        for sweep in range(sweeps):
            linked = checkpoint(
                _links_to_groups(graph, movies.select("movie_id", "group"), groups)
            )
            moves = (
                F.pmod(F.xxhash64("movie_id", F.lit(sweep)), F.lit(100))
                < _MOVING_PERCENT
            )
            group = F.when(moves, _best_group(linked, groups)).otherwise(F.col("group"))
            movies = linked.withColumn("group", group)
    movies = movies.withColumn("group", F.when(F.col("degree") > 0, F.col("group")))
    names = movies.groupBy("group").agg(F.min("movie_id").alias("first"))
    named = Lookup(names, ["group"], groups + 1).attach(movies, "left")
    return named.select(
        "movie_id", "fans", F.coalesce("first", "movie_id").alias("group_id")
    )


def _fan_shares(groups: int) -> NodeAggregation:
    """The units that a fan gives to one link, ``each``, and to all their movies ``in_`` a group.

    Halves are rounded up. A fan of one movie gives nothing.
    """
    numbers = range(groups)

    def of_rows(edges: DataFrame) -> DataFrame:
        counts = {"each": "1L"} | {
            f"in_{n}": f"count_if(`group` = {n})" for n in numbers
        }
        others = "nullif(count(*) - 1, 0)"
        shares = (
            F.expr(
                f"coalesce(({count} * {_FIXED_POINT_SCALE} + {others} div 2) div {others}, 0)"
            ).alias(name)
            for name, count in counts.items()
        )
        is_link = (F.count("*") > 1).cast("bigint")
        return edges.groupBy("user_id").agg(is_link.alias("is_link"), *shares)

    def of_runs(edges: dict[str, np.ndarray], starts: np.ndarray) -> list[np.ndarray]:
        counts = [
            np.add.reduceat(edges["group"] == n, starts, dtype=np.int64)
            for n in numbers
        ]
        others = sum(counts) - 1
        is_link = (others > 0).astype(np.int64)
        units = is_link * _FIXED_POINT_SCALE
        divisor = np.maximum(others, 1)
        return [
            is_link,
            *((count * units + others // 2) // divisor for count in (1, *counts)),
        ]

    return NodeAggregation(of_rows, of_runs)


def _links_to_groups(graph: GroupedGraph, movies: DataFrame, groups: int) -> DataFrame:
    """Per movie: its ``group``, ``fans``, ``links`` into each group and their sum, ``degree``."""
    group = F.col("group")
    shares = [f"in_{n}" for n in range(groups)]

    def terms(edges: DataFrame | Arrays) -> list[tuple]:
        return [
            ("fans", 1),
            *((name, edges[name]) for name in ("is_link", "each", *shares)),
        ]

    totals = graph.round_trip(movies, _fan_shares(groups), terms).select(
        "movie_id",
        "fans",
        F.col("is_link").alias("degree"),
        (F.col("each") / _FIXED_POINT_SCALE).alias("to_itself"),
        F.array(*(F.col(share) / _FIXED_POINT_SCALE for share in shares)).alias(
            "links"
        ),
    )

    def to_others(link: Column, number: Column) -> Column:
        return link - F.when(number == group, F.col("to_itself")).otherwise(0)

    placed = totals.join(movies, "movie_id")
    return placed.withColumn("links", F.transform("links", to_others)).drop("to_itself")


def _best_group(linked: DataFrame, groups: int) -> Column:
    """The group into which a movie's links most exceed what chance would give."""
    volumes = dict(linked.groupBy("group").sum("degree").collect())
    volume = F.lit([float(volumes.get(n, 0)) for n in range(groups)])
    degree = F.col("degree")

    def gain(link: Column, number: Column) -> Column:
        others = volume[number] - (number == F.col("group")).cast("int") * degree
        expected = degree * others / max(1, sum(volumes.values()))
        return F.struct((link - expected).alias("gain"), number.alias("number"))

    return F.array_max(F.transform("links", gain))["number"]
