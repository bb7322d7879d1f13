"""Find contrarians: users who rated all the top movies and gave them the lowest mean rating."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import top_k
from crossgrain.operators.sets import relational_divide
from crossgrain.plans.inputs import counted
from crossgrain.plans.movies import collect_top_movie_candidates, top_movies
from crossgrain.plans.support import supported_movies
from crossgrain.settings import DEFAULT_SETTINGS, STANDARD_RULES, ReportSettings, Rules
from crossgrain.sources.scratch import checkpoint, measure


def contrarian_order(rules: Rules = STANDARD_RULES) -> list[Column]:
    """Return the sort order: mean rating of the top movies, then user id, both ascending."""
    user_id = F.col("user_id")
    return [
        F.asc("top_mean"),
        user_id.cast("string") if rules.user_ids_sort_as_text else user_id,
    ]


def users_rating_all(
    ratings: DataFrame,
    top_list: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the users who rated every movie in a top list, with ``top_rows`` and ``top_mean``.

    ``top_list`` holds one list of at most M movies, or one list per ``by`` group.
    """
    eligible_users = relational_divide(
        counted(ratings),
        top_list,
        member="user_id",
        item="movie_id",
        measure="rating",
        by=by,
        count_repeats=settings.rules.coverage_counts_rows,
        max_required=None if by else settings.movie_count,
    )
    return eligible_users.withColumnsRenamed({"rows": "top_rows", "mean": "top_mean"})


def select_contrarians(
    eligible_users: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the U users from ``users_rating_all`` with the lowest means, and their ``position``."""
    ranked = top_k(
        eligible_users, settings.user_count, contrarian_order(settings.rules), by
    )
    return ranked.select(*by, "user_id", "position", "top_mean")


def contrarians(
    ratings: DataFrame,
    movies: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the contrarian users, overall or per ``by`` group of ratings."""
    candidates = None if by else collect_top_movie_candidates(ratings, movies, settings)
    if candidates is None:
        eligible_users = users_rating_all(
            ratings, top_movies(ratings, movies, settings, by), settings, by
        )
    else:
        eligible_users = _build_pool_from_finalists(candidates, ratings, settings)
    return select_contrarians(eligible_users, settings, by)


def _build_pool_from_finalists(
    candidates: dict[int, bool], ratings: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Resolve the top movies from the candidates and find users who rated them all, in one scan."""
    row_counts = {
        movie_id: F.col("rows")[index] for index, movie_id in enumerate(candidates)
    }
    rating_sums = {
        movie_id: F.col("stars")[index] for index, movie_id in enumerate(candidates)
    }

    def sum_columns(columns: dict[int, Column], movie_ids: Iterable[int]) -> Column:
        return sum(
            (columns[movie_id] for movie_id in movie_ids), F.lit(0).cast("bigint")
        )

    def sum_per_candidate(value: Column) -> Column:
        masked_values = (
            F.when(F.col("movie_id") == movie_id, value).otherwise(0)
            for movie_id in candidates
        )
        return F.array(*map(F.sum, masked_values))

    user_totals = (
        counted(ratings)
        .filter(F.col("movie_id").isin(list(candidates)))
        .groupBy("user_id")
        .agg(
            sum_per_candidate(F.lit(1)).alias("rows"),
            sum_per_candidate(F.col("rating")).alias("stars"),
        )
    )
    top_ids = list(candidates)
    if unconfirmed_ids := [
        movie_id for movie_id in top_ids if not candidates[movie_id]
    ]:
        may_qualify = sum_columns(row_counts, top_ids) >= len(top_ids) - len(
            unconfirmed_ids
        )
        user_totals = checkpoint(
            user_totals.filter(
                may_qualify | (sum_columns(row_counts, unconfirmed_ids) > 0)
            )
        )
        counts = F.array(
            *(F.count_if(row_counts[movie_id] > 0) for movie_id in unconfirmed_ids)
        )
        raters = dict(
            zip(
                unconfirmed_ids, measure(user_totals, raters=counts).raters, strict=True
            )
        )
        top_ids = [
            movie_id
            for movie_id in top_ids
            if candidates[movie_id] or raters[movie_id] >= settings.min_raters
        ]
    top_ids = top_ids[: settings.movie_count]
    coverage = (
        row_counts
        if settings.rules.coverage_counts_rows
        else {m: F.sign(row_counts[m]) for m in top_ids}
    )
    return user_totals.filter(
        sum_columns(coverage, top_ids) >= max(1, len(top_ids))
    ).select(
        "user_id",
        F.try_divide(
            sum_columns(rating_sums, top_ids), sum_columns(row_counts, top_ids)
        ).alias("top_mean"),
    )


def get_user_ratings(
    ratings: DataFrame,
    users: DataFrame,
    max_users: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return all valid ratings by ``users``; ``max_users`` is an upper bound on their number."""
    join_keys = [*by, "user_id"]
    return Lookup(users.select(join_keys), join_keys, max_users).matching(
        counted(ratings)
    )


def top_movie_coverage(
    ratings: DataFrame,
    movies: DataFrame,
    min_raters: int = DEFAULT_SETTINGS.min_raters,
    max_movie_count: int = 20,
) -> DataFrame:
    """For each M up to ``max_movie_count``, count the users who rated all or any of the top M.

    Two values per user cover every M in one pass: the best position they rated, and the number
    of consecutive positions they rated starting from the first.
    """
    top_list = top_movies(ratings, movies, ReportSettings(min_raters, max_movie_count))
    top_list = checkpoint(top_list.select("movie_id", "position"))
    top_lookup = Lookup(top_list, ["movie_id"], max_movie_count, stored=True)
    user_positions = (
        top_lookup.attach(top_lookup.narrow(counted(ratings)))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("position")).alias("places"))
    )
    prefix_length = F.size(
        F.filter("places", lambda position, index: position == index + 1)
    )
    user_counts = (
        user_positions.select(
            F.array_min("places").alias("starts"), prefix_length.alias("stops")
        )
        .unpivot([], ["starts", "stops"], "event", "position")
        .groupBy("position")
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in ("starts", "stops")
            )
        )
    )
    return (
        top_list.join(user_counts, "position", "left")
        .fillna(0)
        .select(
            F.col("position").alias("movie_count"),
            "movie_id",
            F.sum("stops").over(Window.orderBy(F.desc("position"))).alias("rated_all"),
            F.sum("starts").over(Window.orderBy("position")).alias("rated_any"),
        )
    )


def contrarian_scores(
    ratings: DataFrame, min_raters: int = DEFAULT_SETTINGS.min_raters
) -> DataFrame:
    """Compute each user's deviation from the per-movie means, over movies with enough raters."""
    rating = F.col("rating")
    movie_mean = F.col("mean_rating")
    return (
        Lookup(supported_movies(ratings, min_raters), ["movie_id"])
        .attach(counted(ratings).select("user_id", "movie_id", "rating"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rating_rows"),
            F.avg(rating).alias("own_mean"),
            F.avg(movie_mean).alias("crowd_mean"),
            F.avg(F.abs(rating - movie_mean)).alias("mean_gap"),
            F.count_if(rating < movie_mean).alias("rows_below"),
        )
    )
