"""Rank the movies that meet the minimum rater count.

Each mean is a single division of two exact integers, so means that are equal as fractions are
also equal as doubles and tie exactly.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.functions.aggregates import bitmap_word_exprs
from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import GROUP_LIMIT, top_k, with_position
from crossgrain.plans import support
from crossgrain.plans.inputs import STARS, prepare_catalogue, counted
from crossgrain.settings import DEFAULT_SETTINGS, STANDARD_RULES, ReportSettings, Rules
from crossgrain.sources.scratch import checkpoint

RANKING_COLUMNS = [
    "movie_id",
    "position",
    "title",
    "release_year",
    "raters",
    "mean_rating",
]

# Extra positions to fetch beyond the top M, in case higher-ranked movies have too few raters.
_SPARE_PLACES = 200
# Maximum number of candidates to pivot into one column each.
_FEW_FINALISTS = 24


def tiebreak_order() -> list[Column]:
    """Return the tie-break order: latest release year, then title by code point, then movie id."""
    return [F.desc("release_year"), F.asc("title"), F.asc("movie_id")]


def get_ranking_order(rules: Rules = STANDARD_RULES) -> list[Column]:
    """Return the ranking order: mean rating descending, with deterministic tie-breakers."""
    tiebreakers = (
        [F.asc("title"), F.asc("movie_id")]
        if rules.movie_ties_ignore_year
        else tiebreak_order()
    )
    return [F.desc("mean_rating"), *tiebreakers]


def top_movies(
    ratings: DataFrame,
    movies: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
    with_raters: bool = False,
) -> DataFrame:
    """Return the top M catalogue movies with at least R raters, overall or per ``by`` group.

    The output has ``by``, ``movie_id``, ``mean_rating``, ``release_year``, ``title`` and ``position``,
    plus the exact ``raters`` count if ``with_raters``. Grouping columns may come from either table.
    """
    rating_group_cols = [column for column in by if column in ratings.columns]
    prefiltered = support.prefilter_movies(
        ratings, [settings.min_raters], settings.rules, rating_group_cols
    )
    filter_supported = support.count_raters if with_raters else support.settle_doubts
    return select_top_movies_per_group(
        prefiltered, ratings, movies, settings, filter_supported, by
    ).drop("min_raters")


def collect_top_movie_candidates(
    ratings: DataFrame, movies: DataFrame, settings: ReportSettings
) -> dict[int, bool] | None:
    """Map each top-list candidate, in rank order, to whether it is confirmed to have enough raters.

    Return None if there may be too many candidates to give each its own column.
    """
    if settings.movie_count > _FEW_FINALISTS:
        return None
    prefiltered = support.prefilter_movies(
        ratings, [settings.min_raters], settings.rules
    )
    ranked = prefiltered.join(prepare_catalogue(movies), "movie_id").orderBy(
        get_ranking_order(settings.rules)
    )
    candidates = {}
    for movie_id, is_confirmed in ranked.select("movie_id", support.PROVEN).take(
        _FEW_FINALISTS + 1
    ):
        if sum(candidates.values()) < settings.movie_count:
            candidates[movie_id] = is_confirmed
    return candidates if len(candidates) <= _FEW_FINALISTS else None


def select_top_movies_per_group(
    prefiltered: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    settings: ReportSettings,
    filter_supported: Callable[..., DataFrame],
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the top M prefiltered movies per ``by`` group, minimising exact rater counts.

    A movie is a candidate only if fewer than M confirmed movies rank above it. The leading
    positions are searched first, with a fallback to all movies if a list is left incomplete.
    ``filter_supported`` keeps the movies with enough raters, as ``support.settle_doubts`` does.
    """
    count = settings.movie_count
    order = get_ranking_order(settings.rules)
    rating_group_cols = [column for column in by if column in ratings.columns]
    catalogued = prefiltered.join(prepare_catalogue(movies), "movie_id")

    def select_top_supported(df: DataFrame, max_rows: int | None = None) -> DataFrame:
        return top_k(
            filter_supported(df, ratings, rating_group_cols, max_rows), count, order, by
        )

    search_limit = count + _SPARE_PLACES
    if search_limit <= GROUP_LIMIT:
        candidates = checkpoint(
            _filter_candidates(top_k(catalogued, search_limit, order, by), count, by)
        )
        top_list = select_top_supported(
            candidates.drop("position"), None if by else search_limit
        )
        truncated_groups = _get_groups_with_min_size(candidates, search_limit, by)
        if truncated_groups.isEmpty():
            return top_list
        top_list = checkpoint(top_list)
        if truncated_groups.subtract(
            _get_groups_with_min_size(top_list, count, by)
        ).isEmpty():
            return top_list
    return select_top_supported(checkpoint(catalogued))


def build_movie_ranking(
    ratings: DataFrame, movies: DataFrame, min_raters: int = DEFAULT_SETTINGS.min_raters
) -> DataFrame:
    """Rank all catalogue movies with at least ``min_raters`` raters, highest mean first."""
    supported = support.compute_movie_support(ratings).filter(
        F.col("raters") >= min_raters
    )
    catalogued = supported.join(prepare_catalogue(movies), "movie_id").drop(
        "rating_rows"
    )
    return with_position(catalogued, get_ranking_order()).select(RANKING_COLUMNS)


def get_top_movie_ratings(
    ratings: DataFrame, movies: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all valid ratings of the top movies, with each movie's title and mean rating."""
    top_list = top_movies(ratings, movies, settings).select(
        "movie_id", "title", "mean_rating"
    )
    top_list = Lookup(top_list, ["movie_id"])
    top_ratings = top_list.attach(top_list.narrow(counted(ratings)))
    return top_ratings.select(*ratings.columns, "title", "mean_rating")


def compute_top_list_margins(
    ratings: DataFrame, movies: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fewest extreme ratings that would move each movie into or out of the top list.

    For a top movie, ``ratings_needed`` one-star ratings rank it below the first movie outside the
    list. For any other, that many five-star ratings rank it above the last top movie. An equal mean
    is enough if the tie-break then swaps the two. The value is null if no number would suffice.
    """
    movie_totals = F.struct(F.count("*").alias("rows"), F.sum("rating").alias("stars"))
    supported = support.supported_movies(
        ratings, settings.min_raters, settings.rules, own=movie_totals
    )
    catalogued = supported.join(prepare_catalogue(movies), "movie_id")
    ranked = with_position(catalogued, get_ranking_order(settings.rules))
    year_key = (
        F.lit(0)
        if settings.rules.movie_ties_ignore_year
        else -F.col("release_year").cast("long")
    )
    tie_key = F.struct(year_key.alias("age"), "title", "movie_id").alias("tie_key")

    def get_totals_at(position: int) -> Column:
        totals = F.struct("own.rows", "own.stars", tie_key)
        return ranked.filter(F.col("position") == position).select(totals).scalar()

    is_top = F.col("position") <= settings.movie_count
    first_excluded = get_totals_at(settings.movie_count + 1)
    last_included = get_totals_at(settings.movie_count)
    with_boundary = ranked.withColumn(
        "rival", F.when(is_top, first_excluded).otherwise(last_included)
    )
    # Compare means by cross-multiplying, using decimals because the products can overflow 64 bits.
    rating_sum, row_count, boundary_sum, boundary_count = (
        F.col(name).cast("decimal(19, 0)")
        for name in ("own.stars", "own.rows", "rival.stars", "rival.rows")
    )
    gap = F.abs(rating_sum * boundary_count - boundary_sum * row_count)
    gain_per_rating = F.when(
        is_top, boundary_sum - min(STARS) * boundary_count
    ).otherwise(max(STARS) * boundary_count - boundary_sum)
    crosses_on_tie = is_top == (tie_key > F.col("rival.tie_key"))
    max_insufficient = F.call_function(
        "div", gap - crosses_on_tie.cast("int"), gain_per_rating
    )
    ratings_needed = F.when(gain_per_rating > 0, max_insufficient + 1)
    return with_boundary.withColumns(
        {"is_top": is_top, "ratings_needed": ratings_needed}
    ).select("movie_id", "position", "title", "mean_rating", "is_top", "ratings_needed")


def compute_rating_distribution(
    ratings: DataFrame, min_raters: int = DEFAULT_SETTINGS.min_raters
) -> DataFrame:
    """Compute star counts, mean, population standard deviation and lower median per supported movie.

    All are derived from the movie's histogram, so its rows are never sorted or collected. The same
    scan confirms that most movies have enough raters; only unconfirmed movies are rescanned.
    """
    word_exprs = bitmap_word_exprs("user_id", min_raters)
    bitmap_aggs = {
        f"bits_{n}": F.bit_or(F.expr(word)) for n, word in enumerate(word_exprs)
    }
    agg_exprs = (
        expr.alias(name) for name, expr in {"rows": F.count("*"), **bitmap_aggs}.items()
    )
    histogram = counted(ratings).groupBy("movie_id", "rating").agg(*agg_exprs)
    movie_window = Window.partitionBy("movie_id")
    rating, row_count = F.col("rating"), F.col("rows")
    mean = F.sum(row_count * rating).over(movie_window) / F.sum(row_count).over(
        movie_window
    )
    reaches_median = F.sum(row_count).over(movie_window.orderBy(rating)) * 2 >= F.sum(
        row_count
    ).over(movie_window)
    sum_squared_deviations = F.sum(row_count * (rating - F.col("mean_rating")) ** 2)
    raters_lower_bound = sum(F.bit_count(F.bit_or(name)) for name in bitmap_aggs)

    def count_ratings_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    prefiltered = (
        histogram.withColumns({"mean_rating": mean, "past_middle": reaches_median})
        .groupBy("movie_id")
        .agg(
            *(
                count_ratings_where(rating == stars).alias(f"stars_{stars}")
                for stars in STARS
            ),
            count_ratings_where(~rating.isin(*STARS)).alias("stars_other"),
            F.max("mean_rating").alias("mean_rating"),
            F.sqrt(sum_squared_deviations / F.sum(row_count)).alias("std_rating"),
            F.min(F.when(F.col("past_middle"), rating)).alias("median_rating"),
            F.sum(row_count).alias("rating_rows"),
            (raters_lower_bound >= min_raters).alias(support.PROVEN),
        )
        .filter(F.col("rating_rows") >= min_raters)
        .withColumn("min_raters", F.lit(min_raters))
    )
    return support.settle_doubts(checkpoint(prefiltered), ratings).drop(
        "rating_rows", "min_raters"
    )


def _filter_candidates(ranked: DataFrame, count: int, by: Sequence[str]) -> DataFrame:
    """Keep the movies with fewer than ``count`` confirmed movies ranked above them."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_counts = ranked.withColumn(
        "_proven_ahead", F.count_if(support.PROVEN).over(preceding_window)
    )
    return with_counts.filter(F.col("_proven_ahead") < count).drop("_proven_ahead")


def _get_groups_with_min_size(
    ranked: DataFrame, min_size: int, by: Sequence[str]
) -> DataFrame:
    """Return one row per group with at least ``min_size`` ranked rows."""
    return ranked.filter(F.col("position") == min_size).select(*by, F.lit(True))
