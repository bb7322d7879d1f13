"""DuckDB SQL equivalents of the ``rankings`` queries."""


def build_top_movie_ctes(
    ratings_table: str = "ratings", movies_table: str = "movies"
) -> str:
    """Build the counted, listed, support, ranked and top CTEs over the given tables."""
    return f"""
counted AS (SELECT * FROM {ratings_table} WHERE user_id IS NOT NULL AND rating IS NOT NULL),
listed AS (SELECT movie_id, coalesce(release_year, 1000) AS release_year, title FROM {movies_table}),
support AS (
    SELECT movie_id, count(*) AS rating_rows, count(DISTINCT user_id) AS raters,
           sum(rating) / count(*) AS mean_rating
    FROM counted GROUP BY movie_id),
ranked AS (
    SELECT movie_id, row_number() OVER (ORDER BY {RANKING_ORDER}) AS position,
           title, release_year, raters, mean_rating
    FROM support JOIN listed USING (movie_id) WHERE raters >= 50),
top AS (SELECT * REPLACE (position::INTEGER AS position) FROM ranked WHERE position <= 5)"""


TIE_ORDER = "release_year DESC, title, movie_id"
RANKING_ORDER = f"mean_rating DESC, {TIE_ORDER}"

MIN_SUPPORT_MOVIES = f"""
WITH {build_top_movie_ctes()}
SELECT movie_id, rating_rows, raters, raters >= 50 AS enough_raters
FROM support WHERE rating_rows >= 50
"""

MOVIE_RANKING = f"WITH {build_top_movie_ctes()} SELECT * FROM ranked"

TOP_MOVIES = f"WITH {build_top_movie_ctes()} SELECT * FROM top"

TOP_MOVIE_RATINGS = f"""
WITH {build_top_movie_ctes()}
SELECT user_id, movie_id, rating, review_date, title, mean_rating
FROM counted JOIN top USING (movie_id)
"""

TOP_MOVIES_PER_RELEASE_YEAR = f"""
WITH {build_top_movie_ctes()}
SELECT movie_id, place::INTEGER AS position, title, release_year, raters, mean_rating
FROM (SELECT *, row_number() OVER (PARTITION BY release_year ORDER BY position) AS place
      FROM ranked)
WHERE place <= 5
"""

TOP_MOVIES_BY_MONTH = f"""
WITH {build_top_movie_ctes()},
monthly AS (
    SELECT *, date_trunc('month', review_date)::DATE AS review_month
    FROM counted WHERE review_date IS NOT NULL),
months AS (
    SELECT review_month AS month_start, lag(review_month) OVER (ORDER BY review_month) AS previous
    FROM monthly GROUP BY review_month),
standings AS (
    SELECT month_start, previous, movie_id, count(DISTINCT user_id) AS raters,
           sum(rating) / count(*) AS mean_rating
    FROM months JOIN monthly ON review_month <= month_start GROUP BY ALL),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY {RANKING_ORDER}) AS place
    FROM standings JOIN listed USING (movie_id) WHERE raters >= 50 QUALIFY place <= 5)
SELECT l.month_start, l.place::INTEGER AS position, l.movie_id, l.raters, l.mean_rating,
       earlier.movie_id IS NULL AS is_new
FROM lists l
LEFT JOIN lists earlier ON earlier.month_start = l.previous AND earlier.movie_id = l.movie_id
"""

MOVIE_RATING_SPREAD = f"""
WITH {build_top_movie_ctes()}
SELECT movie_id,
       count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS stars_other,
       sum(rating) / count(*) AS mean_rating, stddev_pop(rating) AS std_rating,
       list(rating ORDER BY rating)[(count(*) + 1) // 2] AS median_rating
FROM counted GROUP BY movie_id HAVING count(DISTINCT user_id) >= 50
"""

TOP_LIST_MARGINS = f"""
WITH {build_top_movie_ctes()},
totals AS (
    SELECT movie_id, position, title, mean_rating, position <= 5 AS is_top,
           row(-release_year, title, movie_id) AS ties, count(*) AS n, sum(rating) AS stars
    FROM ranked JOIN counted USING (movie_id) GROUP BY ALL),
trials AS (
    SELECT own.*, row(-rival.mean_rating, rival.ties) AS rival_order, if(own.is_top, 1, 5) AS given,
           (rival.stars * own.n - own.stars * rival.n) // (given * rival.n - rival.stars)
               + unnest([-1, 0, 1, 2]) AS added
    FROM totals own JOIN totals rival ON rival.position = if(own.is_top, 6, 5)),
crossings AS (
    SELECT movie_id, min(added)::BIGINT AS ratings_needed FROM trials
    WHERE added > 0 AND is_top = (row(-(stars + given * added) / (n + added), ties) > rival_order)
    GROUP BY ALL)
SELECT movie_id, position, title, mean_rating, is_top, ratings_needed
FROM totals LEFT JOIN crossings USING (movie_id)
"""

MOVIE_RATING_SHIFTS = f"""
WITH {build_top_movie_ctes()},
monthly AS (
    SELECT movie_id, rating, date_trunc('month', review_date)::DATE AS month_start
    FROM counted WHERE review_date IS NOT NULL),
months AS (
    SELECT movie_id, month_start, count(*) AS rating_rows, sum(rating) / count(*) AS mean_rating
    FROM monthly GROUP BY ALL)
SELECT months.*, count(*) AS earlier_rows, sum(rating) / count(*) AS earlier_mean,
       (mean_rating - earlier_mean)
           / sqrt(greatest(var_pop(rating), 1 / 12) * (1 / rating_rows + 1 / count(*))) AS shift,
       rating_rows < 10 OR earlier_rows < 50 AS thin_evidence
FROM months JOIN monthly earlier
    ON earlier.movie_id = months.movie_id AND earlier.month_start < months.month_start
GROUP BY months.movie_id, months.month_start, rating_rows, mean_rating
"""

SIMILAR_MOVIES = """
WITH likes AS (
    SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND rating >= 4),
fans AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM likes QUALIFY size >= 50),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS common_fans,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING count(*) >= 2)
SELECT movie_id, (row_number() OVER nearest)::INTEGER AS position,
       other_movie_id, common_fans, similarity
FROM pairs
WINDOW nearest AS (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)
QUALIFY position <= 10
"""
