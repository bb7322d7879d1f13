"""DuckDB SQL equivalents of the ``users`` queries."""

from crossgrain.queries.rankings_sql import TIE_ORDER, build_top_movie_ctes


def build_contrarian_ctes(
    ratings_table: str = "ratings", movies_table: str = "movies"
) -> str:
    """Extend ``build_top_movie_ctes`` with pool, contrarians, candidates, favourites and loved."""
    return f"""{build_top_movie_ctes(ratings_table, movies_table)},
pool AS (
    SELECT user_id, count(*) AS top_rows, sum(rating) / count(*) AS top_mean
    FROM counted JOIN top USING (movie_id)
    GROUP BY user_id HAVING count(DISTINCT movie_id) = (SELECT count(*) FROM top)),
contrarians AS (
    SELECT user_id, (row_number() OVER (ORDER BY top_mean, user_id))::INTEGER AS position, top_mean
    FROM pool QUALIFY position <= 25),
candidates AS (
    SELECT user_id, movie_id, rating, review_date, title, release_year
    FROM (SELECT * FROM counted QUALIFY rating = max(rating) OVER (PARTITION BY user_id))
    JOIN listed USING (movie_id)),
favourites AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY {TIE_ORDER}, review_date NULLS LAST) = 1),
loved AS (
    SELECT movie_id, title, release_year, count(DISTINCT user_id) AS lovers
    FROM candidates SEMI JOIN contrarians USING (user_id) GROUP BY ALL)"""


USERS_RATING_ALL_TOP_MOVIES = f"WITH {build_contrarian_ctes()} SELECT * FROM pool"

CONTRARIAN_USERS = f"WITH {build_contrarian_ctes()} SELECT * FROM contrarians"

TOP_MOVIE_COVERAGE = f"""
WITH {build_top_movie_ctes()},
reach AS (
    SELECT cut.position AS movie_count, cut.movie_id, user_id,
           count(DISTINCT counted.movie_id) AS rated
    FROM ranked cut JOIN ranked above ON above.position <= cut.position
    JOIN counted ON counted.movie_id = above.movie_id
    WHERE cut.position <= 20 GROUP BY ALL)
SELECT movie_count::INTEGER AS movie_count, movie_id,
       count(*) FILTER (rated = movie_count) AS rated_all, count(*) AS rated_any
FROM reach GROUP BY reach.movie_count, movie_id
"""

USER_CONTRARIAN_SCORES = f"""
WITH {build_top_movie_ctes()}
SELECT user_id, count(*) AS rating_rows, sum(rating) / count(*) AS own_mean,
       avg(mean_rating) AS crowd_mean, avg(abs(rating - mean_rating)) AS mean_gap,
       count(*) FILTER (rating < mean_rating) AS rows_below
FROM counted JOIN support USING (movie_id) WHERE raters >= 50 GROUP BY user_id
"""

CONTRARIAN_FAVOURITE_CANDIDATES = f"""
WITH {build_contrarian_ctes()} SELECT * FROM candidates SEMI JOIN contrarians USING (user_id)
"""

CONTRARIAN_LOVED_MOVIES = f"""
WITH {build_contrarian_ctes()},
own AS (
    SELECT movie_id, sum(rating) / count(*) AS contrarian_mean
    FROM counted SEMI JOIN contrarians USING (user_id) GROUP BY movie_id)
SELECT loved.*, contrarian_mean, mean_rating AS overall_mean
FROM loved JOIN own USING (movie_id) JOIN support USING (movie_id)
"""

CONTRARIAN_SUGGESTIONS = f"""
WITH {build_contrarian_ctes()},
offers AS (SELECT user_id, loved.* FROM contrarians, loved)
SELECT user_id, (row_number() OVER best)::INTEGER AS position, movie_id, title, lovers
FROM offers ANTI JOIN counted USING (user_id, movie_id)
WINDOW best AS (PARTITION BY user_id ORDER BY lovers DESC, {TIE_ORDER})
QUALIFY position <= 10
"""

CONTRARIAN_NEIGHBOURS = f"""
WITH {build_contrarian_ctes()},
scores AS (SELECT user_id, movie_id, max(rating)::BIGINT AS score FROM counted GROUP BY ALL),
gaps AS (
    SELECT own.user_id, other.user_id AS neighbour_id, count(*) AS common_movies,
           sum(abs(own.score - other.score)) / count(*) AS mean_gap
    FROM (SELECT * FROM scores SEMI JOIN contrarians USING (user_id)) own
    JOIN scores other ON own.movie_id = other.movie_id AND own.user_id <> other.user_id
    GROUP BY ALL HAVING count(*) >= 5)
SELECT user_id, (row_number() OVER closest)::INTEGER AS position,
       neighbour_id, common_movies, mean_gap
FROM gaps
WINDOW closest AS (PARTITION BY user_id ORDER BY mean_gap, common_movies DESC, neighbour_id)
QUALIFY position <= 10
"""

USER_FAVOURITES = f"WITH {build_contrarian_ctes()} SELECT * FROM favourites"

FAVOURITE_TIE_KINDS = f"""
WITH {build_contrarian_ctes()}
SELECT user_id, count(*) AS candidates, latest_year,
       count(*) FILTER (release_year = latest_year) AS latest_year_candidates,
       CASE WHEN count(*) = 1 THEN 'unique' WHEN latest_year_candidates = 1 THEN 'by_year'
            ELSE 'by_title' END AS tie_kind
FROM (SELECT *, max(release_year) OVER (PARTITION BY user_id) AS latest_year FROM candidates)
GROUP BY user_id, latest_year
"""

TOP_MOVIES_PER_USER = f"""
WITH {build_top_movie_ctes()},
scores AS (SELECT user_id, movie_id, max(rating) AS rating FROM counted GROUP BY ALL)
SELECT user_id, (row_number() OVER best)::INTEGER AS position, movie_id, title, release_year, rating
FROM scores JOIN listed USING (movie_id)
WINDOW best AS (PARTITION BY user_id ORDER BY rating DESC, {TIE_ORDER})
QUALIFY position <= 3
"""
