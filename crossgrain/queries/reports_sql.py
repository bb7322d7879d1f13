"""DuckDB SQL equivalents of the ``reports`` queries."""

from crossgrain.queries.loading_sql import PARSED_FILES, PARSED_LINES, PARSED_TITLES
from crossgrain.queries.rankings_sql import RANKING_ORDER, TIE_ORDER
from crossgrain.queries.users_sql import build_contrarian_ctes

REPORT_ROWS = """
SELECT user_id, title, release_year, review_date
FROM favourites SEMI JOIN contrarians USING (user_id)
"""

CONTRARIAN_REPORT = f"WITH {build_contrarian_ctes()} {REPORT_ROWS}"

CONTRARIAN_REPORT_FROM_FILES = f"""
WITH {PARSED_FILES}, {PARSED_TITLES}, {build_contrarian_ctes("file_ratings", "delivered_movies")}
{REPORT_ROWS}"""

CONTRARIAN_REPORT_FROM_LINES = f"""
WITH {PARSED_LINES}, {PARSED_TITLES}, {build_contrarian_ctes("line_ratings", "delivered_movies")}
{REPORT_ROWS}"""

CONTRARIAN_REPORT_LEGACY_RULES = f"""
WITH {build_contrarian_ctes()},
legacy_top AS (
    SELECT movie_id FROM support JOIN listed USING (movie_id) WHERE rating_rows >= 50
    ORDER BY mean_rating DESC, title, movie_id LIMIT 5),
legacy_contrarians AS (
    SELECT user_id FROM counted JOIN legacy_top USING (movie_id)
    GROUP BY user_id HAVING count(*) >= (SELECT count(*) FROM legacy_top)
    ORDER BY sum(rating) / count(*), user_id::VARCHAR LIMIT 25),
marked AS (
    SELECT *, release_year = max(release_year) OVER (PARTITION BY user_id)
              AND count(*) OVER (PARTITION BY user_id, release_year) = 1 AS sole_latest
    FROM candidates SEMI JOIN legacy_contrarians USING (user_id))
SELECT user_id, title, release_year, review_date FROM marked
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY sole_latest DESC, title, movie_id, review_date NULLS LAST) = 1
"""

CONTRARIAN_REPORT_PER_YEAR = f"""
WITH {build_contrarian_ctes()},
yearly AS (
    SELECT *, year(review_date)::INTEGER AS review_year FROM counted WHERE review_date IS NOT NULL),
year_support AS (
    SELECT review_year, movie_id, sum(rating) / count(*) AS mean_rating
    FROM yearly GROUP BY ALL HAVING count(DISTINCT user_id) >= 50),
year_top AS (
    SELECT review_year, movie_id, least(5, count(*) OVER (PARTITION BY review_year)) AS needed
    FROM year_support JOIN listed USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY review_year ORDER BY {RANKING_ORDER}) <= 5),
year_contrarians AS (
    SELECT review_year, user_id FROM yearly JOIN year_top USING (review_year, movie_id)
    GROUP BY review_year, user_id HAVING count(DISTINCT movie_id) = max(needed)
    QUALIFY row_number() OVER (
        PARTITION BY review_year ORDER BY sum(rating) / count(*), user_id) <= 25),
year_best AS (
    SELECT * FROM yearly SEMI JOIN year_contrarians USING (review_year, user_id)
    QUALIFY rating = max(rating) OVER (PARTITION BY review_year, user_id))
SELECT review_year, user_id, title, release_year, review_date
FROM year_best JOIN listed USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY review_year, user_id ORDER BY {TIE_ORDER}, review_date) = 1
"""

CONTRARIAN_REPORT_SWEEP = f"""
WITH {build_contrarian_ctes()},
runs AS (
    SELECT run_id, coalesce(min_raters, 50) AS r, coalesce(movie_count, 5) AS m,
           coalesce(user_count, 25) AS u
    FROM report_runs),
run_top AS (
    SELECT run_id, u, movie_id, least(m, count(*) OVER (PARTITION BY run_id)) AS needed
    FROM support JOIN listed USING (movie_id) JOIN runs ON raters >= r
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY {RANKING_ORDER}) <= m),
run_contrarians AS (
    SELECT run_id, user_id FROM counted JOIN run_top USING (movie_id)
    GROUP BY run_id, u, user_id HAVING count(DISTINCT movie_id) = max(needed)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY sum(rating) / count(*), user_id) <= u)
SELECT run_id, user_id, title, release_year, review_date
FROM run_contrarians JOIN favourites USING (user_id)
"""

REPORT_FUNNEL = f"""
WITH {build_contrarian_ctes()}
SELECT 'input_rows' AS stage, count(*) AS total FROM ratings
UNION ALL SELECT 'counted_rows', count(*) FROM counted
UNION ALL SELECT 'rated_movies', count(*) FROM support
UNION ALL SELECT 'supported_movies', count(*) FROM support WHERE raters >= 50
UNION ALL SELECT 'ranked_movies', count(*) FROM ranked
UNION ALL SELECT 'top_movies', count(*) FROM top
UNION ALL SELECT 'raters', count(DISTINCT user_id) FROM counted
UNION ALL SELECT 'rated_all_top', count(*) FROM pool
UNION ALL SELECT 'contrarians', count(*) FROM contrarians
UNION ALL SELECT 'report_rows', count(*) FROM ({REPORT_ROWS})
"""

RANKING_REMAINDERS = f"""
WITH {build_contrarian_ctes()}
SELECT 'movie' AS kind, movie_id AS member_id, mean_rating,
       mean_rating = (SELECT min(mean_rating) FROM top) AS lost_on_tie
FROM (SELECT movie_id, mean_rating FROM ranked EXCEPT SELECT movie_id, mean_rating FROM top)
UNION ALL
SELECT 'user', user_id, top_mean, top_mean = (SELECT max(top_mean) FROM contrarians)
FROM (SELECT user_id, top_mean FROM pool EXCEPT SELECT user_id, top_mean FROM contrarians)
"""

REPORT_RULE_DIFFERENCES = f"""
SELECT coalesce(l.user_id, s.user_id) AS user_id,
       CASE WHEN l.user_id IS NULL THEN 'added' WHEN s.user_id IS NULL THEN 'dropped'
            WHEN l.title = s.title AND l.release_year = s.release_year
                 AND l.review_date IS NOT DISTINCT FROM s.review_date THEN 'same'
            ELSE 'other_favourite' END AS change,
       l.title AS legacy_title, s.title AS standard_title
FROM ({CONTRARIAN_REPORT_LEGACY_RULES}) l FULL JOIN ({CONTRARIAN_REPORT}) s ON l.user_id = s.user_id
"""
