"""DuckDB SQL equivalents of the ``upkeep`` queries."""

from crossgrain.queries.loading_sql import PARSED_FILES, PARSED_TITLES
from crossgrain.queries.rankings_sql import build_top_movie_ctes

RATINGS_QUALITY_REPORT = """
WITH failures AS (
    SELECT 'null_user' AS check_name, count(*) AS failed_rows FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'null_date', count(*) FROM ratings WHERE review_date IS NULL
    UNION ALL SELECT 'out_of_range', count(*) FROM ratings WHERE rating < 1 OR rating > 5
    UNION ALL SELECT 'unlisted_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'before_release', count(*)
              FROM ratings JOIN movies USING (movie_id) WHERE year(review_date) < release_year
    UNION ALL SELECT 'exact_copy', count(*)
              FROM (SELECT * FROM ratings EXCEPT ALL SELECT DISTINCT * FROM ratings)
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id))
              FROM ratings WHERE user_id IS NOT NULL)
SELECT *, (SELECT count(*) FROM ratings) AS total_rows FROM failures
"""

REPEATED_RATINGS = """
SELECT user_id, movie_id, count(*) AS rating_rows, min(rating) AS lowest_rating,
       max(rating) AS highest_rating, min(review_date) AS first_date, max(review_date) AS last_date
FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CATALOGUE_MISMATCHES = f"""
WITH {build_top_movie_ctes()}
SELECT movie_id, 'unlisted' AS problem, NULL AS title, rating_rows
FROM support ANTI JOIN movies USING (movie_id)
UNION ALL SELECT movie_id, 'unrated', title, 0 FROM movies ANTI JOIN support USING (movie_id)
"""

CURRENT_RATINGS = """
SELECT user_id, movie_id, rating, review_date
FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY review_date DESC NULLS LAST, rating DESC) = 1
"""

UPSERT_TITLES = f"""
WITH {PARSED_TITLES}
SELECT movie_id, coalesce(d.release_year, m.release_year, 1000) AS release_year,
       coalesce(d.title, m.title) AS title,
       CASE WHEN m.title IS NULL THEN 'inserted' WHEN d.title IS NULL THEN 'kept'
            WHEN d.title = m.title AND d.release_year = coalesce(m.release_year, 1000)
            THEN 'unchanged' ELSE 'updated' END AS outcome
FROM movies m FULL JOIN delivered_movies d USING (movie_id)
"""

UPSERT_RATING_FEED = """
SELECT user_id, movie_id, rating, review_date, source
FROM (SELECT *, 'store' AS source FROM ratings
      UNION ALL BY NAME SELECT *, 'feed' AS source FROM rating_feed)
WHERE user_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY review_date DESC NULLS LAST, source, received_at DESC, event_id DESC, rating DESC) = 1
"""

RELOAD_MOVIE_RATINGS = f"""
WITH {PARSED_FILES},
stored AS (SELECT movie_id, count(*) AS stored_rows FROM ratings GROUP BY movie_id),
reloaded AS (
    SELECT movie_id, rating, false AS delivered FROM ratings ANTI JOIN file_ratings USING (movie_id)
    UNION ALL SELECT movie_id, rating, true FROM file_ratings)
SELECT movie_id,
       CASE WHEN NOT delivered THEN 'kept' WHEN stored_rows IS NULL THEN 'added'
            ELSE 'replaced' END AS outcome,
       coalesce(stored_rows, 0) AS rows_before, count(*) AS rows_after,
       sum(rating) / count(rating) AS mean_after
FROM reloaded LEFT JOIN stored USING (movie_id) GROUP BY ALL
"""

AMBIGUOUS_TITLES = f"""
WITH {build_top_movie_ctes()}
SELECT movie_id, title, release_year,
       count(*) OVER (PARTITION BY title, release_year) - 1 AS namesakes
FROM listed QUALIFY namesakes > 0
"""

DELIVERY_RECONCILIATION = f"""
WITH {PARSED_FILES},
stored AS (SELECT * FROM ({CURRENT_RATINGS}) SEMI JOIN file_ratings USING (movie_id)),
delivered AS (
    SELECT user_id, movie_id, first(rating ORDER BY review_date DESC, rating DESC) AS rating
    FROM file_ratings GROUP BY ALL)
SELECT movie_id,
       count(*) FILTER (stored.rating = delivered.rating) AS same_raters,
       count(*) FILTER (stored.rating <> delivered.rating) AS changed_raters,
       count(*) FILTER (stored.rating IS NULL) AS new_raters,
       count(*) FILTER (delivered.rating IS NULL) AS lost_raters
FROM stored FULL JOIN delivered USING (user_id, movie_id) GROUP BY ALL
"""

FEED_DELAYS = """
WITH days AS (
    SELECT received_at::DATE AS received_date, count(*) AS events, sum(copies)::BIGINT AS copies,
           list_sort(list((received_at::DATE - review_date)::INTEGER)
                     FILTER (review_date IS NOT NULL)) AS delays
    FROM (SELECT *, count(*) AS copies FROM rating_feed GROUP BY ALL) GROUP BY received_date)
SELECT received_date, events, copies - events AS redeliveries,
       delays[(len(delays) + 1) // 2] AS median_delay,
       delays[(len(delays) * 95 + 99) // 100] AS p95_delay, delays[-1] AS longest_delay
FROM days
"""

RATING_HISTORY = """
WITH daily AS (
    SELECT * FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_feed)
    WHERE user_id IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, review_date
        ORDER BY received_at DESC NULLS LAST, event_id DESC, rating DESC) = 1),
changes AS (
    SELECT * FROM daily
    QUALIFY rating IS DISTINCT FROM
            lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY review_date NULLS FIRST))
SELECT user_id, movie_id, rating, review_date AS valid_from,
       lead(review_date) OVER (PARTITION BY user_id, movie_id ORDER BY review_date NULLS FIRST)
           AS valid_until
FROM changes
"""

SORT_RATINGS_BY_MOVIE = "SELECT * FROM ratings"

DENSE_RATING_CORE = """
WITH RECURSIVE
counted AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL),
peeling AS (
    SELECT DISTINCT user_id, movie_id, true AS stays, false AS settled FROM counted
    UNION ALL
    SELECT *, bool_and(stays) OVER () FROM (
        SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) >= 50
                                  AND count(*) OVER (PARTITION BY user_id) >= 5 AS stays
        FROM peeling WHERE peeling.stays AND NOT settled))
SELECT * FROM counted SEMI JOIN (FROM peeling WHERE settled) USING (user_id, movie_id)
"""
