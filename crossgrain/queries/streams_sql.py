"""DuckDB SQL equivalents of the final results of the ``streams`` queries."""

from crossgrain.queries.loading_sql import PARSED_FILES
from crossgrain.queries.rankings_sql import TOP_MOVIES
from crossgrain.queries.reports_sql import REPORT_ROWS
from crossgrain.queries.upkeep_sql import UPSERT_RATING_FEED
from crossgrain.queries.users_sql import build_contrarian_ctes

_LATEST_EVENTS = """
latest_events AS (
    SELECT * FROM rating_feed WHERE user_id IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY review_date DESC NULLS LAST, received_at DESC, event_id DESC) = 1)"""

STREAM_RATING_FILES = f"""
WITH {PARSED_FILES}
SELECT file_path, line_no, user_id, movie_id, rating, review_date
FROM file_lines WHERE reason IS NULL
"""

STREAM_TOP_MOVIES = TOP_MOVIES

STREAM_DAILY_RATINGS = """
SELECT review_date, movie_id, count(*) AS rating_events, sum(rating) / count(*) AS mean_rating
FROM (SELECT DISTINCT * FROM rating_feed)
WHERE user_id IS NOT NULL AND rating IS NOT NULL AND received_at::DATE - review_date <= 7
GROUP BY ALL
"""

STREAM_MOVIE_MEANS = f"""
WITH {_LATEST_EVENTS}
SELECT movie_id, count(*) AS raters, sum(rating) / count(*) AS mean_rating,
       count(*) >= 50 AS enough_raters
FROM latest_events GROUP BY movie_id
"""

STREAM_USER_FAVOURITES = f"""
WITH {_LATEST_EVENTS}, {build_contrarian_ctes("latest_events")} SELECT * FROM favourites
"""

STREAM_CONTRARIAN_REPORT = f"""
WITH merged AS ({UPSERT_RATING_FEED}), {build_contrarian_ctes("merged")} {REPORT_ROWS}"""
