"""DuckDB reference SQL for the iterative queries in ``learned``, with iterations unrolled."""

from crossgrain.queries.rankings_sql import build_top_movie_ctes
from crossgrain.queries.users_sql import build_contrarian_ctes


def _unroll_iterations(step_template: str) -> str:
    return ",".join(step_template.format(now=i, last=i - 1) for i in range(1, 11))


_BIAS_STEP = """
movies_{now} AS MATERIALIZED (
    SELECT movie_id, sum(centred - bias) / (count(*) + 5) AS bias
    FROM edges JOIN users_{last} USING (user_id) GROUP BY movie_id),
users_{now} AS MATERIALIZED (
    SELECT user_id, sum(centred - bias) / (count(*) + 5) AS bias
    FROM edges JOIN movies_{now} USING (movie_id) GROUP BY user_id)"""

BIAS_ADJUSTED_MOVIE_MEANS = f"""
WITH {build_top_movie_ctes()},
edges AS MATERIALIZED (SELECT user_id, movie_id, rating - avg(rating) OVER () AS centred
                       FROM counted),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM edges), {_unroll_iterations(_BIAS_STEP)}
SELECT movie_id, rating_rows, mean_rating, (SELECT avg(rating) FROM counted) + bias AS adjusted_mean
FROM support JOIN movies_10 USING (movie_id)
"""

_CONSENSUS_STEP = """
movies_{now} AS MATERIALIZED (
    SELECT movie_id, sum(weight * rating) / sum(weight) AS consensus
    FROM counted JOIN users_{last} USING (user_id) GROUP BY movie_id),
users_{now} AS MATERIALIZED (
    SELECT user_id, count(*) AS rating_rows, 1 / (1 + avg(pow(rating - consensus, 2))) AS weight
    FROM counted JOIN movies_{now} USING (movie_id) GROUP BY user_id)"""

RATER_CONSENSUS_WEIGHTS = f"""
WITH {build_top_movie_ctes()},
users_0 AS (SELECT DISTINCT user_id, 1::DOUBLE AS weight FROM counted),
{_unroll_iterations(_CONSENSUS_STEP)}
SELECT * FROM users_10
"""

_WALK_STEP = """
movies_{now} AS MATERIALIZED (
    SELECT movie_id, sum(mass / liked) AS mass
    FROM edges JOIN users_{last} USING (user_id) GROUP BY movie_id),
users_{now} AS MATERIALIZED (
    SELECT user_id, sum(mass) AS mass
    FROM (SELECT user_id, 0.85 * mass / fans AS mass FROM edges JOIN movies_{now} USING (movie_id)
          UNION ALL SELECT user_id, 0.15 * mass FROM users_0)
    GROUP BY user_id)"""

CONTRARIAN_TASTE_WALK = f"""
WITH {build_contrarian_ctes()},
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS liked,
           count(*) OVER (PARTITION BY movie_id) AS fans
    FROM (SELECT DISTINCT user_id, movie_id FROM counted WHERE rating >= 4)),
users_0 AS MATERIALIZED (
    SELECT user_id, 1 / count(*) OVER () AS mass FROM contrarians SEMI JOIN edges USING (user_id)),
{_unroll_iterations(_WALK_STEP)}
SELECT movie_id, mass AS score FROM movies_10
"""
