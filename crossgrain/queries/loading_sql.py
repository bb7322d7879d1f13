"""DuckDB reference SQL for the queries in ``loading``."""


def _trim_sql(field: str) -> str:
    return rf"regexp_replace({field}, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')"


def _try_cast_sql(field: str, pattern: str, data_type: str) -> str:
    text = _trim_sql(field)
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {data_type}), NULL)"


def _parse_integer_sql(field: str, data_type: str) -> str:
    return _try_cast_sql(field, "[+-]?[0-9]+", data_type)


def _parse_date_sql(field: str) -> str:
    date_expr = _try_cast_sql(field, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")
    return f"if({date_expr} >= DATE '0001-01-01', {date_expr}, NULL)"


_RATING_FIELDS = f"""
    {_parse_integer_sql("fields[1]", "BIGINT")} AS user_id,
    {_parse_integer_sql("fields[2]", "INTEGER")} AS rating,
    {_parse_date_sql("fields[3]")} AS review_date"""

_RATING_ERROR_CASES = """
    WHEN user_id IS NULL THEN 'bad_user'
    WHEN rating IS NULL THEN 'bad_rating'
    WHEN review_date IS NULL THEN 'bad_date'"""

# Defines the CTEs headed_files, file_lines and file_ratings.
PARSED_FILES = rf"""
split_files AS (
    SELECT file_path, modified_at,
           regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS lines
    FROM rating_files WHERE NOT contains(file_path, '/') AND body <> ''),
headed_files AS (
    SELECT *, split_part(lines[1], ':', 1) AS movie_key,
           {_parse_integer_sql("movie_key", "BIGINT")} AS movie_id
    FROM split_files),
raw_file_lines AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
    FROM headed_files),
file_lines AS (
    SELECT *, string_split(line_text, ',') AS fields, {_RATING_FIELDS},
           CASE WHEN length(line_text) <= 7 THEN 'short'
                WHEN movie_id IS NULL THEN 'bad_header' {_RATING_ERROR_CASES}
                WHEN len(fields) > 3 THEN 'extra_fields' END AS reason
    FROM raw_file_lines WHERE line_no > 1),
file_ratings AS (
    SELECT user_id, movie_id, rating, review_date FROM file_lines WHERE reason IS NULL)"""

# Defines the CTEs parsed_lines and line_ratings.
PARSED_LINES = f"""
parsed_lines AS (
    SELECT line_text, string_split(line_text, ',') AS fields, {_RATING_FIELDS},
           {_parse_integer_sql("fields[4]", "BIGINT")} AS movie_id,
           CASE {_RATING_ERROR_CASES} WHEN movie_id IS NULL THEN 'bad_movie' END AS reason
    FROM rating_lines),
line_ratings AS (
    SELECT user_id, movie_id, rating, review_date FROM parsed_lines WHERE reason IS NULL)"""

# Defines the CTEs parsed_titles and delivered_movies.
PARSED_TITLES = f"""
parsed_titles AS (
    SELECT line_text, string_split(line_text, ',') AS fields,
           {_parse_integer_sql("fields[1]", "BIGINT")} AS movie_id,
           if({_trim_sql("fields[2]")} = 'NULL', 1000, {_parse_integer_sql("fields[2]", "INTEGER")})
               AS release_year,
           nullif({_trim_sql("array_to_string(fields[3:], ',')")}, '') AS title,
           CASE WHEN movie_id IS NULL THEN 'bad_movie'
                WHEN release_year IS NULL THEN 'bad_year'
                WHEN title IS NULL THEN 'bad_title' END AS reason
    FROM title_lines),
delivered_movies AS (
    SELECT movie_id, release_year, title FROM parsed_titles WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY release_year DESC, title) = 1)"""

CONSOLIDATE_RATING_FILES = f"""
WITH {PARSED_FILES}
SELECT f.line_text || ',' || movie_key AS line_text FROM file_lines f WHERE length(f.line_text) > 7
"""

LOAD_RATING_FILES = f"WITH {PARSED_FILES} SELECT * FROM file_ratings"

LOAD_RATING_LINES = f"WITH {PARSED_LINES} SELECT * FROM line_ratings"

LOAD_TITLES = f"WITH {PARSED_TITLES} SELECT * FROM delivered_movies"

INCREMENTAL_FILE_LOAD = f"""
WITH {PARSED_FILES},
loaded AS (SELECT modified_at::DATE AS arrived, movie_id FROM file_lines WHERE reason IS NULL),
loads AS (
    SELECT modified_at::DATE AS load_date, count(*) AS files
    FROM rating_files WHERE NOT contains(file_path, '/') GROUP BY ALL)
SELECT load_date, files,
       count(*) FILTER (arrived = load_date) AS rows_loaded,
       count(movie_id) AS total_rows,
       count(DISTINCT movie_id) AS total_movies
FROM loads LEFT JOIN loaded ON arrived <= load_date GROUP BY load_date, files
"""

EXPORT_CONSOLIDATED_RATINGS = """
SELECT concat_ws(',', user_id, rating, strftime(review_date, '%Y-%m-%d'), movie_id) AS line_text
FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL AND review_date IS NOT NULL
"""

RATING_FILE_AUDIT = f"""
WITH {PARSED_FILES},
statuses AS (
    SELECT file_path, movie_id,
           CASE WHEN contains(file_path, '/') THEN 'subfolder' WHEN body = '' THEN 'empty'
                WHEN movie_id IS NULL THEN 'bad_header' ELSE 'ok' END AS status
    FROM rating_files LEFT JOIN headed_files USING (file_path))
SELECT file_path, status, statuses.movie_id,
       count(line_no) AS data_lines,
       count(line_no) FILTER (reason = 'short') AS short_lines,
       count(line_no) FILTER (reason IS NULL) AS accepted_lines,
       data_lines - short_lines - accepted_lines AS malformed_lines
FROM statuses LEFT JOIN file_lines USING (file_path) GROUP BY 1, 2, 3
"""

RATING_FILE_REJECTS = f"""
WITH {PARSED_FILES}
SELECT file_path, line_no, line_text, reason FROM file_lines WHERE reason IS NOT NULL
"""

TEXT_LINE_REJECTS = f"""
WITH {PARSED_LINES}, {PARSED_TITLES}
SELECT source, line_text, reason, count(*) AS copies
FROM (SELECT 'rating_lines' AS source, line_text, reason FROM parsed_lines
      UNION ALL SELECT 'title_lines', line_text, reason FROM parsed_titles)
WHERE reason IS NOT NULL GROUP BY ALL
"""

RATING_FILE_REPEATS = f"""
WITH {PARSED_FILES},
numbered AS (
    SELECT file_path, movie_id, row_number() OVER (
        PARTITION BY user_id, movie_id, rating, review_date
        ORDER BY modified_at, file_path) AS copy_no
    FROM file_lines WHERE reason IS NULL)
SELECT file_path, movie_id, count(*) AS accepted_lines,
       count(*) FILTER (copy_no > 1) AS repeated_lines
FROM numbered GROUP BY ALL HAVING repeated_lines > 0
"""

TITLE_CONFLICTS = f"""
WITH {PARSED_TITLES}
SELECT movie_id, line.release_year, line.title, count(*) AS copies,
       loaded.release_year AS loaded_year, loaded.title AS loaded_title
FROM parsed_titles line JOIN delivered_movies loaded USING (movie_id)
WHERE reason IS NULL AND (line.release_year, line.title) <> (loaded.release_year, loaded.title)
GROUP BY ALL
"""
