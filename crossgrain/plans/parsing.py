"""Parse delivered text into typed rows, and format rows back into text.

Each parser keeps every line and adds the typed fields and a ``reason`` column: null for a valid
line, otherwise its first validation error. ``select_valid_rows`` and ``select_rejected_rows``
split the result without losing any rows.
"""

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.functions.fields import date_field, parse_integer_field, text_field
from crossgrain.operators.ranking import first_per_group
from crossgrain.plans.inputs import UNKNOWN_YEAR
from crossgrain.sources.scratch import cached
from crossgrain.sources.tables import MOVIES

# A line of a rating file with at most this many characters is noise rather than a rating.
SHORT_LINE_LENGTH = 7
# Placeholder for an unknown release year in the title list.
UNKNOWN_YEAR_TEXT = "NULL"

FILE_LINE_COLUMNS = ["file_path", "line_no", "line_text"]

# Fast path: nearly all rating lines have this format, so one regex match replaces one per field.
_WELL_FORMED_LINE_PATTERN = (
    r"\A *+[0-9]++,[0-9]++,[12][0-9]{3}-[0-9]{2}-[0-9]{2}(?:,[0-9]++)?\z"
)


def select_valid_rows(parsed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the given columns of the rows that passed validation."""
    return parsed.filter(F.col("reason").isNull()).select(*columns)


def select_rejected_rows(parsed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the given columns and the ``reason`` of the rows that failed validation."""
    return parsed.filter(F.col("reason").isNotNull()).select(*columns, "reason")


@contextmanager
def divided(
    parsed: DataFrame, columns: Collection[str], evidence: Collection[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid rows' ``columns`` and the rejected rows' ``evidence`` columns in one pass.

    Parsing is the expensive part of a load, so the result is cached until the context exits.
    Raw text is cached for rejected lines only.
    """
    is_rejected = F.col("reason").isNotNull()
    evidence_cols = (
        F.when(is_rejected, F.col(name)).alias(name)
        for name in evidence
        if name not in columns
    )
    with cached(parsed.select(*columns, *evidence_cols, "reason")) as cached_df:
        yield select_valid_rows(cached_df, columns), select_rejected_rows(
            cached_df, evidence
        )


def consolidate_lines(file_lines: DataFrame) -> DataFrame:
    """Drop headers and short lines and append the file's movie key, without further validation."""
    data_lines = file_lines.filter(~_is_header() & ~_is_short())
    return data_lines.select(
        F.concat_ws(",", "line_text", "movie_key").alias("line_text")
    )


def parse_file_lines(file_lines: DataFrame, keep_headers: bool = False) -> DataFrame:
    """Parse a delivery's ``user,rating,date`` lines. Headers, if kept, get the reason ``header``."""
    lines = file_lines if keep_headers else file_lines.filter(~_is_header())
    parsed = _with_rating_fields(lines, has_extra=_get_field(3).isNotNull())
    reason = _first_error_reason(
        header=_is_header(),
        short=_is_short(),
        bad_header=F.isnull("movie_id"),
        **_rating_error_conditions(),
        extra_fields=F.col("has_extra"),
    )
    return parsed.withColumn("reason", reason).drop("has_extra", "movie_key")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse consolidated ``user,rating,date,movie`` lines; extra fields are ignored."""
    parsed = _with_rating_fields(
        lines, movie_id=parse_integer_field(_get_field(3), "bigint", F.col("_plain"))
    )
    reason = _first_error_reason(
        **_rating_error_conditions(), bad_movie=F.isnull("movie_id")
    )
    return parsed.withColumn("reason", reason)


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """Parse ``movie,year,title`` lines, preserving commas and quotes in the title."""
    is_unknown_year = text_field(_get_field(1)) == UNKNOWN_YEAR_TEXT
    parsed = _with_fields(
        lines,
        3,
        movie_id=parse_integer_field(_get_field(0), "bigint"),
        release_year=F.when(is_unknown_year, UNKNOWN_YEAR).otherwise(
            parse_integer_field(_get_field(1), "int")
        ),
        title=text_field(_get_field(2)),
    )
    reason = _first_error_reason(
        bad_movie=F.isnull("movie_id"),
        bad_year=F.isnull("release_year"),
        bad_title=F.isnull("title"),
    )
    return parsed.withColumn("reason", reason)


def delivered_movies(parsed_titles: DataFrame) -> DataFrame:
    """Deduplicate valid titles by movie, preferring the latest year, then the title that sorts first."""
    valid_titles = select_valid_rows(parsed_titles, MOVIES)
    return first_per_group(
        valid_titles, [F.desc("release_year"), "title"], ["movie_id"]
    )


def flag_nulls(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Add a ``reason`` of ``null_<column>`` for the first required column that is null."""
    null_checks = {f"null_{name}": F.isnull(name) for name in required_columns}
    return df.withColumn("reason", _first_error_reason(**null_checks))


def format_rating_lines(ratings: DataFrame) -> DataFrame:
    """Format ratings as the lines that ``parse_rating_lines`` reads. Fields must be non-null."""
    date_text = F.date_format("review_date", "yyyy-MM-dd")
    return ratings.select(
        F.concat_ws(",", "user_id", "rating", date_text, "movie_id").alias("line_text")
    )


def _is_header() -> Column:
    return F.col("line_no") == 1


def _is_short() -> Column:
    return F.length("line_text") <= SHORT_LINE_LENGTH


def _get_field(index: int) -> Column:
    return F.get("_fields", index)


def _with_fields(lines: DataFrame, pieces: int, **readers: Column) -> DataFrame:
    """Split each line into at most ``pieces`` fields and add the columns defined by ``readers``.

    The columns come from a single-row generator to block predicate pushdown. With a plain
    projection, each pushed-down filter would parse the line again.
    """
    fields = F.struct(*(reader.alias(name) for name, reader in readers.items()))
    split_lines = lines.withColumn("_fields", F.split("line_text", ",", pieces))
    return split_lines.select(*lines.columns, F.inline(F.array(fields)))


def _with_rating_fields(lines: DataFrame, **extra_columns: Column) -> DataFrame:
    """Add user, rating and date from the first three fields and ``extra_columns`` from the fourth."""
    is_well_formed = F.col("_plain")
    return _with_fields(
        lines.withColumn("_plain", F.col("line_text").rlike(_WELL_FORMED_LINE_PATTERN)),
        5,
        user_id=parse_integer_field(_get_field(0), "bigint", is_well_formed),
        rating=parse_integer_field(_get_field(1), "int", is_well_formed),
        review_date=date_field(_get_field(2), is_well_formed),
        **extra_columns,
    ).drop("_plain")


def _rating_error_conditions() -> dict[str, Column]:
    return {
        "bad_user": F.isnull("user_id"),
        "bad_rating": F.isnull("rating"),
        "bad_date": F.isnull("review_date"),
    }


def _first_error_reason(**conditions: Column) -> Column:
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )
