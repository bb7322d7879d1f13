"""Strict parsers for the lines and fields of raw text. Malformed input becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields may be padded with any character up to U+0020.
_PADDING = "".join(chr(code) for code in range(0x21))
_PAD = r"[\x00-\x20]*+"
_INTEGER = rf"\A{_PAD}[+-]?[0-9]++{_PAD}\z"
_DATE = rf"\A{_PAD}(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_PAD}\z"

# A line ends at LF, CRLF, CR or the end of the text; a trailing terminator adds no empty line.
_LINE = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"
_HEADER_KEY = r"\A[^:\r\n]*+"


def text_field(field: Column) -> Column:
    """Trim a field's padding, returning null if the result is empty."""
    return F.nullif(F.btrim(field, F.lit(_PADDING)), F.lit(""))


def parse_integer_field(
    field: Column, data_type: str, well_formed: Column | None = None
) -> Column:
    """Parse an optional sign and ASCII digits as ``data_type``; null if malformed or out of range.

    Rows where ``well_formed`` is true skip the format check and are only range-checked.
    """
    return _cast_if_matches(field, _INTEGER, data_type, well_formed)


def date_field(field: Column, well_formed: Column | None = None) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format; a plain cast would accept ``2022-3-7``."""
    return _cast_if_matches(field, _DATE, "date", well_formed)


def lines_of(text: Column) -> Column:
    """Split text into an array of lines, without line terminators."""
    return F.regexp_extract_all(text, F.lit(_LINE), 1)


def split_into_line_blocks(text: Column, lines_per_block: int) -> Column:
    """Split text into an array of blocks of ``lines_per_block`` lines; the last may have fewer."""
    return F.regexp_extract_all(text, F.lit(f"(?:{_LINE}){{1,{lines_per_block}}}+"), 0)


def header_key(text: Column) -> Column:
    """Extract the first line of the text up to its first colon, untrimmed."""
    return F.regexp_extract(text, _HEADER_KEY, 0)


def _cast_if_matches(
    field: Column, pattern: str, data_type: str, well_formed: Column | None
) -> Column:
    matches = (
        field.rlike(pattern)
        if well_formed is None
        else well_formed | field.rlike(pattern)
    )
    return F.when(matches, field.try_cast(data_type))
