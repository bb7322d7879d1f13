"""Aggregate expressions composed from Spark's built-in functions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BITS = 64
_BITS_PER_VALUE = 4
_MAX_WORDS = 16

# The bitmap size is capped at this threshold, so the bound is less likely to reach higher ones.
MAX_DISTINCT_LOWER_BOUND = _MAX_WORDS * _WORD_BITS // _BITS_PER_VALUE


def distinct_lower_bound(column: str, threshold: int) -> Column:
    """Return a guaranteed lower bound on the distinct count of a non-null column.

    Each value is hashed to one bit of a small bitmap. Different bits imply different values, so
    the number of set bits never overestimates. The bitmap is sized so that the bound reaches
    ``threshold`` for nearly every group with slightly more distinct values than that. Unlike
    ``count_distinct``, it partially aggregates to a few words per group before the shuffle.
    """
    return F.expr(
        " + ".join(
            f"bit_count(bit_or({word}))"
            for word in bitmap_word_exprs(column, threshold)
        )
    )


def bitmap_word_exprs(
    column: str, threshold: int = MAX_DISTINCT_LOWER_BOUND
) -> list[str]:
    """Return one SQL expression per word of a bitmap with only the value's hashed bit set."""
    num_words = min(
        _MAX_WORDS, max(1, math.ceil(threshold * _BITS_PER_VALUE / _WORD_BITS))
    )
    bit_index = f"pmod(hash(`{column}`), {num_words * _WORD_BITS})"
    return [
        f"if({bit_index} div {_WORD_BITS} = {word_index}, 1L << {bit_index} % {_WORD_BITS}, 0L)"
        for word_index in range(num_words)
    ]
