"""Column expressions shared by several operators. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHUFFLE_STEPS = 32


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda reuses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def range_index(key: Column, bounds: Sequence, element_type: str) -> Column:
    """Count the ascending ``bounds`` less than ``key`` by binary search; a null key gives 0."""
    bounds_array = constant_array(bounds, element_type)
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(low: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds_array, low + step - 1) < target, low + step
            ).otherwise(low)

        return F.aggregate(constant_array(steps, "int"), F.lit(0), advance)

    return evaluate_once(key, binary_search)


def permute_index(index: Column, length: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. length - 1`` seeded by ``key``.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each round pairs up the
    indexes and uses a hash bit to decide which pairs to swap, so it is a bijection for any
    length, and every row computes its position without a sort.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), length) - position, length)
        should_swap = F.xxhash64(key, step, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    steps = F.sequence(F.lit(1), F.lit(_SHUFFLE_STEPS))
    return F.aggregate(steps, index.cast("bigint"), swap_or_not)


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the third held out from training; false for a null id."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)


def row_digest(*values: Column | str) -> Column:
    """Hash values of any type to a null-safe 128-bit hex key that matches only if all values do."""
    cols = [F.col(value) if isinstance(value, str) else value for value in values]
    return F.md5(
        F.to_json(F.struct(*(col.alias(str(i)) for i, col in enumerate(cols))))
    )
