"""A homomorphic hash of a text's multiset of paragraphs, using only column expressions.

Each paragraph is hashed to a vector of ``LANES`` signed 16-bit integers. A fingerprint is the sum
of these vectors modulo 2**32 in each lane, encoded as hex. It depends on paragraph multiplicity but
not on order, and a paragraph can be inserted or deleted without reading the others.

Because the lanes are wider than the summands, a fingerprint is also a random projection of the
multiset, from which ``fingerprint_similarity`` estimates overlap. It detects accidental changes but
is not resistant to adversarial collisions.

A paragraph is a non-blank line with surrounding ASCII whitespace trimmed. Null, empty and
blank texts have no paragraphs and an all-zero fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.llm.columns import evaluate_once

LANES = 64

_LANE_BITS = 32
_LANE_DIGITS = _LANE_BITS // 4
_SUMMAND_BITS = 16
_WHITESPACE = " \t\v\f"


def split_paragraphs(text: Column) -> Column:
    """Split a text into paragraphs, preserving their order."""
    lines = F.split(
        F.replace(F.coalesce(text, F.lit("")), F.lit("\r"), F.lit("\n")), "\n"
    )
    return F.array_remove(
        F.transform(lines, lambda line: F.trim(line, F.lit(_WHITESPACE))), ""
    )


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a whole text of any length."""
    return _to_hex(
        _add_paragraphs(F.array_repeat(F.lit(0).cast("bigint"), LANES), text, 1)
    )


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle, leaving the rows otherwise unchanged."""
    return documents.withColumn("fingerprint", fingerprint(F.col("text")))


def inserted(digest: Column, text: Column) -> Column:
    """Return the fingerprint after adding the paragraphs of ``text`` to its document."""
    return _to_hex(_add_paragraphs(_from_hex(digest), text, 1))


def subtract_paragraphs(digest: Column, text: Column) -> Column:
    """Return the fingerprint after removing the paragraphs of ``text`` from its document."""
    return _to_hex(_add_paragraphs(_from_hex(digest), text, -1))


def aggregate_fingerprints(fingerprinted: DataFrame, *group_cols: str) -> DataFrame:
    """Combine row fingerprints into one ``fingerprint``, overall or grouped by ``group_cols``.

    Use it to verify that a copy of a corpus is complete, however it was reordered or split. Lanes
    are partially aggregated before the shuffle, so a group may be of any size.
    """
    digest = F.col("fingerprint")
    sums = (
        F.sum(_extract_lane(digest, F.lit(lane)).cast("decimal(28)"))
        for lane in range(LANES)
    )
    lanes = (
        F.coalesce(total % (1 << _LANE_BITS), F.lit(0)).cast("bigint") for total in sums
    )
    return fingerprinted.groupBy(*group_cols).agg(
        _to_hex(F.array(*lanes)).alias("fingerprint")
    )


def fingerprint_similarity(left_digest: Column, right_digest: Column) -> Column:
    """Estimate the paragraph-level Jaccard similarity of two fingerprints, from 0 to 1.

    This is the Tanimoto coefficient of the vectors, which is 1 only for equal fingerprints.
    Otherwise its standard error is about 0.07.
    """

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    def tanimoto(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        squared_norm_sum = dot(left, left) + dot(right, right)
        return evaluate_once(
            F.greatest(dot(left, right), F.lit(0.0)),
            lambda overlap: overlap / (squared_norm_sum - overlap),
        )

    estimate = evaluate_once(
        F.array(_from_hex(left_digest), _from_hex(right_digest)), tanimoto
    )
    return F.when(left_digest == right_digest, 1.0).otherwise(estimate)


def _add_paragraphs(lanes: Column, text: Column, sign: int) -> Column:
    def add_paragraph(sums: Column, seed: Column) -> Column:
        return F.transform(
            sums,
            lambda total, lane: total
            + sign * F.shiftright(F.xxhash64(lane, seed), 64 - _SUMMAND_BITS),
        )

    seeds = F.transform(
        split_paragraphs(text), lambda paragraph: F.unhex(F.sha2(paragraph, 256))
    )
    return F.aggregate(seeds, lanes, add_paragraph)


def _to_hex(lanes: Column) -> Column:
    def encode_lane(lane: Column) -> Column:
        return F.lpad(F.hex(lane.bitwiseAND((1 << _LANE_BITS) - 1)), _LANE_DIGITS, "0")

    return F.lower(F.array_join(F.transform(lanes, encode_lane), ""))


def _extract_lane(digest: Column, lane: Column) -> Column:
    return F.conv(
        F.substring(digest, lane * _LANE_DIGITS + 1, _LANE_DIGITS), 16, 10
    ).cast("bigint")


def _from_hex(digest: Column) -> Column:
    """Decode a hex fingerprint into an array of signed lane values."""

    def sign_extend(value: Column) -> Column:
        return F.shiftright(F.shiftleft(value, 64 - _LANE_BITS), 64 - _LANE_BITS)

    lane_indices = F.sequence(F.lit(0), F.lit(LANES - 1))
    return evaluate_once(
        digest,
        lambda hex_digest: F.transform(
            lane_indices, lambda lane: sign_extend(_extract_lane(hex_digest, lane))
        ),
    )
