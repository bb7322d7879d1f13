"""Tests for the algebraic properties of the multiset hash."""

import pytest
from pyspark.sql import functions as F

from crossgrain.llm.fingerprints import (
    LANES,
    aggregate_fingerprints,
    subtract_paragraphs,
    fingerprint,
    inserted,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

ZERO_FINGERPRINT = "0" * 8 * LANES


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def of(text):
    return fingerprint(F.lit(text))


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_fingerprint_ignores_order_and_whitespace_but_not_content_or_duplicates(spark):
    equivalent = evaluate(spark, *map(of, ["a b\nc", "c\r\n\r\n  a b\t\n", "c\ra b"]))
    different = evaluate(
        spark, *map(of, ["a b\nc\nc", "a\nb c", "A b\nc", "a b\n" * 65_537 + "c"])
    )
    assert len(set(equivalent)) == 1 and len({*equivalent, *different}) == 5


def test_incremental_updates_match_full_recomputation(spark):
    full_text = lines(range(30))
    head = lines(range(20))
    tail = lines(range(20, 30))
    added = inserted(of(head), F.lit(tail))
    subtracted = subtract_paragraphs(of(full_text), F.lit(tail))
    round_trip = inserted(subtract_paragraphs(of(""), F.lit(tail)), F.lit(tail))
    assert evaluate(spark, added, subtracted, round_trip) == [
        *evaluate(spark, of(full_text), of(head)),
        ZERO_FINGERPRINT,
    ]


def test_aggregate_equals_fingerprint_of_all_paragraphs(spark):
    df = with_fingerprint(
        documents(spark, [(n, lines(range(n, 90, 9))) for n in range(9)])
    )
    assert [*aggregate_fingerprints(df).first()] == evaluate(
        spark, of(lines(range(90)))
    )
    assert (
        aggregate_fingerprints(with_fingerprint(documents(spark, []))).first()[0]
        == ZERO_FINGERPRINT
    )


def test_similarity_approximates_paragraph_jaccard_index(spark):
    shifts = [0, 10, 33, 60, 100]
    texts = [*(lines(range(shift, shift + 100)) for shift in shifts), ""]
    df = with_fingerprint(documents(spark, enumerate(texts)))
    scores = [
        row[0]
        for row in df.select(
            fingerprint_similarity(of(texts[0]), df.fingerprint)
        ).collect()
    ]
    assert scores[:-1] == pytest.approx(
        [(100 - s) / (100 + s) for s in shifts], abs=0.2
    )
    assert (scores[0], scores[-1]) == (1, 0) and min(scores) >= 0


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    result_df = with_fingerprint(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert [row.fingerprint == ZERO_FINGERPRINT for row in rows] == [True] * 3 + [
        False
    ] * 6
    assert len({row.fingerprint for row in rows}) == 6
    assert_conflicting_columns_preserved(rows)
