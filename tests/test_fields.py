"""Tests that compare the field parsers with pure-Python reference implementations."""

import itertools
import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crossgrain.functions.aggregates import distinct_lower_bound
from crossgrain.functions.fields import (
    split_into_line_blocks,
    date_field,
    header_key,
    parse_integer_field,
    lines_of,
    text_field,
)
from crossgrain.plans.parsing import parse_rating_lines

PADDING = "".join(map(chr, range(0x21)))

padding = st.text("\x00\t\n\x1f \x7f\x85\u00a0\u2028", max_size=2)
numbers = st.builds(
    lambda sign, zeros, boundary, offset: f"{sign}{zeros}{abs(boundary + offset)}",
    st.sampled_from(["", "+", "-", "+-"]),
    st.sampled_from(["", "0", "0" * 30]),
    st.sampled_from([0, 2**31, 2**63]),
    st.integers(-2, 2),
)
dates = st.builds(
    "{}-{}-{}".format,
    st.sampled_from(
        ["0000", "0001", "1582", "1900", "2000", "2023", "9999", "12023", "+2023"]
    ),
    st.sampled_from(["00", "02", "2", "10", "13"]),
    st.sampled_from(["00", "1", "10", "29", "31", "10T00", "10 "]),
)
noise = st.text("0123456789+-.eL٣ ", max_size=4)
fields = st.builds("{}{}{}".format, padding, numbers | dates | noise, padding)

few_large_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def evaluate(spark, texts, *parsers):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    columns = [parse(F.col("text")) for parse in parsers]
    return [tuple(row) for row in df.select(columns).collect()]


def reference_parse_integer(field, bits):
    text = field.strip(PADDING)
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(text) < 2 ** (
        bits - 1
    ):
        return int(text)
    return None


def reference_parse_date(field):
    text = field.strip(PADDING)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


@few_large_examples
@given(texts=st.lists(fields, min_size=150, max_size=150))
def test_fields_are_parsed_strictly(spark, texts):
    actual = evaluate(
        spark,
        texts,
        lambda field: parse_integer_field(field, "int"),
        lambda field: parse_integer_field(field, "bigint"),
        date_field,
        text_field,
    )
    assert actual == [
        (
            reference_parse_integer(t, 32),
            reference_parse_integer(t, 64),
            reference_parse_date(t),
            t.strip(PADDING) or None,
        )
        for t in texts
    ]


def test_unpadded_lines_are_parsed_strictly(spark):
    int_strings = ["7", "007", str(2**31), str(2**63), "", "7\x7f", "7.0"]
    date_strings = [
        "2020-02-29",
        "2021-02-29",
        "2021-00-01",
        "0999-01-01",
        "0000-01-01",
        "2021-01-02T",
    ]
    rows = list(itertools.product(int_strings, int_strings, date_strings, int_strings))
    lines_df = spark.createDataFrame(
        [(",".join(row),) for row in rows], "line_text string"
    )
    parsed_df = parse_rating_lines(lines_df).select(
        "user_id", "rating", "review_date", "movie_id"
    )
    assert parsed_df.collect() == [
        (
            reference_parse_integer(user_id, 64),
            reference_parse_integer(rating, 32),
            reference_parse_date(review_date),
            reference_parse_integer(movie_id, 64),
        )
        for user_id, rating, review_date, movie_id in rows
    ]


def test_trims_all_characters_from_nul_through_space(spark):
    texts = [f"{pad}{value}{pad}" for pad in PADDING for value in ("7", "2020-02-29")]
    actual = evaluate(
        spark, texts, lambda field: parse_integer_field(field, "int"), date_field
    )
    assert actual == [(7, None), (None, date(2020, 2, 29))] * len(PADDING)


@few_large_examples
@given(
    texts=st.lists(st.text("a: \r\n\x0c\u2028", max_size=8), min_size=150, max_size=150)
)
def test_lines_end_at_lf_crlf_or_cr_only(spark, texts):
    expected = []
    for text in texts:
        lines = [line.decode() for line in text.encode().splitlines()]
        expected.append((lines, lines[0].split(":")[0] if lines else ""))
    assert evaluate(spark, texts, lines_of, header_key) == expected


@few_large_examples
@given(
    texts=st.lists(st.text("a🎬\r\n\u2028", max_size=16), min_size=150, max_size=150)
)
def test_blocks_split_on_line_boundaries_without_data_loss(spark, texts):
    expected = []
    for text in texts:
        lines = [line.decode() for line in text.encode().splitlines(keepends=True)]
        expected.append((["".join(lines[i : i + 3]) for i in range(0, len(lines), 3)],))
    assert (
        evaluate(spark, texts, lambda text: split_into_line_blocks(text, 3)) == expected
    )


def test_distinct_lower_bound_never_overestimates_and_reaches_threshold_at_high_cardinality(
    spark,
):
    df = spark.range(1, 200).select(
        F.col("id").alias("size"),
        F.explode(F.sequence(F.lit(1), F.col("id") * 3)).alias("row"),
    )
    df = df.withColumn("value", F.col("size") * 1000 + F.col("row") % F.col("size"))
    bounds = df.groupBy("size").agg(distinct_lower_bound("value", 50)).collect()
    assert all(1 <= bound <= cardinality for cardinality, bound in bounds)
    assert all(bound >= 50 for cardinality, bound in bounds if cardinality >= 75)
