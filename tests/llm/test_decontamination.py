"""Tests for benchmark n-gram matching against a brute-force search. The benchmark is synthetic."""

import re

import numpy as np
import pytest

from crossgrain.llm import decontamination
from crossgrain.llm.decontamination import (
    WindowIndex,
    decontaminate,
    find_contamination,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

ITEM = words(25, "item")
BENCHMARK = [
    (10, " ".join(ITEM)),
    (9, " ".join(ITEM[5:20])),
    (3, "What is 2+2?"),
    (3, "What is 2+2?"),
    (4, "Ünique"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
ROWS = [
    (0, f"é😀 before, {' -- '.join(ITEM)}. After"),
    (1, " ".join(ITEM[:9])),
    (2, f"{' '.join(ITEM[:10])} gap {' '.join(ITEM[15:])}"),
    (3, "so WHAT_is 2 2 what is 2"),
    (4, "ünique Ünique, a nameless item"),
    (5, f"{generate_text(50_000, 5)} what is 2 2"),
    *make_edge_case_rows(),
]


def normal(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_reference_matches(text):
    tokens = normal(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK:
        item = normal(item)
        width = min(10, len(item))
        windows = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for i in range(len(tokens)):
            if tuple(tokens[i : i + width]) in windows:
                matched_positions.update(range(i, i + width))
                item_ids.add(item_id)
    return len(tokens), len(matched_positions), sorted(item_ids - {None})


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK, "item_id bigint, text string").coalesce(1)


@pytest.mark.parametrize("index_bytes", [1 << 20, 250])
def test_contamination_matches_brute_force_for_any_index_size(
    spark, benchmark, index_bytes
):
    df = with_conflicting_columns(documents(spark, ROWS))
    rows = find_contamination(df, benchmark, index_bytes=index_bytes).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids) == find_reference_matches(
            row.text
        )
        assert (
            sum(len(normal(row.text[start:end])) for start, end in row.spans)
            == row.n_hit
        )
    assert_conflicting_columns_preserved(rows)


def test_spans_or_documents_are_removed_without_a_shuffle(spark, benchmark):
    df = with_conflicting_columns(documents(spark, ROWS))
    redacted_df, filtered_df = (
        decontaminate(df, benchmark, mode) for mode in ("spans", "documents")
    )
    assert (
        redacted_df.columns == filtered_df.columns == df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert [row.text for row in redacted_df.collect()] == [
        "é😀 before, . After",
        ROWS[1][1],
        " gap ",
        "so  what is 2",
        "ünique , a ",
        f"{generate_text(50_000, 5)} ",
        *(row[1] for row in make_edge_case_rows()),
    ]
    assert [row[:2] for row in filtered_df.collect()] == [
        row[:2] for row in [ROWS[1], *make_edge_case_rows()]
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination, "word_hashes", lambda tokens: np.zeros(len(tokens), "u8")
    )
    index = WindowIndex.build([(1, b"a b"), (2, b"c d")], window_words=10)
    assert index.scan(b"x y c d") == (4, [(2, 4, 5), (3, 6, 7)], [2])


def test_handles_empty_corpus_and_empty_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert decontaminate(documents(spark, ROWS[:5]), benchmark.limit(0)).count() == 5
