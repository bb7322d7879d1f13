"""Tests for block-level mixing of corpus sources."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from crossgrain.llm.mixing import Mixture, Recipe
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    split_words,
    with_conflicting_columns,
)

RECIPE = Recipe(weights=(5, 2, 1), block_words=16, shard_blocks=50)
SOURCES = ["Z"] * 6 + ["a"] * 20 + ["b"] * 300 + ["é"] * 60 + [None] * 100
# Each word encodes its document ID and its position in that document.
ROWS = [
    (
        doc_id,
        " ".join(
            f"{doc_id}:{pos}" for pos in range(random.Random(doc_id).randint(0, 50))
        ),
        None,
        source,
    )
    for doc_id, source in enumerate(SOURCES)
]


def compute_expected_targets(rows):
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(split_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining = word_counts.total() - sum(capped_targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > 3 * word_counts[source]
        ]
        if not over_cap:
            return capped_targets | shares
        for source in over_cap:
            capped_targets[source] = 3 * word_counts[source]
            del weights[source]


def assert_meets_targets(allocations, rows):
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    assert Counter(row[:2] for row in allocations) == expected_sizes
    for source, target in compute_expected_targets(rows).items():
        source_rows = [row for row in allocations if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.51)
        epochs = target // max(1, source_rows[0].source_size)
        assert all(
            epochs * r.size <= r.taken <= min(3, epochs + 1) * r.size
            for r in source_rows
        )


@pytest.fixture(scope="module")
def mixture(spark):
    return Mixture(documents(spark, ROWS), RECIPE)


@pytest.fixture(scope="module")
def taken(mixture):
    assert "Python" not in get_physical_plan(mixture.words_taken())
    return sorted(mixture.words_taken().collect())


def test_sources_meet_redistributed_targets(taken):
    assert {row.source for row in taken if row.target == 3 * row.source_size} == {
        "Z",
        "a",
        "é",
    }
    assert_meets_targets(taken, ROWS)


def test_blocks_contain_sampled_words_and_are_shuffled_across_shards(mixture, taken):
    blocks = mixture.blocks().collect()
    words_per_doc = Counter(
        int(token.split(":")[0]) for block in blocks for token in block.tokens
    )
    assert words_per_doc == Counter({row.doc_id: row.taken for row in taken})
    assert sum(len(block.tokens) != 16 for block in blocks) <= 3 * len(set(SOURCES))
    sources_by_shard = defaultdict(list)
    for block in blocks:
        sources_by_shard[block.shard].append(block.source)
        positions = [tuple(map(int, token.split(":"))) for token in block.tokens]
        assert list(dict.fromkeys(doc_id for doc_id, _ in positions)) == block.doc_ids
        assert all(
            curr == (prev[0], prev[1] + 1) or curr[1] == 0
            for prev, curr in zip(positions, positions[1:])
        )
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    counts = [
        sources.count("é")
        for sources in sources_by_shard.values()
        if len(sources) == 50
    ]
    assert len(set(counts)) > 2 and 7 < min(counts) and max(counts) < 30


def test_whole_document_sampling_approximates_targets(mixture):
    rows = mixture.whole_documents().collect()
    repeat_counts = Counter(map(tuple, rows))
    assert set(repeat_counts) < set(ROWS) and max(repeat_counts.values()) == 3
    for source, target in compute_expected_targets(ROWS).items():
        word_count = sum(
            len(split_words(row.text)) for row in rows if row.source == source
        )
        assert word_count == pytest.approx(target, rel=0.15)


def test_sampling_depends_on_seed_but_not_physical_plan(
    spark, taken, configure, no_broadcast
):
    configure("spark.sql.shuffle.partitions", "3")
    df = documents(spark, ROWS[::-1]).repartition(5)
    assert sorted(Mixture(df, RECIPE).words_taken().collect()) == taken
    assert sorted(Mixture(df, replace(RECIPE, seed=1)).words_taken().collect()) != taken


def test_mixes_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, " ", None, "blank")]
    df = with_conflicting_columns(documents(spark, rows))
    mixture = Mixture(df, Recipe(weights=(5, 2, 1)))
    assert_meets_targets(mixture.words_taken().collect(), rows)
    assert mixture.whole_documents().columns == df.columns
    assert_conflicting_columns_preserved(mixture.whole_documents().collect())


def test_named_weights_exclude_unlisted_sources(spark):
    mixture = Mixture(documents(spark, ROWS), Recipe({"b": 3, None: 1}, share=0.5))
    targets = {row.source: row.target for row in mixture.sources.collect()}
    budget = sum(len(split_words(row[1])) for row in ROWS) / 2
    assert targets == pytest.approx(
        {"b": 0.75 * budget, None: 0.25 * budget, "Z": 0, "a": 0, "é": 0}
    )


def test_empty_input_produces_empty_mixture(spark):
    mixture = Mixture(documents(spark, []), RECIPE)
    assert mixture.words_taken().collect() == mixture.blocks().collect() == []
