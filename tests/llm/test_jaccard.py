"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossgrain.llm import jaccard
from crossgrain.llm.jaccard import drop_near_duplicates, jaccard_classes, jaccard_join
from crossgrain.llm.rtree import CountTree
from crossgrain.llm.shingles import (
    FREQUENCY_SLOTS,
    SimilarityConfig,
    count_vector,
    group_count,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
    words,
)

LEVELS = np.random.default_rng(0).integers(0, 4, FREQUENCY_SLOTS, np.uint8)


def shingles(text):
    tokens = split_words((text or "").encode().lower().decode())
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} - {()}


def brute_force_classes(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    classes = [{n} for n in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = classes[i] | classes[j]
            for member in merged:
                classes[member] = merged
    return Counter(
        (
            row[0],
            len(shingle_set),
            min({rows[n][0] for n in members} - {None}, default=None),
            len(members),
        )
        for row, shingle_set, members in zip(rows, shingle_sets, classes, strict=True)
    )


def apply_random_edits(tokens, num_edits, seed):
    rng, edited = random.Random(seed), list(tokens)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{rng.random()}"
    return " ".join(edited)


def make_adversarial_texts():
    base_words = words(120, 1)
    sliding_words = words(400, 2)
    long_doc_words = words(2500, 3)
    boilerplate = generate_text(60, 4)
    return [
        *(apply_random_edits(base_words, 1 + seed % 3, seed) for seed in range(90)),
        *(" ".join(sliding_words[i : i + 100]) for i in range(0, 200, 8)),
        *(f"{boilerplate} {generate_text(4 + n % 12, n)}" for n in range(100, 160)),
        # Pairs at exactly 80% similarity, just below it, and with different count vector widths.
        *(" ".join(words(104, 5)[:length]) for length in (104, 84)),
        *(" ".join(words(104, 6)[:length]) for length in (104, 83)),
        *(" ".join(long_doc_words[:length]) for length in (2500, 2030)),
        *[
            "One two",
            "one\tTWO ",
            "one two three",
            "Ärger",
            "ärger",
            "a b",
            "a b",
            "la " * 50,
        ],
        *["la la la la la", "", ""],
    ]


def test_classes_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, no_broadcast
):
    texts = make_adversarial_texts()
    ids = random.Random(0).sample(range(-50, 1000), len(texts))
    rows = [*zip(ids, texts, strict=True), *make_edge_case_rows(), (None, "one two")]
    classes_df = jaccard_classes(
        with_conflicting_columns(documents(spark, rows)), tile_points=8
    )
    assert Counter(map(tuple, classes_df.collect())) == brute_force_classes(rows)


def test_join_emits_each_link_once_and_counts_duplicates_as_neighbours(spark):
    rows = [
        *enumerate(make_adversarial_texts() + make_adversarial_texts()[:5]),
        *make_edge_case_rows(),
        (None, "one two"),
    ]
    shingle_sets = [frozenset(shingles(row[1])) for row in rows]
    ids_by_set = {
        key: {
            row[0]
            for row, row_set in zip(rows, shingle_sets, strict=True)
            if row_set == key
        }
        for key in shingle_sets
    }
    canonical_ids = {
        key: min(doc_ids - {None}, default=None)
        for key, doc_ids in ids_by_set.items()
        if key
    }
    doc_counts = Counter(shingle_sets)
    expected_links = Counter()
    neighbour_counts = {key: doc_counts[key] - 1 for key in canonical_ids}
    for left, right in combinations(canonical_ids, 2):
        overlap = len(left & right)
        if 100 * overlap >= 80 * (union_size := len(left) + len(right) - overlap):
            expected_links[
                *sorted([canonical_ids[left], canonical_ids[right]]),
                overlap,
                overlap / union_size,
            ] += 1
            neighbour_counts[left] += doc_counts[right]
            neighbour_counts[right] += doc_counts[left]

    result = jaccard_join(
        with_conflicting_columns(documents(spark, rows)), tile_points=16
    )
    assert Counter(map(tuple, result.links.collect())) == expected_links
    assert Counter(map(tuple, result.members.collect())) == Counter(
        (
            row[0],
            len(row_set),
            canonical_ids.get(row_set, row[0]),
            neighbour_counts.get(row_set, 0),
        )
        for row, row_set in zip(rows, shingle_sets, strict=True)
    )


def test_large_near_duplicate_cluster_is_deduplicated_with_few_comparisons(
    spark, monkeypatch
):
    candidate_counts = []
    original_verified_links = jaccard.verified_links

    def spy_verified_links(candidates_df, *args):
        candidate_counts.append(candidates_df.select("low", "high").distinct().count())
        return original_verified_links(candidates_df, *args)

    monkeypatch.setattr(jaccard, "verified_links", spy_verified_links)
    rows = [(n, apply_random_edits(words(150, 1), 1, n)) for n in range(1500)]
    df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], *make_edge_case_rows()])
    )
    result_df = drop_near_duplicates(df)
    result_rows = result_df.collect()
    assert Counter(row[:2] for row in result_rows) == Counter(
        {rows[0], *(row[:2] for row in make_edge_case_rows())}
    )
    assert result_df.columns == df.columns
    assert_conflicting_columns_preserved(result_rows)
    assert sum(candidate_counts) < 10 * len(rows)


def test_documents_sharing_a_template_are_not_paired(spark, monkeypatch):
    point_counts = []
    original_bounded_pairs = jaccard.bounded_pairs

    def spy_bounded_pairs(points_df, *args):
        point_counts.append(points_df.count())
        return original_bounded_pairs(points_df, *args)

    monkeypatch.setattr(jaccard, "bounded_pairs", spy_bounded_pairs)
    template = generate_text(104, "template")
    rows = [(n, f"{template} {generate_text(20 if n else 10, n)}") for n in range(1000)]
    classes = jaccard_classes(documents(spark, rows), tile_points=8).collect()
    assert all(row.class_size == 1 for row in classes)
    assert len(rows) < sum(point_counts) < 5 * len(rows)


def test_empty_input_produces_no_classes_or_links(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert [df.collect() for df in jaccard_join(documents(spark, []))] == [[], []]


@pytest.mark.parametrize("points", [1, 2, 9, 300])
def test_count_tree_pairs_match_brute_force(points):
    rng = np.random.default_rng(points)
    counts = rng.poisson(rng.uniform(3, 9, (points, 1)), (points, 6))
    sizes = counts.sum(axis=1)
    blocks = rng.integers(0, 3, points)
    max_overlaps = sizes - rng.integers(0, 6, points)
    exclusion_labels = rng.integers(0, 9, (points, 2))
    actual_pairs = [
        tuple(sorted(pair))
        for batch in CountTree(
            counts, sizes, max_overlaps, blocks, exclusion_labels
        ).pairs(70)
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(actual_pairs) == [
        (a, b)
        for a, b in combinations(range(points), 2)
        if blocks[a] == blocks[b] and (exclusion_labels[a] != exclusion_labels[b]).all()
        for overlap in [
            min(
                np.minimum(counts[a], counts[b]).sum(), max_overlaps[a], max_overlaps[b]
            )
        ]
        if 100 * overlap >= 70 * (sizes[a] + sizes[b] - overlap)
    ]


@settings(deadline=None)
@given(st.text("abc ", max_size=40), st.text("abc ", max_size=8), st.integers(1, 100))
def test_similar_texts_share_an_anchor_and_satisfy_overlap_bound(
    text, suffix, threshold_percent
):
    config = SimilarityConfig(2, threshold_percent)
    pair = [text.encode(), (text + suffix).encode()]
    left, right = (config.profile(member, LEVELS) for member in pair)
    vectors = [
        count_vector(counts, size, group_count(1))
        for size, _, counts, _ in (left, right)
    ]
    assert np.minimum(*vectors).sum() >= len(
        set.intersection(*map(config.shingles, pair))
    )
    assert not config.links(*pair) or set(left[3]) & set(right[3])
