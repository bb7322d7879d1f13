"""Test the similarity array kernels against dense reference computations."""

import numpy as np
import pyarrow as pa
import pytest

from crossgrain.functions.kernels import (
    top_k_indices_per_item,
    number_values,
    compute_sparse_overlaps,
)


def test_values_are_encoded_in_sorted_order():
    values, codes = number_values(pa.chunked_array([[7, -(2**63)], [2**62, 7]]))
    assert (values.tolist(), codes.tolist()) == ([-(2**63), 7, 2**62], [1, 0, 2, 1])


@pytest.mark.parametrize("right_share", [0, 0.5])
def test_sparse_overlaps_match_dense_matrix_product(right_share):
    rng = np.random.default_rng(1)
    matrix = (rng.random((40, 30)) < 0.2).astype(int)
    is_right = rng.random(30) < right_share
    pair_mask = (
        np.outer(~is_right, is_right) if right_share else np.triu(np.ones((30, 30)), 1)
    )
    members, items = rng.permutation(np.argwhere(matrix)).T
    left, right, overlap_counts = compute_sparse_overlaps(
        members, items, is_right[items]
    )
    actual = np.zeros((30, 30))
    np.add.at(actual, (left, right), overlap_counts)
    assert (actual == matrix.T @ matrix * pair_mask).all()


@pytest.mark.parametrize("k", [1, 3, 2**31 - 1])
@pytest.mark.parametrize("distinct_scores", [1, 4, 1000])
def test_top_k_indices_match_full_sort_including_ties(k, distinct_scores):
    rng = np.random.default_rng(2)
    items, neighbours = rng.permutation(
        np.argwhere(rng.random((20, 60)) < rng.random((20, 1)) ** 2)
    ).T
    scores = rng.integers(distinct_scores, size=len(items)) / 7
    ranked = sorted(
        range(len(items)), key=lambda index: (-scores[index], neighbours[index])
    )
    expected = [
        i for item in range(20) for i in [i for i in ranked if items[i] == item][:k]
    ]
    assert top_k_indices_per_item(items, neighbours, scores, k).tolist() == expected
