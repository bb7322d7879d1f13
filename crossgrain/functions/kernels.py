"""NumPy and Arrow kernels that run inside Spark tasks."""

import itertools
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch a task's input so that consecutive rows with the same ``key`` stay in one table."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_run_start = find_run_starts(keys)[-1]
        if last_run_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_run_start)])
            buffer = []
        buffer.append(batch.slice(last_run_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def sum_by_node(
    key: str, nodes: np.ndarray, chunks: Iterable[tuple[np.ndarray, Iterable[tuple]]]
) -> Iterator[pa.RecordBatch]:
    """Sum values by node, yielding one row per node seen, with its id in the ``key`` column.

    Each chunk holds its rows' indices into ``nodes`` and the (column name, values) pairs to sum.
    """
    totals, seen = {}, np.zeros(len(nodes), bool)
    for indices, named_values in chunks:
        seen[indices] = True
        for name, values in named_values:
            if name not in totals:
                totals[name] = np.zeros(len(nodes), np.result_type(values, np.int64))
            np.add.at(totals[name], indices, values)
    seen_indices = np.flatnonzero(seen)
    columns = {key: nodes} | totals
    for start in range(0, len(seen_indices), _BATCH_ROWS):
        indices = seen_indices[start : start + _BATCH_ROWS]
        yield pa.record_batch(
            {name: column[indices] for name, column in columns.items()}
        )


def normal_equation_cells(num_features: int) -> list[tuple[int, int]]:
    """Return the (row, column) indices of X'X's upper triangle, with X'y as an extra column."""
    return list(itertools.combinations_with_replacement(range(num_features + 1), 2))[
        :-1
    ]


def cell_column_name(row: int, column: int) -> str:
    """Return the column name for a cell of the normal equations."""
    return f"_cell_{min(row, column)}_{max(row, column)}"


def normal_equation_terms(
    features: Sequence, target: object, variances: Sequence = ()
) -> Iterator[tuple]:
    """Yield each cell's name and per-row contribution, from scalars, arrays or Spark columns."""
    terms = [*features, target]
    for row, column in normal_equation_cells(len(features)):
        contribution = terms[row] * terms[column]
        if variances and row == column:
            contribution = contribution + variances[row]
        yield cell_column_name(row, column), contribution


def fit_ridge_per_run(
    run_starts: np.ndarray,
    features: list[np.ndarray],
    target: np.ndarray,
    penalties: list,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a ridge regression to each run of rows.

    Returns coefficients and uncertainties as in ``ridge_per_group``, indexed by feature and run.
    """
    num_features = len(features)
    terms = [*features, target]
    matrix = np.empty((num_features + 1, num_features + 1, len(run_starts)))
    for row, column in zip(*np.triu_indices(num_features + 1), strict=True):
        total = np.add.reduceat(terms[row] * terms[column], run_starts)
        matrix[row, column] = matrix[column, row] = total
    for pivot, penalty in enumerate(penalties):
        scale = 1 / (matrix[pivot, pivot] + penalty)
        scaled_row = matrix[pivot] * scale
        matrix -= matrix[pivot][:, None] * scaled_row
        matrix[pivot] = matrix[:, pivot] = scaled_row
        matrix[pivot, pivot] = -scale
    return (
        matrix[num_features, :num_features],
        -matrix[range(num_features), range(num_features)],
    )


def number_values(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a column, returning its sorted distinct values and each row's index."""
    encoded = column.combine_chunks().dictionary_encode()
    values, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return values, ranks[encoded.indices.to_numpy()]


def compute_sparse_overlaps(
    members: np.ndarray, items: np.ndarray, is_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multiply two blocks of a sparse binary matrix, given as (member, item) entries.

    Member and item indices are zero-based. ``is_right`` flags the right block's entries; if there
    are none, the left block is multiplied by itself. Returns both items and their common member
    count, once for each pair with a nonzero overlap.
    """
    num_items = items.max() + 1
    run_keys, items = np.divmod(
        np.sort((members * 2 + is_right) * num_items + items), num_items
    )
    members, is_right = np.divmod(run_keys, 2)
    # Each entry pairs with a suffix of its member's rows: the right block's, or all later ones.
    ends = np.cumsum(np.bincount(members))[members]
    if is_right.any():
        num_pairs = np.bincount(members, is_right).astype(np.int64)[members] * (
            1 - is_right
        )
    else:
        num_pairs = ends - np.arange(len(items)) - 1
    paired_rows = np.arange(num_pairs.sum()) + np.repeat(
        ends - np.cumsum(num_pairs), num_pairs
    )

    pair_keys = np.repeat(items * num_items, num_pairs) + items[paired_rows]
    pair_keys, overlaps = np.unique(pair_keys, return_counts=True)
    return *np.divmod(pair_keys, num_items), overlaps


def top_k_indices_per_item(
    items: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each item's top ``k`` scores, breaking ties by lowest neighbour.

    Large inputs are pruned before sorting. With an item's scores split into k buckets, at least k
    of them reach the smallest bucket maximum, so no lower score can be in the top k.
    """
    candidates = np.arange(len(scores))
    num_buckets = (int(items.max(initial=0)) + 1) * k
    if num_buckets < len(scores):
        bucket_maxima = np.full(num_buckets, -np.inf)
        np.maximum.at(bucket_maxima, items * k + neighbours % k, scores)
        candidates = candidates[
            scores >= bucket_maxima.reshape(-1, k).min(axis=1)[items]
        ]
    order = candidates[
        np.lexsort((neighbours[candidates], -scores[candidates], items[candidates]))
    ]
    ranks = np.arange(len(order)) - np.searchsorted(items[order], items[order])
    return order[ranks < k]
