"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

Each set is represented as a point by hashing its elements into buckets and counting them. The sum
of the element-wise minima of two count vectors is an upper bound on the sets' overlap. Applied to
the upper corners of two bounding boxes, it bounds the overlap of every pair of points in them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 8
_COORDINATES_PER_BATCH = 1 << 22


class Boxes(NamedTuple):
    """The bounding boxes of all nodes at one level of the tree."""

    counts_high: np.ndarray
    reach_high: np.ndarray
    size_low: np.ndarray
    block_low: np.ndarray
    block_high: np.ndarray
    kin_low: np.ndarray
    kin_high: np.ndarray

    def parents(self) -> "Boxes":
        """Build the parent level by merging every ``FANOUT`` consecutive boxes."""
        starts = np.arange(0, len(self.size_low), FANOUT)
        return Boxes(
            *(
                (np.minimum if name.endswith("low") else np.maximum).reduceat(
                    values, starts
                )
                for name, values in self._asdict().items()
            )
        )


class CountTree:
    """A packed, bulk-loaded R-tree.

    Args:
        counts: one row of bucket counts per point.
        sizes: the size of each point's set.
        max_overlaps: an additional upper bound on each point's overlap, at most its size.
        block_ids: blocking keys. Points are only paired within a block, so one tree can serve
            many small searches.
        exclusion_labels: one row of labels per point; points that match in any column are not
            paired.
    """

    def __init__(
        self,
        counts: np.ndarray,
        sizes: np.ndarray,
        max_overlaps: np.ndarray,
        block_ids: np.ndarray,
        exclusion_labels: np.ndarray,
    ):
        lower_half_sums = counts[:, : counts.shape[1] // 2].sum(axis=1)
        self._order = np.lexsort((lower_half_sums, sizes, block_ids))
        points = (
            counts,
            max_overlaps,
            sizes,
            block_ids,
            block_ids,
            exclusion_labels,
            exclusion_labels,
        )
        self._levels = [Boxes(*(values[self._order] for values in points))]
        while len(self._levels[-1].size_low) > 1:
            self._levels.append(self._levels[-1].parents())
        self._pairs_at_once = max(
            1, _COORDINATES_PER_BATCH // (counts.shape[1] * FANOUT**2)
        )

    def pairs(self, threshold_pct: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row index pairs whose Jaccard similarity may reach the threshold."""
        root = np.zeros(1, np.int64)
        if len(self._levels) > 1:
            yield from self._descend(len(self._levels) - 1, root, root, threshold_pct)

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if height == 0:
            yield self._order[left], self._order[right]
            return
        boxes = self._levels[height - 1]
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        for start in range(0, len(left), self._pairs_at_once):
            batch = slice(start, start + self._pairs_at_once)
            a = (left[batch, None] * FANOUT + left_offsets).ravel()
            b = (right[batch, None] * FANOUT + right_offsets).ravel()
            is_valid = (b < len(boxes.size_low)) & (
                (a < b) if height == 1 else (a <= b)
            )
            a, b = _prune_box_pairs(boxes, a[is_valid], b[is_valid], threshold_pct)
            yield from self._descend(height - 1, a, b, threshold_pct)


def _prune_box_pairs(
    boxes: Boxes, a: np.ndarray, b: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the box index pairs that may contain a candidate pair of points. Assumes ``a <= b``."""
    blocks_overlap = boxes.block_high[a] >= boxes.block_low[b]
    a, b = a[blocks_overlap], b[blocks_overlap]
    # Solve overlap / (size + size - overlap) >= threshold_pct / 100 for overlap and round up.
    min_overlap = -(
        -threshold_pct
        * (boxes.size_low[a] + boxes.size_low[b])
        // (100 + threshold_pct)
    )
    same_label = (boxes.kin_low[a] == boxes.kin_high[b]) & (
        boxes.kin_high[a] == boxes.kin_low[b]
    )
    can_meet_threshold = (
        np.minimum(boxes.reach_high[a], boxes.reach_high[b]) >= min_overlap
    )
    is_candidate = can_meet_threshold & ~same_label.any(axis=1)
    a = a[is_candidate]
    b = b[is_candidate]
    min_overlap = min_overlap[is_candidate]
    max_overlap = np.minimum(boxes.counts_high[a], boxes.counts_high[b]).sum(
        axis=1, dtype=np.int64
    )
    return a[max_overlap >= min_overlap], b[max_overlap >= min_overlap]
