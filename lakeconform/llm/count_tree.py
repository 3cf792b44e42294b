"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

A set's tokens are hashed into buckets, and its count vector holds the number of tokens per bucket. The overlap of two
sets is at most the sum of the element-wise minima of their vectors. The same sum over the upper corners of two bounding
boxes is an upper bound for every pair of points in them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from lakeconform.llm.arrays import merge_components

_FANOUT = 8
_PAIR_BATCH_SIZE = 16_384


def is_similar(
    overlap: np.ndarray, total_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check whether two sets with combined size ``total_size`` have Jaccard similarity at least ``threshold_pct``."""
    return 100 * overlap >= threshold_pct * (total_size - overlap)


class _BoundingBoxes(NamedTuple):
    """One level of the tree. The children of box ``i`` start at index ``i * _FANOUT`` in the level below."""

    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _BoundingBoxes:
        starts = np.arange(0, len(self.low), _FANOUT)
        reducers = (np.minimum, np.maximum) * 2
        return _BoundingBoxes(
            *(
                reducer.reduceat(bounds, starts)
                for reducer, bounds in zip(reducers, self, strict=True)
            )
        )

    def overlap_bound(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_shared = np.minimum(self.high[left], self.high[right])
        bound = max_shared.sum(1, dtype=np.int64)
        if self.low is not self.high:
            for side in (left, right):
                min_unshared = (
                    np.maximum(self.low[side], max_shared) - max_shared
                ).sum(1, dtype=np.int64)
                bound = np.minimum(bound, self.largest[side] - min_unshared)
        return bound


class CountTree:
    def __init__(self, counts: np.ndarray) -> None:
        """Bulk-load the tree from a count matrix of shape ``(set, bucket)``."""
        sizes = counts.sum(1, dtype=np.int64)
        self._order = _bulk_load_order(counts, sizes, np.arange(len(counts)))
        points = counts[self._order]
        sizes = sizes[self._order]
        self._levels = [_BoundingBoxes(points, points, sizes, sizes)]
        while len(self._levels) == 1 or len(self._levels[-1].low) > 1:
            self._levels.append(self._levels[-1].parents())

    def connect(
        self,
        threshold_pct: int,
        labels: np.ndarray,
        verify: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> np.ndarray:
        """Merge the components of all candidate pairs that pass ``verify`` and return the updated labels."""
        labels = labels.copy()
        for left, right in self.pairs(threshold_pct, labels):
            if verify:
                left, right = _filter_pairs(verify(left, right), left, right)
            labels[:] = merge_components(labels, left, right)
        return labels

    def pairs(
        self, threshold_pct: int, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of set pairs from different components whose similarity bound meets ``threshold_pct``.

        Runs a depth-first self-join of the tree. The caller may merge components by updating ``labels`` in place
        between batches. Box pairs that then fall entirely within one component are pruned.
        """
        left_child, right_child = np.indices((_FANOUT, _FANOUT)).reshape(2, -1)
        labels_by_level = None
        stack = [(len(self._levels) - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
        while stack:
            level, left, right = stack.pop()
            labels_by_level = labels_by_level or self._uniform_classes(labels)
            boxes = self._levels[level - 1]
            box_labels = labels_by_level[level - 1]
            left = (left[:, None] * _FANOUT + left_child).ravel()
            right = (right[:, None] * _FANOUT + right_child).ravel()
            left, right = _filter_pairs(
                (left <= right) & (right < len(box_labels)), left, right
            )
            left, right = _filter_pairs(
                (box_labels[left] != box_labels[right]) | (box_labels[left] < 0),
                left,
                right,
            )
            total_size = boxes.smallest[left] + boxes.smallest[right]
            left, right = _filter_pairs(
                is_similar(boxes.overlap_bound(left, right), total_size, threshold_pct),
                left,
                right,
            )
            if level > 1:
                step = _PAIR_BATCH_SIZE // _FANOUT**2
                starts = reversed(range(0, len(left), step))
                stack += [
                    (level - 1, left[start : start + step], right[start : start + step])
                    for start in starts
                ]
            elif len(left):
                yield self._order[left], self._order[right]
                labels_by_level = None

    def _uniform_classes(self, labels: np.ndarray) -> list[np.ndarray]:
        """For each level below the root, return the label shared by all points in each box, or -1 if they differ."""
        levels = [labels[self._order]]
        for _ in self._levels[2:]:
            starts = np.arange(0, len(levels[-1]), _FANOUT)
            min_label = np.minimum.reduceat(levels[-1], starts)
            max_label = np.maximum.reduceat(levels[-1], starts)
            levels.append(np.where(min_label == max_label, min_label, -1))
        return levels


def _filter_pairs(
    mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return left[mask], right[mask]


def _bulk_load_order(
    counts: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Sort point indices along the axis with the largest range, split them into full subtrees, and recurse."""
    if len(indices) <= _FANOUT:
        return indices
    coordinates = np.column_stack([counts[indices], sizes[indices] // 4])
    indices = indices[
        np.argsort(coordinates[:, np.ptp(coordinates, axis=0).argmax()], kind="stable")
    ]
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(indices):
        subtree_size *= _FANOUT
    subtrees = np.split(indices, range(subtree_size, len(indices), subtree_size))
    return np.concatenate(
        [_bulk_load_order(counts, sizes, subtree) for subtree in subtrees]
    )
