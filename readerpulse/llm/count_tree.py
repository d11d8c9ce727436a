"""An R-tree over count vectors that upper-bounds set overlap without reading the sets.

Each set's tokens are hashed into buckets, and the bucket counts form its point in the tree. The
overlap of two sets is at most the sum of the element-wise minima of their points, or of the upper
corners of any enclosing bounding boxes (Zhang et al., "An Efficient Framework for Exact Set
Similarity Search Using Tree Structure Indexes", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, product

import numpy as np

from readerpulse.llm.ragged import Ragged

COUNT_DTYPE = np.dtype("<u2")
LEAF_SIZE = 32
FAN_OUT = 4
LEAST_GROUPS, MOST_GROUPS = 16, 8192


def meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Check whether the overlap and total size meet the Jaccard ``threshold``, without rounding."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def build_count_vectors(sets: Ragged) -> Ragged:
    """Build each set's count vector over a power-of-two number of buckets averaging 2-4 tokens.

    With a fixed bucket count, all large sets of the same size would have similar vectors.
    """
    target_dims = np.clip(sets.sizes // 2, LEAST_GROUPS, MOST_GROUPS)
    dims = 2 ** np.log2(target_dims).astype(np.int64)
    offsets = np.cumsum(dims) - dims
    bucket_ids = sets.values.view(np.int64) & np.repeat(dims - 1, sets.sizes)
    counts = np.bincount(
        bucket_ids + np.repeat(offsets, sets.sizes), minlength=dims.sum()
    )
    return Ragged.of_sizes(counts.astype(COUNT_DTYPE), dims)


def to_common_dimension(vectors: Ragged) -> np.ndarray:
    """Stack the vectors into a matrix, merging buckets to match the smallest dimension."""
    min_dim = vectors.sizes.min()
    points = np.stack([vector.reshape(-1, min_dim).sum(axis=0) for vector in vectors])
    return points.astype(np.min_scalar_type(points.max()))


@dataclass(frozen=True)
class Box:
    """An R-tree node: its ``members``, their bounding box's ``upper`` corner and set size range."""

    members: np.ndarray
    upper: np.ndarray
    least_size: int
    greatest_size: int
    children: tuple["Box", ...]


class CountTree:
    """Builds R-trees over rows of ``points`` and joins them using dual-tree traversal."""

    def __init__(self, points: np.ndarray, threshold: Fraction):
        self._points = points
        self._sizes = points.sum(axis=1, dtype=np.int64)
        self._threshold = threshold

    def load(self, members: np.ndarray) -> Box:
        """Bulk-load top-down, splitting on set size or, for similar sizes, the max-variance axis."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = ()
        if len(members) > LEAF_SIZE:
            similar_sizes = meets_jaccard_threshold(
                sizes.min(), sizes.min() + sizes.max(), self._threshold
            )
            axis = points[:, points.var(axis=0).argmax()] if similar_sizes else sizes
            num_children = min(FAN_OUT, -(-len(members) // LEAF_SIZE))
            children = tuple(
                map(self.load, np.array_split(members[axis.argsort()], num_children))
            )
        return Box(members, points.max(axis=0), sizes.min(), sizes.max(), children)

    def candidates(self, left: Box, right: Box) -> np.ndarray:
        """Return candidate member pairs as a 2 x N array, each once if ``left is right``."""
        return np.concatenate(
            [np.empty((2, 0), np.int64), *self._descend(left, right)], axis=1
        )

    def _descend(self, left: Box, right: Box) -> Iterator[np.ndarray]:
        corner_overlap = np.minimum(left.upper, right.upper).sum(dtype=np.int64)
        bound = min(corner_overlap, left.greatest_size, right.greatest_size)
        if not meets_jaccard_threshold(
            bound, left.least_size + right.least_size, self._threshold
        ):
            return
        if not left.children and not right.children:
            yield self._compare_leaves(left, right)
            return
        if left is right:
            child_pairs = combinations_with_replacement(left.children, 2)
        else:
            child_pairs = product(left.children or [left], right.children or [right])
        for left_child, right_child in child_pairs:
            yield from self._descend(left_child, right_child)

    def _compare_leaves(self, left: Box, right: Box) -> np.ndarray:
        left_ids = left.members[:, None]
        right_ids = right.members
        bounds = np.minimum(self._points[left_ids], self._points[right_ids]).sum(
            axis=2, dtype=np.uint32
        )
        size_sums = self._sizes[left_ids] + self._sizes[right_ids]
        is_candidate = meets_jaccard_threshold(
            bounds.astype(np.int64), size_sums, self._threshold
        )
        i, j = np.nonzero(
            is_candidate & (left_ids < right_ids) if left is right else is_candidate
        )
        return np.stack([left.members[i], right_ids[j]])
