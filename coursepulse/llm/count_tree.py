"""An R-tree over count vectors for Jaccard set similarity joins within a single task.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The
sum of the element-wise minima of two vectors is an upper bound on the sets' overlap. The same bound
holds for the upper corners of any two bounding boxes that contain them. See Zhang et al., "An
Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes" (2017).
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coursepulse.llm.arrays import Ragged

TOKEN_GROUPS = 64
LEAF_POINTS = 128
FAN_OUT = 4

_TOKENS_PER_PRODUCT = 8192


class Node(NamedTuple):
    """An R-tree node. Pruning needs only its bounding box's upper corner and minimum set size."""

    members: np.ndarray
    corner: np.ndarray
    least_size: int
    children: list["Node"]


def is_similar(overlap, left_size, right_size, threshold: Fraction):
    """Check whether the Jaccard similarity meets the threshold, using exact arithmetic."""
    return (
        overlap * threshold.denominator
        >= (left_size + right_size - overlap) * threshold.numerator
    )


class CountIndex:
    """An index over sets of the given `sizes`. `tokens` may omit tokens unique to one set."""

    def __init__(self, tokens: Ragged, sizes: np.ndarray, threshold: Fraction):
        flat_indices = tokens.row_numbers() * TOKEN_GROUPS + (
            tokens.values % TOKEN_GROUPS
        ).astype(int)
        counts = np.bincount(flat_indices, minlength=len(sizes) * TOKEN_GROUPS)
        self._points = counts.astype(np.int32).reshape(-1, TOKEN_GROUPS)
        self._sizes = sizes
        self._threshold = threshold

    def tree(self, members: np.ndarray, leaf_points: int = LEAF_POINTS) -> Node:
        """Bulk-load the tree top-down, splitting each bounding box on its widest dimension."""
        points = self._points[members]
        upper_corner, children = points.max(axis=0), []
        if len(members) > leaf_points:
            split_values = points[:, np.argmax(upper_corner - points.min(axis=0))]
            num_children = min(FAN_OUT, -(-len(members) // leaf_points))
            splits = np.array_split(members[np.argsort(split_values)], num_children)
            children = [self.tree(split, leaf_points) for split in splits]
        return Node(members, upper_corner, self._sizes[members].min(), children)

    def leaf_pairs(self, left: Node, right: Node) -> Iterator[tuple[Node, Node]]:
        """Yield leaf pairs that may contain similar sets. A self-join yields each pair once."""
        max_overlap = np.minimum(left.corner, right.corner).sum()
        if not is_similar(
            max_overlap, left.least_size, right.least_size, self._threshold
        ):
            return
        if not left.children and not right.children:
            yield left, right
            return
        if left is right:
            pairs = combinations_with_replacement(left.children, 2)
        else:
            pairs = product(left.children or [left], right.children or [right])
        for pair in pairs:
            yield from self.leaf_pairs(*pair)

    def survivors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of left-right pairs whose similarity upper bound meets the threshold."""
        max_overlaps = np.minimum(self._points[left, None], self._points[right]).sum(
            axis=2
        )
        return is_similar(
            max_overlaps, self._sizes[left, None], self._sizes[right], self._threshold
        )


def pairwise_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the exact intersection size of each left set with each right set."""
    overlaps = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    if len(left.values) == 0 or len(right.values) == 0:
        return overlaps
    token_ids = (
        pa.array(np.concatenate([left.values, right.values]))
        .dictionary_encode()
        .indices
    )
    token_ids = token_ids.to_numpy()
    row_indices = np.concatenate(
        [left.row_numbers(), right.row_numbers() + len(overlaps)]
    )
    # Token ids are assigned in order of first appearance, so higher ids occur only in right sets.
    left_vocab_size = token_ids[: len(left.values)].max() + 1
    for start in range(0, left_vocab_size, _TOKENS_PER_PRODUCT):
        block_size = min(_TOKENS_PER_PRODUCT, left_vocab_size - start)
        in_block = (token_ids >= start) & (token_ids < start + block_size)
        incidence = np.zeros((sum(overlaps.shape), block_size), np.float32)
        incidence[row_indices[in_block], token_ids[in_block] - start] = 1
        overlaps += (incidence[: len(overlaps)] @ incidence[len(overlaps) :].T).astype(
            np.int64
        )
    return overlaps
