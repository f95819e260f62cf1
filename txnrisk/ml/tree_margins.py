"""Vectorized computation of tree ensemble margins for a batch of rows."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A tree's (node, feature, threshold, left, right) splits, ordered bottom-up, and weighted prediction per node."""

    splits: Sequence[tuple[int, int, float, int, int]]
    values: np.ndarray


def margins(trees: Sequence[Tree], rows: np.ndarray) -> np.ndarray:
    """Sum the tree predictions for each row. The trees share a few hundred thresholds, so comparisons are cached."""
    columns = np.ascontiguousarray(rows.T)

    @cache
    def get_left_mask(feature: int, threshold: float) -> np.ndarray:
        return (columns[feature] <= threshold).view(np.uint8)

    total = np.zeros(len(rows))
    for splits, values in trees:
        leaf_ids_by_node = dict(
            enumerate(np.arange(len(values), dtype=np.min_scalar_type(len(values))))
        )
        for node, feature, threshold, left, right in splits:
            left_leaf_ids = leaf_ids_by_node.pop(left)
            right_leaf_ids = leaf_ids_by_node.pop(right)
            leaf_ids_by_node[node] = get_left_mask(feature, threshold) * (
                left_leaf_ids ^ right_leaf_ids
            )
            leaf_ids_by_node[node] ^= right_leaf_ids
        total += values.take(leaf_ids_by_node[0])
    return total
