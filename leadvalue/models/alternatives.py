"""Compute a row's predictions for every value of one feature in a single traversal of each tree.

A row follows both branches of each split on that feature. Each bin of the feature maps to exactly one of the leaves
reached, so path prefixes shared by several bins are traversed only once.
"""

from __future__ import annotations

import numpy as np

from leadvalue.models.forest import Forest, RoutingTable


def sums_by_bin(
    forest: Forest, bins: np.ndarray, feature: int, n_bins: int
) -> np.ndarray:
    """Return each row's summed tree predictions with ``feature`` set to each of its first ``n_bins`` bins."""
    flat_bins = bins.ravel()
    sums = np.zeros((n_bins, len(bins)))
    for tree in forest.trees():
        routes = RoutingTable.of(tree)
        splits_on_feature = (tree.feature == feature) & ~tree.is_leaf
        bin_masks = _reachable_bin_masks(tree, routes, splits_on_feature)
        right_routes = routes._replace(
            turns=np.where(splits_on_feature, routes.turns >> 32 << 32, routes.turns)
        )
        nodes = np.zeros(len(bins), np.intp)
        row_offsets = np.arange(len(bins)) * bins.shape[1]
        for _ in range(tree.depths[0]):
            split_idx = np.flatnonzero(splits_on_feature.take(nodes))
            nodes = right_routes.step(nodes, flat_bins, row_offsets)
            nodes = np.append(nodes, nodes.take(split_idx) - 1)
            row_offsets = np.append(row_offsets, row_offsets.take(split_idx))
        row_idx = row_offsets // bins.shape[1]
        for bin_idx, bin_sums in enumerate(sums):
            values = np.where(bin_masks >> bin_idx & 1, tree.value, 0.0)
            bin_sums += np.bincount(row_idx, values.take(nodes), len(bins))
    return sums.T


def _reachable_bin_masks(
    tree: Forest, routes: RoutingTable, splits_on_feature: np.ndarray
) -> np.ndarray:
    """Return a bitmask per node of the bins that can reach it, given its ancestors' splits on the feature."""
    bin_masks = np.full(len(splits_on_feature), -1, np.int64)
    branch_masks = np.where(splits_on_feature, [routes.turns, ~routes.turns], -1)
    for nodes in tree.levels():
        bin_masks[tree.children[nodes].T] = bin_masks[nodes] & branch_masks[:, nodes]
    return bin_masks
