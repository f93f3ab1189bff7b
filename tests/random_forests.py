"""Generate synthetic binned rows and forests of any size without fitting a model."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

import numpy as np

from leadvalue.models.forest import Forest
from leadvalue.models.recipe import Recipe
from leadvalue.models.splits import BINS, choose_splits


def generate_random_bins(n_rows: int, n_features: int) -> np.ndarray:
    return np.random.default_rng(n_rows).integers(
        0, BINS, (n_rows, n_features), np.uint8
    )


def generate_random_forest(n_features: int, depths: Sequence[int]) -> Forest:
    """Generate a forest over binned features. The second feature is categorical, and some leaves have zero cover."""
    rng = np.random.default_rng(0)
    bins = generate_random_bins(2000, n_features)
    tree_gradients = (
        bins.sum(axis=1) + rng.integers(0, 50, len(bins)).astype(float) for _ in depths
    )
    configs = (Recipe(depth=depth, min_leaf_rows=1) for depth in depths)
    trees = (
        choose_splits(bins, gradients, np.arange(2000), np.array([1]), config)
        for gradients, config in zip(tree_gradients, configs)
    )
    forest = Forest.join([tree.as_forest() for tree in trees])
    n_nodes = len(forest.value)
    return dataclasses.replace(
        forest, value=rng.normal(size=n_nodes), cover=rng.integers(0, 9, n_nodes)
    )
