"""Tests for routing binned rows through fitted trees."""

from __future__ import annotations

import tracemalloc

import numpy as np

from leadvalue.models.recipe import Recipe
from leadvalue.models.splits import to_column_major, choose_splits
from tests.random_forests import generate_random_bins


def test_batch_scoring_does_not_allocate_dense_lookup_table():
    bins = generate_random_bins(30_000, 4)
    config = Recipe(depth=20, min_leaf_rows=1)
    tree = choose_splits(
        bins, bins @ [1.0, 2, 3, 4], np.arange(len(bins)), np.array([1]), config
    ).as_forest()
    tracemalloc.start()
    (leaves,) = tree.leaves_of_bins(bins)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal([leaves], list(tree.leaves(bins))) and peak_bytes < 100 * len(
        tree.value
    )


def test_column_major_layout_produces_same_splits():
    bins = generate_random_bins(5001, 7)
    columns = to_column_major(bins)
    args = (bins, bins @ np.arange(7.0), np.arange(0, 5001, 2), np.array([1]), Recipe())
    assert columns.flags.c_contiguous and np.array_equal(columns, bins.T)
    assert (
        choose_splits(*args, columns=columns).packed() == choose_splits(*args).packed()
    )
