"""Tests for the exactness and operation count of gradient histograms over binned rows."""

from __future__ import annotations

import numpy as np
import pytest

from leadvalue.models.splits import BINS, GRADIENT_STEP, histogram
from tests.random_forests import generate_random_bins


@pytest.mark.parametrize("width", [1, 5, 12])
@pytest.mark.parametrize("n_rows", [0, 1, 2000, 20_000])
@pytest.mark.parametrize("outlier", [0, -1e6])
def test_counts_and_sums_are_exact(width, n_rows, outlier):
    rng = np.random.default_rng(0)
    bins = generate_random_bins(30_000, width)
    bins[:, -1] = BINS - 1
    gradients = np.rint(rng.normal(1, 1, len(bins)) / GRADIENT_STEP) * GRADIENT_STEP
    indices = rng.permutation(len(bins))[:n_rows]
    gradients[indices[:3]] += outlier
    expected = [
        [np.bincount(column, weights, BINS) for column in bins[indices].T]
        for weights in (None, gradients[indices])
    ]
    assert np.array_equal(histogram(bins, gradients, indices), expected)


def test_large_node_uses_one_addition_per_row_and_feature_pair(monkeypatch):
    input_sizes, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: input_sizes.append(len(args[0])) or original_bincount(*args),
    )
    histogram(generate_random_bins(20_000, 10), np.ones(20_000), np.arange(20_000))
    assert sum(input_sizes) == 20_000 * 10 / 2
