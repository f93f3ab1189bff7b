"""Tests for the exactness and scan cost of building histograms for many nodes at once."""

from __future__ import annotations

import functools

import numpy as np
import pytest

from leadvalue.models import counting
from leadvalue.models.splits import GRADIENT_STEP, histogram
from tests.random_forests import generate_random_bins


def generate_random_gradients(n_rows: int) -> np.ndarray:
    return (
        np.rint(np.random.default_rng(0).normal(size=n_rows) / GRADIENT_STEP)
        * GRADIENT_STEP
    )


@pytest.mark.parametrize("n_rows", [0, 3, 5001, 70_001])
def test_batched_histograms_match_per_node_histograms(n_rows):
    build_histogram = functools.partial(
        histogram, generate_random_bins(n_rows, 5), generate_random_gradients(n_rows)
    )
    row_fractions = np.array([*[0.7] * 9, 0, 1, 0.5, *[0.001] * 7])
    node_masks = (
        np.random.default_rng(1).random((len(row_fractions), n_rows))
        < row_fractions[:, None]
    )
    actual = list(
        counting.build_histograms(build_histogram, np.packbits(node_masks, axis=1))
    )
    assert np.array_equal(
        actual, [build_histogram(np.flatnonzero(mask)) for mask in node_masks]
    )


def test_scans_each_row_once_per_eight_overlapping_nodes():
    bins = generate_random_bins(80_000, 4)
    gradients = generate_random_gradients(80_000)
    row_counts = []
    packed_masks = np.packbits(
        np.random.default_rng(1).random((16, len(bins))) < 0.7, axis=1
    )
    list(
        counting.build_histograms(
            lambda rows: row_counts.append(len(rows))
            or histogram(bins, gradients, rows),
            packed_masks,
        )
    )
    assert sum(row_counts) <= 2 * len(bins)
