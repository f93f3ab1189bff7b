"""Tests for lookup-table Shapley values: equivalence with tree traversal, runtime and memory usage."""

from __future__ import annotations

import pickle
import time
import tracemalloc

import numpy as np
import pytest

from leadvalue.models import shapley
from leadvalue.models.forest import Forest
from leadvalue.models.shapley import Explainer
from tests.random_forests import generate_random_bins, generate_random_forest


@pytest.mark.parametrize("width", [3, 30])
def test_table_lookup_matches_tree_traversal(width, monkeypatch):
    explainer = Explainer(generate_random_forest(width, [1, 6, 13, 16]))
    bins = generate_random_bins(3000, width)
    lookup_values = explainer.attributions(bins)
    assert lookup_values.sum(axis=1) + explainer.base_value == pytest.approx(
        explainer.forest.predict(bins), abs=1e-11
    )
    monkeypatch.setattr(shapley, "DEEPEST_TABLED", 0)
    assert np.abs(lookup_values - explainer.attributions(bins)).max() < 1e-11


def test_table_lookup_is_independent_of_batching():
    explainer = Explainer(generate_random_forest(30, [1, 6, 13]))
    bins = generate_random_bins(3000, 30)
    assert np.array_equal(
        explainer.attributions(bins[7:10]), explainer.attributions(bins)[7:10]
    )


def test_table_lookup_is_faster_than_tree_traversal(monkeypatch):
    explainer = Explainer(generate_random_forest(12, [8]))
    bins = generate_random_bins(50_000, 12)

    def time_attributions() -> float:
        start = time.thread_time()
        explainer.attributions(bins)
        return time.thread_time() - start

    lookup_seconds = min(time_attributions(), time_attributions())
    monkeypatch.setattr(shapley, "DEEPEST_TABLED", 0)
    assert 2 * lookup_seconds < time_attributions()


def test_explainer_adds_no_per_node_memory_overhead():
    forest = Forest.join([generate_random_forest(5, [9])] * 100)
    tracemalloc.start()
    explainer = Explainer(forest)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * len(forest.value)
    assert len(pickle.dumps(explainer)) < len(pickle.dumps(forest)) + 1000
