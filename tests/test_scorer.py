"""Tests for the compact forest representation broadcast to scoring tasks."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from leadvalue.models.forest import Scorer
from leadvalue.models.model import predict_forest
from tests.random_forests import generate_random_bins, generate_random_forest


@pytest.mark.parametrize("n_rows", [1, 1300, 4096, 9001])
def test_scorer_predictions_match_forest_exactly(n_rows):
    forest = generate_random_forest(5, [9, 1, 4, 12, 2])
    bins = generate_random_bins(n_rows, 5)
    assert np.array_equal(Scorer.of(forest).predict(bins), forest.predict(bins))


def test_broadcast_size_is_under_eighteen_bytes_per_node(spark, monkeypatch):
    forest = generate_random_forest(5, [12] * 4)
    payloads = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(value) or broadcast(value),
    )
    predict_forest(spark.range(1), forest)
    assert payloads and len(pickle.dumps(payloads)) < 18 * len(forest.value)
