"""Tests for memory usage when training and merging tree ensembles."""

from __future__ import annotations

import time
import tracemalloc
import weakref
from pathlib import Path

import pytest
from leadvalue.models.fitting import TrainingSet
from leadvalue.models.forest import Forest
from leadvalue.models.recipe import Recipe
from tests.random_forests import generate_random_forest


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(500).selectExpr(
        "id", "'train' AS split", "id % 50 AS x", "id % 50 * 2D AS ltv"
    )
    return TrainingSet.prepare(df, ["id"], Recipe())


def test_forest_join_does_not_double_peak_memory():
    serialized_forest = generate_random_forest(5, [9]).to_bytes()
    tracemalloc.start()
    merged_forest = Forest.join(
        Forest.from_bytes(serialized_forest) for _ in range(100)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(merged_forest) == 100 and peak_bytes < 1.5 * sum(
        array.nbytes for array in vars(merged_forest).values()
    )


def test_fit_releases_broadcast_variables(spark, training, monkeypatch):
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcasts.append(original_broadcast(value)) or broadcasts[-1],
    )
    assert (
        len(
            training.fit_mean(
                Recipe(trees=3, depth=2, learning_rate=0.5, patience=0)
            ).mean_trees
        )
        == 3
    )
    assert broadcasts and not any(
        Path(broadcast._path).exists() for broadcast in broadcasts
    )
