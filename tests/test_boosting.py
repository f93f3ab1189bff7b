"""Tests for training and scoring costs: rows scanned and shuffled, bytes collected, and peak memory."""

from __future__ import annotations

import pickle
import threading
import time
import tracemalloc
import weakref

import numpy as np
import pytest
from pyspark import RDD

from leadvalue.models import splits
from leadvalue.models.boosting import Binning
from leadvalue.models.features import VECTOR
from leadvalue.models.fitting import TrainingSet
from leadvalue.models.forest import Forest
from leadvalue.models.growing import Grower, RowBlock
from leadvalue.models.model import predict_forest
from leadvalue.models.recipe import Recipe
from tests.helpers import create_dataframe

EMPTY_CODES = np.zeros(0, np.intp)
LARGE_TREES_CONFIG = Recipe(
    trees=10, depth=14, learning_rate=0.1, min_leaf_rows=1, patience=0
)


@pytest.fixture(scope="module")
def training(spark):
    features = [f"pmod(hash(id, {salt}), 1000) AS x{salt}" for salt in range(3)]
    df = spark.range(16_000).selectExpr(
        "id", "'train' AS split", "string(id % 7) AS kind", *features
    )
    return TrainingSet.prepare(
        df.selectExpr("*", "x0 + x1 + x2 + id % 7 % 3 * 300D AS ltv"),
        ["id"],
        LARGE_TREES_CONFIG,
    )


def generate_random_rows(n_rows: int, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return random bins and gradients. Each of the first 12 features contributes half as much as the previous one."""
    bins = np.random.default_rng(0).integers(
        0, splits.BINS, (n_rows, n_features), np.uint8
    )
    return bins, (bins[:, :12] >= 16) @ 0.5 ** np.arange(12)


def test_builds_histogram_only_for_smaller_child(monkeypatch):
    row_counts, histogram = [], splits.histogram
    monkeypatch.setattr(
        splits,
        "histogram",
        lambda *args: row_counts.append(len(args[2])) or histogram(*args),
    )
    bins, gradients = generate_random_rows(20_000, 12)
    forest = splits.choose_splits(
        bins, gradients, np.arange(20_000), EMPTY_CODES, Recipe(depth=7)
    ).as_forest()
    assert [set(forest.feature[nodes]) for nodes in forest.levels()] == [
        {depth} for depth in range(7)
    ]
    assert sum(row_counts) == pytest.approx(4 * 20_000, rel=0.05)


def test_trees_in_same_stage_share_shuffled_rows(spark, monkeypatch):
    sc, (bins, gradients) = spark.sparkContext, generate_random_rows(32_000, 40)
    blocks = [
        RowBlock(i, bins[i::4].copy(), gradients[i::4], np.arange(8000))
        for i in range(4)
    ]
    grower = Grower(
        40, np.array([1]), Recipe(depth=5, block_rows=8000, min_leaf_rows=1), seed=1
    )
    samples = [
        np.concatenate([4 * grower.draw(block, tree) + block.block for block in blocks])
        for tree in range(40)
    ]
    shuffle_bytes = sc.accumulator(0)
    partition_by = RDD.partitionBy

    def track_shuffle_bytes(pair):
        if isinstance(pair[1], tuple):
            shuffle_bytes.add(len(pickle.dumps(pair)))
        return pair

    monkeypatch.setattr(type(sc), "defaultParallelism", 4)
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda rdd, *args: partition_by(rdd.map(track_shuffle_bytes), *args),
    )
    forest = grower.grow(
        sc.parallelize(blocks, 4), len(bins), dict(enumerate(map(len, samples)))
    )
    assert bins.nbytes < shuffle_bytes.value < 5 * bins.nbytes
    for sample, leaves in zip(samples, forest.leaves(bins), strict=True):
        (local_leaves,) = (
            splits.choose_splits(bins, gradients, sample, grower.coded, grower.recipe)
            .as_forest()
            .leaves(bins)
        )
        assert (
            len(set(zip(leaves, local_leaves)))
            == len(set(leaves))
            == len(set(local_leaves))
            == 32
        )


def test_wide_deep_tree_grows_in_bounded_memory():
    bins, gradients = generate_random_rows(8000, 100)
    tracemalloc.start()
    tree = splits.choose_splits(
        bins, gradients, np.arange(8000), EMPTY_CODES, Recipe(depth=11, min_leaf_rows=1)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert tree.n_nodes > 3000 and peak < 16 * 2**20


def test_fit_collects_bounded_bytes_per_node_regardless_of_block_count(
    training, monkeypatch
):
    collected, collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected.append(collect(rdd)) or collected[-1]
    )
    forest = training.fit_mean(LARGE_TREES_CONFIG).mean_trees
    assert len(pickle.dumps(collected)) < 20 * len(forest.value)
    assert set(forest.rows_reaching()[forest.roots]) == {16_000}


@pytest.mark.parametrize("n_rows", [1, 9001])
def test_lookup_table_routes_binned_rows_to_same_leaves(n_rows):
    (bins, gradients), config = generate_random_rows(9001, 12), Recipe(
        depth=10, min_leaf_rows=2
    )
    trees = (
        splits.choose_splits(bins, gradients, np.arange(size), np.array([0, 3]), config)
        for size in (90, 1, 9001)
    )
    forest = Forest.join([tree.as_forest() for tree in trees])
    assert np.array_equal(
        list(forest.leaves_of_bins(bins[:n_rows])), list(forest.leaves(bins[:n_rows]))
    )


def test_scoring_by_bins_matches_scoring_by_thresholds(spark, training):
    forest = training.fit_mean(LARGE_TREES_CONFIG.replace(trees=3, depth=7)).mean_trees
    rng, (binning, _) = np.random.default_rng(0), Binning.behind(forest)
    boundary_values = [
        [*edges, *(edges + 0.1), -np.inf, np.nan] for edges in binning.edges[:3]
    ]
    matrix = np.column_stack(
        [rng.choice(values, 5000) for values in (*boundary_values, range(8))]
    )
    df = create_dataframe(
        spark, list(enumerate(matrix.tolist())), f"id int, {VECTOR} array<double>"
    ).coalesce(1)
    assert dict(df.select("id", predict_forest(df, forest)).collect()) == dict(
        enumerate(forest.predict(matrix))
    )


def test_fit_peak_memory_is_proportional_to_forest_size(training):
    tracemalloc.start()
    forest = training.fit_mean(LARGE_TREES_CONFIG.replace(trees=20)).mean_trees
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 120 * len(forest.value)
