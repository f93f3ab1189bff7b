"""Tests for the resource usage of the distributed passes that split large tree nodes."""

from __future__ import annotations

import re
from unittest import mock

import numpy as np
import pytest
from pyspark import RDD

from leadvalue.models import boosting, growing
from leadvalue.models.fitting import TrainingSet
from leadvalue.models.recipe import Recipe
from leadvalue.models.splits import choose_splits
from tests.random_forests import generate_random_bins

SMALL_BLOCKS_CONFIG = Recipe(
    trees=2, depth=3, learning_rate=0.5, patience=0, block_rows=500
)


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(2000).selectExpr(
        "id", "'train' AS split", "id % 50 AS x", "id % 50 * 2D AS ltv"
    )
    return TrainingSet.prepare(df, ["id"], SMALL_BLOCKS_CONFIG)


def test_subsequent_tree_samples_each_block_once_across_passes(
    spark, training, monkeypatch
):
    n_rng_calls = spark.sparkContext.accumulator(0)

    class CountingGrower(growing.Grower):
        def draws(self, rows):
            sample = growing.Grower.draws(self, rows)

            def sample_and_count(tree):
                with mock.patch.object(
                    np.random, "default_rng", wraps=np.random.default_rng
                ) as rng_spy:
                    bits = sample(tree)
                n_rng_calls.add(rng_spy.call_count if tree else 0)
                return bits

            return sample_and_count

    monkeypatch.setattr(boosting, "Grower", CountingGrower)
    assert len(training.fit_mean(SMALL_BLOCKS_CONFIG).mean_trees) == 2
    assert n_rng_calls.value == training.stored.rdd.getNumPartitions() == 4


def test_task_reading_cached_blocks_uses_one_python_worker(
    spark, training, monkeypatch
):
    lineages, partition_by = [], RDD.partitionBy

    def record_lineage(rdd, *args):
        lineages.append(rdd.toDebugString().decode())
        return partition_by(rdd, *args)

    expected = training.fit_mean(SMALL_BLOCKS_CONFIG).mean_trees
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(RDD, "partitionBy", record_lineage)
    assert np.array_equal(
        training.fit_mean(SMALL_BLOCKS_CONFIG).mean_trees.value, expected.value
    )
    stage_lineages = [
        re.split(r".*\n.*CachedPartitions|ShuffledRDD", lineage)[0]
        for lineage in lineages
    ]
    assert {lineage.count("PythonRDD[") for lineage in stage_lineages} == {1}


def test_histogram_memory_is_bounded_for_wide_level_with_max_leaves(spark, monkeypatch):
    sc = spark.sparkContext
    bins = generate_random_bins(1000, 500)
    gradients = bins[:, :5].sum(axis=1) * 1.0
    config = Recipe(max_leaves=32, min_leaf_rows=1, split_share=1)
    blocks = [
        growing.RowBlock(i, bins[i::2].copy(), gradients[i::2], np.arange(500))
        for i in range(2)
    ]
    n_oversized_tasks = sc.accumulator(0)
    partition_by = RDD.partitionBy

    def count_oversized(pairs):
        pairs = list(pairs)
        n_oversized_tasks.add(
            int(sum(histogram.nbytes for _, histogram in pairs) > 32 * 2**20)
        )
        return pairs

    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda rdd, *args: partition_by(rdd.mapPartitions(count_oversized), *args),
    )
    grower = growing.Grower(
        500, np.zeros(0, np.intp), config.replace(block_rows=500), seed=1
    )
    forest = grower.grow(
        sc.parallelize(blocks, 1), 1000, dict.fromkeys(range(20), 1000)
    )
    local_tree = choose_splits(
        bins, gradients, np.arange(1000), grower.coded, config
    ).as_forest()
    (expected,) = local_tree.leaves(bins)
    assert all(
        len(set(zip(actual, expected))) == len(set(actual)) == len(set(expected)) == 32
        for actual in forest.leaves(bins)
    )
    assert n_oversized_tasks.value == 0
