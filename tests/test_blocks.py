"""Tests for the per-block data size and computation in each of the many short Spark jobs that training runs."""

from __future__ import annotations

import pickle
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadvalue.models import boosting, growing
from leadvalue.models.recipe import Recipe
from leadvalue.models.splits import BINS
from tests.random_forests import generate_random_bins


def measure_peak_memory(func):
    tracemalloc.start()
    result = func()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return result, peak


@pytest.mark.parametrize(("weight", "bytes_per_row"), [(1, 29), (0.3, 43)])
def test_block_stores_weights_losslessly_and_compactly(spark, weight, bytes_per_row):
    binning = boosting.Binning(np.arange(BINS - 1.0)[None], np.zeros(0, np.intp))
    task = boosting.BoostingTask(
        F.expr("array(id % 9D)"), F.col("id"), F.lit(weight), F.expr("id % 2 = 0")
    )
    blocks = boosting._cache_blocks(spark.range(10_000, numPartitions=1), task, binning)
    (block,) = blocks.collect()
    blocks.unpersist()
    assert np.array_equal(block.weights, [[0, weight] * 5000, [weight] * 10_000])
    assert len(pickle.dumps(block)) < bytes_per_row * 10_000


@pytest.mark.parametrize("wanted", [range(9), range(9, BINS), [0, 5, 6, BINS - 1], []])
def test_router_selects_node_rows_without_upcasting_bins(wanted):
    bins = generate_random_bins(100_001, 3)
    bin_mask = np.isin(np.arange(BINS), wanted)
    node = growing._Node(0, 1, 0, ((2, bin_mask.tobytes()),))
    all_rows_mask = np.packbits(np.ones(len(bins), bool))
    actual, peak = measure_peak_memory(
        lambda: growing._make_router(bins)(all_rows_mask, node)
    )
    assert np.array_equal(
        actual, np.packbits(np.isin(bins[:, 2], wanted))
    ) and peak < 4 * len(bins)


def test_row_sampling_is_seeded_per_tree_and_limited_to_eligible_rows():
    block = growing.RowBlock(
        3, generate_random_bins(1001, 2), np.zeros(1001), np.arange(0, 1001, 2)
    )
    grower = growing.Grower(2, np.zeros(0, np.intp), Recipe(split_share=0.4), seed=5)
    expected = (np.random.default_rng([5, 7, 3]).random(1001) < 0.4) & (
        np.arange(1001) % 2 == 0
    )
    assert np.array_equal(grower.draws(block)(7), np.packbits(expected))
    assert np.array_equal(grower.draw(block, 7), np.flatnonzero(expected))
