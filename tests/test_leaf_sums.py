"""Tests for shuffle volume when computing leaf values."""

from __future__ import annotations

from pyspark import RDD

from leadvalue.models import boosting
from leadvalue.models.fitting import TrainingSet
from leadvalue.models.recipe import Recipe


def test_leaf_sums_are_shuffled_once_per_core_regardless_of_block_count(
    spark, monkeypatch
):
    sc = spark.sparkContext
    config = Recipe(trees=1, depth=1, learning_rate=1, block_rows=200)
    df = spark.range(2000).selectExpr(
        "id", "'train' AS split", "id % 2 AS x", "id % 2 * 8D AS ltv"
    )
    training_set = TrainingSet.prepare(df, ["id"], config)
    n_shuffled = sc.accumulator(0)
    original_partition_by = RDD.partitionBy

    def count_leaf_sum_records(pair):
        n_shuffled.add(int(isinstance(pair[0], int)))
        return pair

    monkeypatch.setattr(boosting, "_LEAVES_SUMMED_DIRECTLY", 0)
    monkeypatch.setattr(type(sc), "defaultParallelism", 2)
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda rdd, *args: original_partition_by(
            rdd.map(count_leaf_sum_records), *args
        ),
    )
    model = training_set.fit(config)
    assert dict(model.predict(df, ["x"]).distinct().collect()) == {0: 0, 1: 8}
    assert model.mean_trees.cover.tolist() == [0, 1000, 1000]
    assert training_set.stored.rdd.getNumPartitions() == 10 and n_shuffled.value == 2
