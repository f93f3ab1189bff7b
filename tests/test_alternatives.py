"""Tests for scoring a row under every level of a categorical feature."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadvalue.models.alternatives import sums_by_bin
from leadvalue.models.fitting import TrainingSet
from leadvalue.models.recipe import MEAN_VARIANCE_LOSS, Recipe
from leadvalue.models.splits import BINS
from tests.random_forests import generate_random_bins, generate_random_forest


@pytest.mark.parametrize("feature", [0, 1, 300])
def test_single_traversal_matches_per_bin_predictions(feature):
    forest = generate_random_forest(4, [1, 5, 9])
    bins = generate_random_bins(200, 4)
    expected = [
        forest.predict(np.where(np.arange(4) == feature, bin_index, bins))
        for bin_index in range(BINS)
    ]
    assert np.array_equal(sums_by_bin(forest, bins, feature, BINS).T, expected)


@pytest.mark.parametrize("n_levels", [5, 40])
def test_rows_are_scored_before_explode(spark, n_levels):
    label_expr = (
        f"id % {n_levels} * 9D + id % 7 + hash(id) % (1 + id % {n_levels}) AS ltv"
    )
    df = spark.range(1500).selectExpr(
        "id",
        "'train' AS split",
        f"string(id % {n_levels}) kind",
        "id % 7 x",
        label_expr,
    )
    config = Recipe(
        trees=2,
        depth=5,
        learning_rate=0.5,
        min_leaf_rows=5,
        patience=0,
        loss=MEAN_VARIANCE_LOSS,
    )
    model = TrainingSet.prepare(df, ["id"], config).fit(config)
    levels = [*map(str, range(n_levels)), "unseen"]
    levels_array = F.array(*map(F.lit, [*levels, None]))
    sample_df = df.filter("id < 20")

    actual_df = model.predict_alternatives(sample_df, "kind", levels_array, ["id"])
    expected_df = model.predict(
        sample_df.withColumn("kind", F.explode(levels_array)), ["id", "kind"]
    )
    assert actual_df.dtypes == expected_df.dtypes and sorted(
        actual_df.collect(), key=str
    ) == sorted(expected_df.collect(), key=str)
    plan = actual_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("ArrowEvalPython")
