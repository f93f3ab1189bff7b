"""Tests for computing the residuals used to train the variance trees."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadvalue.models import fitting, model
from leadvalue.models.features import VECTOR
from leadvalue.models.recipe import MEAN_VARIANCE_LOSS, Recipe
from tests.helpers import executed_plan, create_dataframe
from tests.random_forests import generate_random_bins, generate_random_forest


@pytest.mark.parametrize("one_hot", [False, True])
def test_variance_training_does_not_reshuffle_vectors(spark, monkeypatch, one_hot):
    config = Recipe(trees=1, depth=2, loss=MEAN_VARIANCE_LOSS, one_hot=one_hot)
    train_df = spark.range(4000).selectExpr(
        "id", "'train' AS split", "string(id % 2) AS kind", "id % 2 * id % 7D AS ltv"
    )
    training = fitting.TrainingSet.prepare(train_df, ["id"], config)
    plans = []
    cut_lineage = fitting.cut_lineage
    monkeypatch.setattr(
        fitting,
        "cut_lineage",
        lambda df: plans.append(executed_plan(df)) or cut_lineage(df),
    )
    variances = dict(
        training.fit(config)
        .predict(train_df)
        .select("kind", "variance")
        .distinct()
        .collect()
    )
    assert variances["0"] < 0.2 and variances["1"] == pytest.approx(4, rel=0.05)
    assert plans and not any("Exchange" in plan for plan in plans)


def test_predicts_each_row_with_selected_forest(spark):
    forests = [generate_random_forest(4, [3, 5]), generate_random_forest(4, [6])]
    bins = generate_random_bins(300, 4)
    df = create_dataframe(
        spark,
        list(enumerate(bins.astype(float).tolist())),
        f"id int, {VECTOR} array<double>",
    )
    actual = dict(
        df.select(
            "id", model.predict_selected_forest(df, forests, F.col("id") % 2)
        ).collect()
    )
    expected = np.choose(
        np.arange(300) % 2, [forest.predict(bins) for forest in forests]
    )
    assert actual == dict(enumerate(expected))
