"""Tests for distributing SHAP computation across Spark tasks."""

from __future__ import annotations

import numpy as np
import pytest

from leadvalue.models import explaining
from leadvalue.models.shapley import Explainer
from leadvalue.models.vectors import to_matrix
from leadvalue.session import configured
from tests.helpers import executed_plan, create_dataframe
from tests.random_forests import generate_random_bins, generate_random_forest


@pytest.mark.parametrize(
    ("rows_at_once", "shares_trees"), [(1000, True), (100, True), (30, False)]
)
def test_explanations_are_independent_of_row_and_tree_partitioning(
    spark, monkeypatch, rows_at_once, shares_trees
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(explaining, "_FEWEST_NODES_TO_SPREAD", 0)
    monkeypatch.setattr(explaining, "_MOST_ROWS", rows_at_once)
    forest = generate_random_forest(4, [5] * 7)
    bins = np.tile(generate_random_bins(99, 4), (2, 1))
    df = create_dataframe(
        spark, list(enumerate(bins.tolist())), "id int, bins array<int>"
    ).coalesce(1)

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        explained_df = explaining.explain_rows_balanced(
            df, 4, forest, 2.0, lambda batch: to_matrix(batch["bins"]), [3, 0, 1]
        )
        ids, output_bins, predictions, base_values, attributions = map(
            np.array, zip(*sorted(explained_df.collect()))
        )
    assert ("collect_list" in executed_plan(explained_df)) == shares_trees
    assert ids.tolist() == list(range(198)) and np.array_equal(output_bins, bins)
    assert np.array_equal(predictions, 2 + forest.predict(bins))
    assert set(base_values) == {2 + Explainer(forest).base_value}
    assert attributions == pytest.approx(
        Explainer(forest).attributions(bins)[:, [3, 0, 1]], abs=1e-12
    )
    assert np.array_equal(attributions[:99], attributions[99:])
