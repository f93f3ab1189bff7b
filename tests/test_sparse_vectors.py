"""One-hot features are passed to the trees as sparse vectors and give the same results as dense vectors."""

from __future__ import annotations

import numpy as np
import pytest

from leadvalue.models.bin_edges import fit_binning
from leadvalue.models.features import VECTOR
from leadvalue.models.fitting import TrainingSet
from leadvalue.models.recipe import Recipe
from leadvalue.models.vectors import to_matrix
from tests.helpers import create_dataframe


@pytest.mark.parametrize("n_levels", [2, 150])
def test_sparse_one_hot_vectors_match_dense_binning_predictions_and_explanations(
    spark, n_levels
):
    config = Recipe(trees=1, depth=4, min_leaf_rows=1, one_hot=True)
    ids = np.arange(600)
    level = f"format_string('%03d', id % {n_levels}) AS kind"
    label = f"id % 70 + IF(id % {n_levels} = 1, 900D, 0)"
    df = spark.range(600).selectExpr(
        "id", "'train' AS split", "id % 70 - 9 AS x", level, f"{label} AS ltv"
    )
    training = TrainingSet.prepare(df, ["id"], config)
    matrix = np.column_stack([ids % 70 - 9, np.eye(n_levels)[ids % n_levels]])

    vectors = training.vectors.orderBy("id").toArrow()[VECTOR].combine_chunks()
    assert vectors.nbytes < 64 * len(ids) and np.array_equal(
        to_matrix(vectors[5:]), matrix[5:]
    )
    dense_df = create_dataframe(
        spark, [(row,) for row in matrix.tolist()], "vector array<double>"
    )
    assert np.array_equal(
        training.binning.edges, fit_binning(dense_df, "vector", n_levels + 1, []).edges
    )
    assert np.array_equal(
        training.binning.bins_of(vectors), training.binning.bins(matrix)
    )

    model = training.fit(config)
    scored_df = model.predict_encoded(training.encoded).select("id", "prediction")
    assert dict(scored_df.collect()) == dict(
        enumerate(model.mean_trees.predict(matrix) + model.label_origin)
    )
    explained_df = model.explain_encoded(training.encoded, keep=["id"]).rows.select(
        "id", "feature_values"
    )
    assert dict(explained_df.collect()) == dict(
        enumerate(np.roll(matrix, -1, axis=1).tolist())
    )
