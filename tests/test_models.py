"""Tests for model training, scoring, persistence and evaluation on synthetic data with a known signal."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from leadvalue.models import boosting, evaluation
from leadvalue.models.fitting import NoTrainingRowsError, TrainingSet
from leadvalue.models.model import LtvModel
from leadvalue.models.recipe import ABSOLUTE, LOSSES, MEAN_VARIANCE_LOSS, Recipe
from leadvalue.models.run_log import RunLog
from leadvalue.operators.splits import TEST, filter_split
from leadvalue.session import configured
from tests.helpers import (
    assert_same_rows,
    rows_of,
    create_dataframe,
    collect_first_column,
)

LEADS_SCHEMA = "id int, split string, age double, `sex.code` string, zip string, useless int, ltv double"
SCORES_SCHEMA = "id int, split string, ltv double, prediction double, variance double"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
BOOSTING_CONFIG = Recipe(trees=4, depth=3, learning_rate=0.5, min_leaf_rows=10)


@pytest.fixture(scope="module")
def leads(spark):
    """Return leads whose label depends on age and ZIP code, with five times the noise standard deviation for men."""
    rng, records = random.Random(3), []
    for row_id in range(3000):
        age = rng.randrange(55, 90)
        sex = rng.choice("FM")
        area = rng.randrange(60)
        label = (
            500
            + 300 * (age < 65)
            + 200 * (area % 2)
            + rng.gauss(0, 100 if sex == "M" else 20)
        )
        records.append(
            (
                row_id,
                "test" if row_id % 4 == 0 else "train",
                float(age),
                sex,
                f"z{area}",
                None,
                label,
            )
        )
    return create_dataframe(spark, records, LEADS_SCHEMA)


@pytest.fixture(scope="module")
def training(leads):
    return TrainingSet.prepare(leads, ["id"], BOOSTING_CONFIG)


@pytest.fixture(scope="module")
def model(training):
    return training.fit(BOOSTING_CONFIG.replace(loss=MEAN_VARIANCE_LOSS))


def fit(df, config=BOOSTING_CONFIG):
    return TrainingSet.prepare(df, ["id"], config).fit(config)


def test_model_learns_mean_and_variance(leads, model):
    women, men = (
        evaluation.error_metrics(
            model.predict(filter_split(leads, TEST)), ["`sex.code`"]
        )
        .sort("rmse")
        .collect()
    )
    assert women.rmse < 35 and men.rmse < 110
    assert women.mean_stdev < 45 and men.mean_stdev == pytest.approx(100, rel=0.2)


@pytest.mark.parametrize("loss", [MEAN_VARIANCE_LOSS, ABSOLUTE])
def test_model_is_independent_of_test_labels_and_partitioning(leads, loss):
    corrupted_df = leads.withColumn(
        "ltv", F.expr("IF(split = 'test', 1e9, ltv)")
    ).repartition(7)
    config = BOOSTING_CONFIG.replace(trees=2, loss=loss)
    assert_same_rows(
        fit(corrupted_df, config).predict(leads).collect(),
        fit(leads, config).predict(leads).collect(),
    )


def test_unique_categorical_feature_does_not_leak_labels(leads):
    df = leads.select("id", "split", F.col("id").cast("string").alias("member"), "ltv")
    metrics = evaluation.error_metrics(
        fit(df, BOOSTING_CONFIG.replace(trees=1)).predict(df)
    )
    assert all(abs(r2) < 0.05 for r2 in collect_first_column(metrics.select("r2")))


@pytest.mark.parametrize("n_sellers", [31, 32, 45])
def test_model_distinguishes_rare_categories(spark, n_sellers):
    ltv_by_seller = {
        f"s{i}": 500.0 if i < 29 else 100.0 + 800 * (i % 2) for i in range(n_sellers)
    }
    sellers = [
        seller
        for seller, label in ltv_by_seller.items()
        for _ in range(80 if label == 500 else 50)
    ]
    records = [
        (row_id, "train", seller, ltv_by_seller[seller])
        for row_id, seller in enumerate(sellers)
    ]
    df = create_dataframe(
        spark, records, "id int, split string, seller string, ltv double"
    )
    model = fit(df, BOOSTING_CONFIG.replace(trees=8))
    predictions = dict(model.predict(df, ["seller"]).distinct().collect())
    assert (
        max(abs(predictions[seller] - label) for seller, label in ltv_by_seller.items())
        < 25
    )
    alternatives = dict(
        model.predict_alternatives(
            df.limit(1), "seller", [*ltv_by_seller, "new"], []
        ).collect()
    )
    unseen_prediction = alternatives.pop("new")
    assert (
        alternatives == predictions
        and abs(unseen_prediction - predictions[sellers[-1]]) > 300
    )


def test_predict_handles_missing_invalid_and_unseen_values(spark, model):
    ages = (None, math.nan, math.inf, -99.0)
    records = [
        (1, None, age, sex, sex, None, None) for age in ages for sex in (None, "new")
    ]
    ((prediction, variance),) = set(
        rows_of(model.predict(create_dataframe(spark, records, LEADS_SCHEMA), keep=[]))
    )
    assert math.isfinite(prediction) and 0 < variance < math.inf


@pytest.mark.parametrize(
    ("name", "levels"), [("sex.code", ["F", "M", "new"]), ("zip", ["z1", "z2", "new"])]
)
def test_predict_alternatives_matches_predict_on_exploded_rows(
    leads, model, name, levels
):
    exploded_df = leads.withColumn(name, F.explode(F.lit(levels)))
    alternatives_df = model.predict_alternatives(leads, name, levels, ["id"])
    assert rows_of(alternatives_df) == rows_of(model.predict(exploded_df, ["id", name]))


def test_predict_validates_input_schema(leads, model):
    with pytest.raises(ValueError, match="age should be double but is missing"):
        model.predict(leads.drop("age"))
    with pytest.raises(ValueError, match="zip should be string but is int"):
        model.predict(leads.withColumn("zip", F.lit(2134)))


@pytest.mark.parametrize("one_hot", [False, True])
def test_save_and_load_preserve_predictions(spark, leads, model, tmp_path, one_hot):
    original = (
        fit(leads, BOOSTING_CONFIG.replace(trees=1, one_hot=True)) if one_hot else model
    )
    original.save(f"{tmp_path}/model")
    loaded = LtvModel.load(spark, f"{tmp_path}/model")
    assert all(str(tmp_path) in path for path in loaded.encoder.table.inputFiles())
    reordered_df = leads.select("zip", "useless", "`sex.code`", "age", "id")
    assert rows_of(loaded.predict(reordered_df, ["id"])) == rows_of(
        original.predict(leads, ["id"])
    )
    with pytest.raises(FileNotFoundError):
        LtvModel.load(spark, str(tmp_path))


def test_shapley_values_sum_to_prediction(training, model):
    explanation = model.explain_encoded(training.encoded, keep=["id"])
    predictions = dict(
        model.predict_encoded(training.encoded).select("id", "prediction").collect()
    )
    assert explanation.names == ["age", "sex.code", "useless", "zip"]
    for row in explanation.rows.collect():
        assert row.base_value + sum(row.attributions) == pytest.approx(
            predictions[row.id], rel=1e-9
        )
        assert (
            row.prediction == pytest.approx(predictions[row.id], rel=1e-9)
            and row.attributions[2] == 0
        )
    assert collect_first_column(explanation.importance(2)) == ["age", "zip"]


def test_rmse_curve_ends_at_model_rmse(training, model):
    test_df = filter_split(training.encoded, TEST)
    curve = model.rmse_per_tree(test_df, "ltv")
    assert len(curve) == BOOSTING_CONFIG.trees
    assert curve[-1] == pytest.approx(
        evaluation.error_metrics(model.predict_encoded(test_df)).first().rmse
    )


def test_boosting_stops_early_when_validation_loss_plateaus(training):
    assert 1 <= len(training.fit(BOOSTING_CONFIG.replace(trees=200)).mean_trees) < 20


def test_boosting_keeps_improving_with_low_learning_rate(training):
    model = training.fit(Recipe(trees=300, depth=12, learning_rate=0.01))
    curve = model.rmse_per_tree(filter_split(training.encoded, TEST), "ltv")
    assert len(curve) > 200 and curve[-1] < 0.5 * curve[0]


@pytest.mark.parametrize("loss", LOSSES)
def test_every_tree_uses_all_training_rows(training, loss):
    trees = training.fit_mean(BOOSTING_CONFIG.replace(loss=loss, trees=2)).mean_trees
    assert set(trees.rows_reaching()[trees.roots]) == {training.label.n_rows}


def test_leaf_value_is_mean_label_across_blocks(leads):
    training = TrainingSet.prepare(
        leads, ["id"], BOOSTING_CONFIG.replace(block_rows=500)
    )
    model = training.fit(BOOSTING_CONFIG.replace(trees=1, learning_rate=1))
    leaves = (
        model.predict_encoded(training.vectors)
        .groupBy("prediction")
        .avg("ltv")
        .collect()
    )
    assert len(leaves) > 4 and all(
        value == pytest.approx(mean, rel=1e-6) for value, mean in leaves
    )


def test_splits_on_pattern_too_rare_for_a_single_block(spark):
    df = spark.range(16_000).selectExpr(
        "id", "'train' AS split", "id < 80 AS is_rare", "IF(id < 80, 9D, 1D) AS ltv"
    )
    model = fit(df, Recipe(trees=1, depth=1, learning_rate=1))
    assert dict(model.predict(df, ["is_rare"]).distinct().collect()) == pytest.approx(
        {True: 9, False: 1}
    )


@pytest.mark.parametrize("max_leaves", [None, 7])
def test_trees_are_independent_of_block_count(leads, training, max_leaves):
    config = BOOSTING_CONFIG.replace(
        trees=2, depth=5, split_share=1, patience=0, max_leaves=max_leaves
    )
    single_block = training.fit(config)
    multi_block = fit(leads, config.replace(block_rows=400))
    assert np.array_equal(multi_block.mean_trees.depths, single_block.mean_trees.depths)
    assert_same_rows(
        multi_block.predict(leads).collect(), single_block.predict(leads).collect()
    )


def test_bin_edges_use_all_training_rows(spark):
    flag_exprs = [f"int(id = {i}) AS flag_{i}" for i in range(10)]
    numeric_exprs = ["least(id, 30000) AS x_capped", "id * id AS y_square"]
    split_expr = "IF(id < 40000, 'train', 'test') AS split"
    df = spark.range(50_000).selectExpr(
        "id", split_expr, "1D AS ltv", *flag_exprs, *numeric_exprs
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            ARROW_BATCH_SIZE_KEY: "1000",
        },
    ):
        *flag_edges, capped_edges, square_edges = TrainingSet.prepare(
            df, ["id"], BOOSTING_CONFIG
        ).binning.edges
    assert [edges[np.isfinite(edges)].tolist() for edges in flag_edges] == [[0.5]] * 10
    ranks = 39_999 * np.arange(1, 32) // 32
    assert np.array_equal(square_edges, (ranks**2 + (ranks + 1) ** 2) / 2)
    assert np.array_equal(
        capped_edges[np.isfinite(capped_edges)],
        np.unique(np.minimum(ranks, 29_999) + 0.5),
    )


def test_cache_eviction_does_not_change_trees(spark, training, monkeypatch):
    expected = training.fit(BOOSTING_CONFIG).mean_trees
    broadcast = spark.sparkContext.broadcast

    def unpersist_and_broadcast(value):
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", unpersist_and_broadcast)
    monkeypatch.setattr(boosting, "_STAGES_PER_CHECKPOINT", 2)
    assert np.array_equal(
        training.fit(BOOSTING_CONFIG).mean_trees.value, expected.value
    )


def test_absolute_loss_is_robust_to_outliers(leads):
    corrupted_df = leads.withColumn("ltv", F.expr("IF(id % 150 = 1, 1e6, ltv)"))
    scored_df = fit(
        corrupted_df, BOOSTING_CONFIG.replace(loss=ABSOLUTE, learning_rate=0.1)
    ).predict(filter_split(leads, TEST))
    assert evaluation.error_metrics(scored_df).first().mae < 70


def test_trees_respect_max_leaves(training):
    trees = training.fit(
        BOOSTING_CONFIG.replace(trees=2, depth=10, max_leaves=5)
    ).mean_trees
    assert np.add.reduceat(trees.is_leaf, trees.roots).tolist() == [5, 5]


def test_fit_requires_at_least_one_training_row_and_finite_labels(spark):
    df = create_dataframe(
        spark, [(1, "train", None, "F", None, None, 7.0)], LEADS_SCHEMA
    )
    scored_row = (
        fit(df, BOOSTING_CONFIG.replace(trees=2, loss=MEAN_VARIANCE_LOSS))
        .predict(df)
        .first()
    )
    assert scored_row.prediction == 7.0 and scored_row.variance > 0
    with pytest.raises(NoTrainingRowsError):
        fit(df.withColumn("split", F.lit(TEST)))
    with pytest.raises(ValueError, match="finite 'ltv'"):
        fit(df.withColumn("ltv", F.lit(math.nan)))


@pytest.mark.parametrize(
    "change",
    [{"loss": "huber"}, {"trees": 0}, {"learning_rate": 2}, {"posterior": True}],
)
def test_invalid_hyperparameters_are_rejected(change):
    with pytest.raises(ValueError):
        BOOSTING_CONFIG.replace(**change)


def test_error_metrics_match_expected_values(spark):
    records = [
        (1, "a", 1, 1, 4),
        (2, "a", 2, 3, 16),
        (3, "a", 3, 3, 4),
        (4, "a", 4, 2, 16),
        (5, "b", 0.1, 1.1, 1),
    ]
    scored_df = create_dataframe(spark, records, SCORES_SCHEMA)
    metrics = evaluation.with_median_error(
        evaluation.error_metrics(scored_df), scored_df
    )
    expected = [
        ("a", 4, 1.25, 0.75, 1.25**0.5, 0.0, 2.25, 3.0, 0.5),
        ("b", 1, 0.0, 1.0, 1.0, None, 1.1, 1.0, 1.0),
    ]
    assert_same_rows(metrics.collect(), expected)
    assert collect_first_column(
        evaluation.error_metrics(scored_df.drop("variance")).select("mean_stdev")
    ) == [None, None]
    adjusted_r2_cols = [
        evaluation.adjusted_r2(F.lit(0.5), n_train, n_features=2) for n_train in (11, 3)
    ]
    assert rows_of(spark.range(1).select(*adjusted_r2_cols)) == [(0.375, None)]


def test_lift_and_calibration_match_expected_values(spark):
    records = [
        (1, "a", 9, 8, 1),
        (2, "a", 6, 7, 1),
        (3, "a", 1, 6, 4),
        (4, "a", 4, 3, 14),
    ]
    scored_df = create_dataframe(spark, records, SCORES_SCHEMA)
    lift, calibration = (
        build(scored_df, ["id"], 2)
        for build in (evaluation.lift_table, evaluation.calibration_table)
    )
    assert_same_rows(
        lift.collect(), [(1, 2, 7.5, 7.5, 0.75, 1.5), (2, 2, 4.5, 2.5, 1.0, 1.0)]
    )
    assert_same_rows(
        calibration.collect(), [(1, 2, 1.0, 1.0, 1.0), (2, 2, 3.0, 13**0.5, 0.5)]
    )


def test_error_quantiles_are_within_rank_tolerance(spark):
    ids_df = spark.range(0, 100_000, 1, 6)
    scored_df = ids_df.selectExpr(
        "'a' AS split", "double(id * 7 % 100000) AS ltv", "0D AS prediction"
    )
    for row in evaluation.error_quantiles(scored_df, [50, 90, 99]).collect():
        assert row.n_rows == 100_000 and row.abs_error == pytest.approx(
            row.pct * 1000, abs=100
        )


def test_run_log_accepts_arbitrary_keys_and_breaks_ties_by_run_name(spark, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    run_log.append("b", {"depth": 3}, {"rmse": 1.0}, {})
    initial_runs = run_log.read().collect()
    run_log.append("a", {"a.b c": None}, {"rmse": 1.0, "rows": 5}, {"note": "tie"})
    run_log.append("0", {}, {"rmse": None}, {})
    assert run_log.read().filter("run_name = 'b'").collect() == initial_runs
    assert rows_of(run_log.mark_best("rmse").select("run_name", "is_best")) == [
        ("0", False),
        ("a", True),
        ("b", False),
    ]
    assert run_log.mark_best("unknown").filter("is_best").isEmpty()
