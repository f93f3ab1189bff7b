"""Tests for numeric scaling and categorical encoding."""

from __future__ import annotations

import random

import pytest

from leadvalue.operators import sizing
from leadvalue.operators.encoding import NUM_FOLDS, Levels, TargetEncoding
from leadvalue.operators.scaling import MIN_MAX, Scaler
from leadvalue.session import configured
from tests.helpers import NO_BROADCAST, assert_same_rows, rows_of, create_dataframe


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(spark, monkeypatch, request):
    """Run a test with a broadcast join, then with a shuffle join as if the vocabulary were too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    with configured(spark, NO_BROADCAST):
        yield


def test_standard_scaling_uses_population_stddev(spark):
    df = create_dataframe(
        spark, [(0.0, 0.1), (2.0, 0.1), (4.0, 0.1)], "varied double, constant double"
    )
    scaled_df = Scaler.fit(df, df.columns).transform(df)
    assert_same_rows(
        scaled_df.collect(), [(-(1.5**0.5), 0.0), (0.0, 0.0), (1.5**0.5, 0.0)]
    )


def test_min_max_scaling_uses_fitted_range_without_clipping(spark):
    train_df, test_df = (
        create_dataframe(spark, rows, "x double")
        for rows in ([(-2.0,), (2.0,)], [(-4.0,), (0.0,), (6.0,)])
    )
    assert rows_of(Scaler.fit(train_df, ["x"], MIN_MAX).transform(test_df)) == [
        (-0.5,),
        (0.5,),
        (2.0,),
    ]
    assert (
        rows_of(Scaler.fit(train_df.limit(0), ["x"], MIN_MAX).transform(test_df))
        == [(0.0,)] * 3
    )
    with pytest.raises(ValueError, match="Unknown scaling"):
        Scaler.fit(train_df, ["x"], "robust")


@pytest.mark.usefixtures("either_join")
def test_one_hot_indices_follow_code_point_and_numeric_order(spark):
    df = create_dataframe(
        spark,
        [(1, "m", 10), (2, None, 9), (3, "M", None), (4, "", 10)],
        "id int, g string, month int",
    )
    encoded_df = Levels.fit(df, ["g", "month"]).add_indicators(df).drop("g", "month")
    assert rows_of(encoded_df) == [
        (1, 5, [2, 4], ["g_m", "month_10"]),
        (2, 5, [3], ["month_9"]),
        (3, 5, [1], ["g_M"]),
        (4, 5, [0, 4], ["g_", "month_10"]),
    ]


@pytest.mark.usefixtures("either_join")
def test_unseen_categories_map_to_last_code(spark):
    train_df = create_dataframe(
        spark, [("b", "a"), ("a", "a"), ("b", "a")], "first string, second string"
    )
    test_df = create_dataframe(
        spark, [("b", "b"), ("c", "a"), ("a", None)], "first string, second string"
    )
    encoded_df = Levels.fit(train_df, train_df.columns).add_codes(test_df)
    assert rows_of(encoded_df) == [
        ("a", None, 0, 1),
        ("b", "b", 1, 1),
        ("c", "a", 2, 0),
    ]


@pytest.mark.usefixtures("either_join")
def test_target_encoding_is_out_of_fold_and_excludes_test_rows(spark):
    rng = random.Random(2)
    levels = ["hot", "hot", "a", "", None]
    folds = [*range(NUM_FOLDS), None]
    records = [
        (row_id, rng.choice(levels), rng.choice(folds), rng.gauss(500, 90))
        for row_id in range(120)
    ]
    records += [(-1, "test only", None, 1e9), (-2, "alone", 0, 7.0)]
    df = create_dataframe(spark, records, "id int, zip string, fold int, ltv double")

    def compute_expected(level, fold):
        out_of_fold = [record for record in records if record[2] not in (None, fold)]
        level_labels = [record[3] for record in out_of_fold if record[1] == level]
        return len(level_labels), (
            sum(level_labels)
            + 10 * sum(record[3] for record in out_of_fold) / len(out_of_fold)
        ) / (len(level_labels) + 10)

    encoder = TargetEncoding.fit(df.dropna(subset="fold"), ["zip"], "ltv", "fold")
    encoded_df = encoder.look_up(df).selectExpr(
        "id", encoder.n_seen("zip", "fold"), encoder.encoded("zip", "fold")
    )
    assert_same_rows(
        encoded_df.collect(),
        [
            (row_id, *compute_expected(level, fold))
            for row_id, level, fold, _ in records
        ],
    )


def test_target_encoding_is_null_without_out_of_fold_rows(spark):
    df = create_dataframe(
        spark, [(0.0, 3, 8.0), (-0.0, None, 1.0)], "zcta double, fold int, ltv double"
    )
    for train_df, expected in [
        (df.dropna(), [(None, 8.0), (3, None)]),
        (df.limit(0), [(None, None), (3, None)]),
    ]:
        encoder = TargetEncoding.fit(train_df, ["zcta"], "ltv", "fold")
        assert_same_rows(
            encoder.look_up(df)
            .selectExpr("fold", encoder.encoded("zcta", "fold"))
            .collect(),
            expected,
        )
