"""Tests for column profiling statistics."""

from __future__ import annotations

from datetime import datetime

import pytest

from leadvalue.operators import profile
from leadvalue.plans.profiling import feeds
from tests.helpers import open_tables, rows_of, create_dataframe


def test_values_are_ranked_by_count_and_then_by_code_point(spark):
    df = create_dataframe(
        spark,
        [("b", None), ("b", None), ("a", ""), ("B", None), (None, None)],
        "x string, y string",
    )
    expected = [("x", "B", 1, 2), ("x", "a", 1, 3), ("x", "b", 2, 1), ("y", "", 1, 1)]
    assert rows_of(profile.value_counts(df, df.columns)) == expected


@pytest.mark.parametrize(
    "count", [profile.cardinalities, profile.approximate_cardinalities]
)
def test_distinct_counts_use_native_column_types(spark, count):
    noon = datetime(2022, 1, 1, 12)
    records = [
        ("a", 0.0, noon, None),
        ("a ", -0.0, noon.replace(microsecond=1), None),
        ("", None, noon, None),
    ]
    df = create_dataframe(
        spark, records, "text string, number double, time timestamp_ntz, blank int"
    )
    assert rows_of(count(df)) == [
        ("blank", 0, 0),
        ("number", 2, 1),
        ("text", 3, 3),
        ("time", 3, 2),
    ]
    assert rows_of(count(df.limit(0))) == [(name, 0, 0) for name in sorted(df.columns)]


def test_constant_column_detection_treats_null_as_zero(spark):
    schema = "zero int, blank string, same string, no boolean, one int, text string, yes boolean"
    df = create_dataframe(
        spark,
        [
            (0, None, "a", False, 1, "a", True),
            (None, None, "a", None, None, None, None),
        ],
        schema,
    )
    assert profile.non_constant_columns(df) == ["one", "text", "yes"]


def test_histogram_includes_empty_bins_and_upper_bound(spark):
    df = create_dataframe(spark, [(0.0,), (0.5,), (3.0,), (4.0,), (None,)], "x double")
    expected_bins = [
        (0, 0.0, 1.0, 2),
        (1, 1.0, 2.0, 0),
        (2, 2.0, 3.0, 0),
        (3, 3.0, 4.0, 2),
    ]
    assert rows_of(profile.histogram(df, "x", 4)) == expected_bins
    assert rows_of(profile.histogram(df.filter("x = 3"), "x", 2)) == [
        (0, 3.0, 3.0, 1),
        (1, 3.0, 3.0, 0),
    ]
    assert rows_of(profile.histogram(df.filter("x IS NULL"), "x")) == []


def test_finds_frequent_values_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 201 = 2 THEN -3 ELSE id END"
    result = profile.frequent_values(
        spark.range(300_000).selectExpr(f"{key_expr} AS key"), "key", 0.01
    ).collect()
    assert {row.key_value: row.approx_rows for row in result} == pytest.approx(
        {"-1": 100_000, "-2": 3031}, abs=300
    )


def test_estimated_cardinalities_are_within_five_percent(spark, small_dir):
    tables = open_tables(small_dir)
    for name, n_present, estimate in feeds.approx_cardinalities(
        spark, small_dir
    ).collect():
        ((non_null, distinct),) = tables.sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM lead_audits"
        ).fetchall()
        assert n_present == non_null and estimate == pytest.approx(
            distinct, rel=0.05, abs=2
        )


def test_every_hot_join_key_is_reported(spark, small_dir):
    frequent_keys = feeds.approx_frequent_keys(spark, small_dir).collect()
    for table, key in feeds.JOIN_KEYS.items():
        query = f"SELECT {key}::VARCHAR, count(*) FROM {table} WHERE {key} IS NOT NULL GROUP BY 1"
        counts = dict(open_tables(small_dir).sql(query).fetchall())
        total = sum(counts.values())
        reported = {
            row.key_value: row
            for row in frequent_keys
            if row.column_name == f"{table}.{key}"
        }
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= reported.keys()
        for value, row in reported.items():
            assert row.n_present == total and counts[value] >= total / 200 >= abs(
                row.approx_rows - counts[value]
            )
