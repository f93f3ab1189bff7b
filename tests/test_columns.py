"""Tests for selecting, renaming, filling, coalescing and packing the columns of wide tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from leadvalue.operators import columns
from tests.helpers import rows_of, create_dataframe, collect_first_column


def test_drop_columns_rejects_unknown_column(spark):
    df = create_dataframe(spark, [(1, 2)], "id int, `a.b c` int")
    assert columns.drop_columns(df, ["a.b c"]).columns == ["id"]
    with pytest.raises(ValueError, match="owner_emial"):
        columns.drop_columns(df, ["owner_emial"])


def test_find_single_column_requires_exactly_one_match(spark):
    df = create_dataframe(spark, [], "`LTV calculated` double, old_ltv double, age int")
    assert columns.find_single_column(df.drop("old_ltv"), "ltv") == "LTV calculated"
    for invalid_df in (df, df.select("age")):
        with pytest.raises(ValueError, match="Exactly one"):
            columns.find_single_column(invalid_df, "ltv")


def test_lowercases_column_names_and_rejects_collisions(spark):
    df = create_dataframe(spark, [], "ZCTA string, Latitude double")
    assert columns.prefix_columns(columns.lowercase_columns(df), "zcta_").columns == [
        "zcta_zcta",
        "zcta_latitude",
    ]
    with pytest.raises(ValueError, match="differ only in case"):
        columns.lowercase_columns(df.toDF("Zip", "ZIP"))


def test_classifies_columns_by_type_with_name_overrides(spark):
    df = create_dataframe(
        spark,
        [],
        "age int, home_ZIP double, fips int, state string, is_new boolean, born date",
    )
    assert columns.categorical_columns(df, ["zip", "fips"]) == [
        "home_ZIP",
        "fips",
        "state",
        "is_new",
    ]
    assert columns.numeric_columns(df, ["zip", "fips"]) == ["age"]


def test_fill_nulls_includes_boolean_columns(spark):
    df = create_dataframe(
        spark,
        [(math.nan, None, None), (2.0, "", True)],
        "`x.y` double, state string, is_new boolean",
    )
    filled_df = columns.fill_nulls(
        columns.nullify_non_finite(df), ["x.y"], ["state", "is_new"], number=-99
    )
    assert rows_of(filled_df) == [(-99.0, "N/A", "N/A"), (2.0, "", "true")]


def test_parses_census_strings_to_numbers_in_place(spark):
    records = [(" 1.5", 1, "**"), ("2,000,000+", 2, "1e999"), (None, 3, "-4")]
    df = create_dataframe(spark, records, "a string, id int, b string")
    parsed_df = columns.parse_decimal_columns(df, ["b", "a"])
    assert rows_of(parsed_df) == [(None, 2, None), (None, 3, -4.0), (1.5, 1, None)]
    assert rows_of(columns.parse_decimal_columns(df, [])) == rows_of(df)


def test_mask_columns_preserves_types(spark):
    df = create_dataframe(
        spark,
        [(1, 5, "x"), (2, 6, "y"), (None, 7, "z")],
        "id int, score int, city string",
    )
    masked_df = columns.mask_columns(df, ["score", "city"], where=F.col("id") == 1)
    assert rows_of(masked_df) == [(None, 7, "z"), (1, None, None), (2, 6, "y")]
    assert columns.mask_columns(df, ["score", "city"]).dtypes == df.dtypes


def test_packed_arrays_are_ordered_by_column_name(spark):
    packed_df = columns.pack_columns(
        create_dataframe(spark, [(1, 2, 3, None)], "id int, b int, x int, a int"),
        {"ab": ["b", "a"]},
    )
    assert (packed_df.columns, rows_of(packed_df)) == (
        ["id", "ab", "x"],
        [(1, [None, 2], 3)],
    )


def test_string_array_sql_escapes_special_characters(spark):
    texts = ["it's", "back\\slash", "${spark.app.name}", "line\nbreak", "é😀", ""]
    assert collect_first_column(
        spark.range(1).selectExpr(columns.string_array_sql(texts))
    ) == [texts]
    assert collect_first_column(
        spark.range(1).selectExpr(columns.string_array_sql([]))
    ) == [[]]


def test_coalesce_uses_first_non_null_source(spark):
    records = [(None, "fl", "GA", 1), (None, None, None, 2)]
    df = create_dataframe(
        spark, records, "bk_state string, state string, tu_state string, id int"
    )
    coalesced_df = columns.coalesce_columns(df, ["state"])
    assert (coalesced_df.columns, rows_of(coalesced_df)) == (
        ["id", "state"],
        [(1, "FL"), (2, None)],
    )


def test_coalesce_skips_placeholders_only_when_specified(spark):
    df = create_dataframe(
        spark,
        [("None", "02134"), ("", "02134"), ("n/a", "None")],
        "app_zip string, tu_zip string",
    )
    assert collect_first_column(columns.coalesce_columns(df, ["zip"])) == [
        "NONE",
        "",
        "N/A",
    ]
    with_source_df = columns.coalesce_columns(
        df, ["zip"], placeholders=["none", "N/A"], traced=["zip"]
    )
    assert rows_of(with_source_df) == [
        (None, None),
        ("", "app_zip"),
        ("02134", "tu_zip"),
    ]


def test_coalesce_skips_partial_name_matches_and_excluded_columns(spark):
    df = create_dataframe(
        spark,
        [("a", "b", None)],
        "ethnicity string, post_raw_city string, tu_city string",
    )
    assert rows_of(
        columns.coalesce_columns(df, ["city"], exclude=["post_raw_city"])
    ) == [("a", "b", None)]
    with pytest.raises(ValueError, match="gender"):
        columns.coalesce_columns(df, ["gender"])
