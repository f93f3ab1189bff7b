"""Tests for feed deduplication and lookup joins, including skew where one key holds a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadvalue.operators import joins, sizing
from leadvalue.operators.collapse import first_non_null, deduplicate_keep_last
from leadvalue.operators.joins import anti_join, semi_join, look_up, prefilter
from leadvalue.session import configured
from leadvalue.storage import store_lookup
from tests.helpers import (
    NO_BROADCAST,
    executed_plan,
    largest_task_share,
    rows_of,
    create_dataframe,
)

# Reproduce Spark's default AQE skew handling (256 MB partition threshold) at test scale.
SMALL_SKEW_THRESHOLDS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_first_non_null_selects_values_per_column(spark):
    events = [
        (1, 9, "late", "late"),
        (1, 1, None, "p"),
        (1, 2, "x", "q"),
        (2, 3, None, None),
        (None, 0, "z", "r"),
    ]
    df = create_dataframe(
        spark, events * 2, "key int, id int, a string, `b b` string"
    ).repartition(4)
    aggregated_df = first_non_null(df, ["key"], ["id"], with_span=True)
    assert rows_of(aggregated_df) == [(1, 1, 9, "x", "p"), (2, 3, 3, None, None)]


def test_first_non_null_breaks_ties_by_min_value_and_orders_nulls_last(spark):
    records = [
        (1, None, 0.0),
        (1, 5, 3.0),
        (1, 5, 2.0),
        (1, 4, None),
        (2, None, 8.0),
        (2, None, 7.0),
    ]
    df = create_dataframe(
        spark, records, "key int, loaded int, value double"
    ).repartition(4)
    assert rows_of(first_non_null(df, ["key"], ["loaded"], break_ties=True)) == [
        (1, 2.0),
        (2, 7.0),
    ]


def test_first_non_null_uses_partial_aggregation_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS key", "id", "id * 2 AS value")
    post_shuffle, pre_shuffle = executed_plan(
        first_non_null(df, ["key"], ["id"])
    ).split("Exchange")
    assert "partial_min_by" in pre_shuffle and "Sort" not in post_shuffle + pre_shuffle


def test_deduplicate_keeps_last_occurrence(spark):
    df = create_dataframe(
        spark,
        [(1, None, 5), (7, None, 5), (3, "a", 5), (4, "A", 5)],
        "row_no int, name string, ltv int",
    )
    assert rows_of(deduplicate_keep_last(df, "row_no")) == [
        (3, "a", 5),
        (4, "A", 5),
        (7, None, 5),
    ]


@pytest.mark.parametrize("usually_small", [False, True])
def test_lookup_preserves_left_columns_and_null_safe_matching_is_opt_in(
    spark, usually_small
):
    df = create_dataframe(
        spark,
        [(1, "a", "own"), (2, "b", "own"), (3, None, "own")],
        "id int, key string, note string",
    )
    lookup_df = create_dataframe(
        spark,
        [("a", "other", None), (None, "other", 5)],
        "code string, NOTE string, value int",
    )

    def run_lookup(**options):
        joined_df = look_up(
            df,
            lookup_df,
            {"key": "code"},
            usually_small=usually_small,
            scatter_by="id",
            **options,
        )
        return rows_of(joined_df.drop("key"))

    with configured(spark, NO_BROADCAST):
        assert run_lookup(matched="hit") == [
            (1, "own", None, True),
            (2, "own", None, False),
            (3, "own", None, False),
        ]
        assert run_lookup(how="inner", nulls_match=True) == [
            (1, "own", None),
            (3, "own", 5),
        ]


def test_semi_and_anti_joins_do_not_duplicate_rows(spark):
    left_df = create_dataframe(spark, [(1,), (1,), (2,), (None,)], "key int")
    right_df = create_dataframe(spark, [(1,), (1,), (None,)], "key int")
    assert rows_of(semi_join(left_df, right_df, ["key"])) == [(1,), (1,)]
    assert rows_of(anti_join(left_df, right_df, ["key"])) == [(2,)]


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skewed_key_is_distributed_across_tasks(spark, hot_key):
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id) AS key", "md5(string(id))"
    )
    lookup_df = spark.range(180_000).groupBy(F.expr("id DIV 2 AS key")).count()
    with configured(spark, NO_BROADCAST | SMALL_SKEW_THRESHOLDS):
        assert (
            largest_task_share(look_up(skewed_df, lookup_df, ["key"], scatter_by="id"))
            < 0.1
        )
        assert largest_task_share(skewed_df.join(lookup_df, "key", "left")) > 1 / 3


def test_lookup_table_above_threshold_is_not_broadcast(spark, monkeypatch):
    df = spark.range(100)
    lookup_df = store_lookup(spark.range(50).withColumn("value", F.lit(1)))
    with configured(spark, NO_BROADCAST):
        assert "BroadcastHashJoin" in executed_plan(
            look_up(df, lookup_df, ["id"], usually_small=True)
        )
        monkeypatch.setattr(sizing, "BROADCAST_BYTES", 10)
        assert "Broadcast" not in executed_plan(
            look_up(df, lookup_df, ["id"], usually_small=True)
        )


def test_prefilter_does_not_shuffle(spark, monkeypatch):
    small_df = store_lookup(spark.range(0, 3, 1, 1))
    large_df = store_lookup(spark.range(20_000))
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 5000)
    filtered_df = prefilter(large_df, small_df, ["id"])
    assert rows_of(filtered_df) == rows_of(
        small_df
    ) and "hashpartitioning" not in executed_plan(filtered_df)
    monkeypatch.setattr(joins, "PREFILTER_BUCKETS", 16)
    assert prefilter(large_df, large_df, ["id"]).count() == 20_000
    assert (
        set(rows_of(small_df))
        < set(rows_of(prefilter(large_df, small_df, ["id"])))
        < set(rows_of(large_df))
    )


def test_one_to_one_join_is_not_salted(spark):
    with configured(spark, NO_BROADCAST):
        assert "hash(" not in executed_plan(
            look_up(spark.range(9), spark.range(5), ["id"], one_to_one=True)
        )


def test_table_of_unknown_size_is_not_broadcast(spark):
    assert not sizing.fits_broadcast(
        spark.sparkContext.parallelize([(1,)]).toDF("id int")
    )


def test_ensure_parallelism_repartitions_only_mid_sized_single_files(spark):
    if spark.sparkContext.defaultParallelism < 2:
        pytest.skip("There is only one core.")
    df = spark.range(0, 40_000, 1, 1).selectExpr("id", "md5(string(id)) AS text")
    assert largest_task_share(sizing.ensure_parallelism(store_lookup(df), "id")) < 0.6
    for unchanged_df in (store_lookup(df.limit(10)), store_lookup(df.repartition(8))):
        assert sizing.ensure_parallelism(unchanged_df, "id") is unchanged_df
