"""Tests comparing distributed row numbering, medians and splits with pure Python results."""

from __future__ import annotations

import hashlib
import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from leadvalue.operators import ordering, splits
from leadvalue.session import configured
from tests.helpers import (
    assert_same_rows,
    largest_task_share,
    rows_of,
    create_dataframe,
    collect_first_column,
)


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE partition coalescing so these small tables keep multiple partitions."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return skewed records: over half share one group and a third share one value. Both columns contain nulls."""
    rng = random.Random(1)
    groups = ["hot"] * 5 + ["a", "b", None]
    values = (
        rng.choice([5.0, 5.0, None, *(rng.gauss(0, stdev) for stdev in (9, 9, 1e9))])
        for _ in range(3000)
    )
    random_records = [
        (row_id, rng.choice(groups), value) for row_id, value in enumerate(values)
    ]
    return [
        *random_records,
        (-1, "single", 1.0),
        (-2, "pair", -1e12),
        (-3, "pair", 3e12),
        (-4, "blank", None),
    ]


@pytest.fixture
def rows(spark, records):
    return create_dataframe(
        spark, records, "id bigint, group string, value double"
    ).repartition(5)


def held_out(df, split_col):
    return sorted(
        collect_first_column(df.filter(split_col == splits.TEST).select("id"))
    )


def test_row_numbers_follow_sort_order_across_partitions(rows, records):
    numbered_df, count = ordering.number_rows(rows, ["value", "id"], "place")
    sorted_records = sorted(
        records, key=lambda record: (record[2] is not None, record[2], record[0])
    )
    assert rows_of(numbered_df.select("place", "id")) == [
        (rank, row[0]) for rank, row in enumerate(sorted_records, 1)
    ]
    assert count == len(records) and largest_task_share(numbered_df) < 0.25


def test_each_group_is_numbered_from_one(rows, records):
    numbered_df = ordering.number_rows_by_group(
        rows, ["group"], [F.desc("id")], "place"
    )
    counters = {group: itertools.count(1) for _, group, _ in records}
    expected = [
        (row_id, next(counters[group]))
        for row_id, group, _ in sorted(records, reverse=True)
    ]
    assert_same_rows(numbered_df.select("id", "place").collect(), expected)
    assert largest_task_share(numbered_df) < 0.25


def test_ntile_bucket_sizes_differ_by_at_most_one(spark):
    bucketed_df = ordering.add_ntile(spark.range(11), ["id"], 3, "part")
    assert [bucket for _, bucket in rows_of(bucketed_df)] == [
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        3,
        3,
        3,
    ]


def test_top_n_rows_are_numbered(spark):
    assert rows_of(ordering.top_n_rows(spark.range(9), [-F.col("id")], 2, "place")) == [
        (1, 8),
        (2, 7),
    ]


@pytest.mark.parametrize("column", [0, 2])
def test_medians_are_exact(rows, records, column):
    by_group = {}
    for record in records:
        if record[column] is not None:
            by_group.setdefault(record[1], []).append(record[column])
    medians_df = ordering.exact_median(rows, ["group"], rows[column], "median")
    assert_same_rows(
        medians_df.collect(),
        [(group, statistics.median(values)) for group, values in by_group.items()],
    )


def test_row_numbers_medians_and_splits_handle_empty_input(rows):
    empty_df = rows.filter("id IS NULL")
    assert ordering.number_rows(empty_df, ["id"], "place")[0].isEmpty()
    assert ordering.number_rows_by_group(empty_df, ["group"], ["id"], "place").isEmpty()
    assert ordering.exact_median(
        empty_df, ["group"], F.col("value"), "median"
    ).isEmpty()
    assert held_out(empty_df, splits.tail_split(empty_df, F.col("id"), 0.2)) == []


def test_tail_split_handles_large_id_gaps(spark):
    ids = [-(2**63), 2**63 - 1, *range(10**15, 10**15 + 20_000), *range(-5_000, 5_000)]
    df = create_dataframe(
        spark, [(row_id,) for row_id in ids], "id bigint"
    ).repartition(3)
    assert held_out(df, splits.tail_split(df, F.col("id"), 0.2)) == sorted(ids)[-6001:]


@pytest.mark.parametrize(
    ("n_rows", "share", "count"),
    [(100, 0.07, 7), (11, 0.2, 3), (100, 0.33, 33), (1, 0.2, 1)],
)
def test_holdout_count_rounds_up_without_float_error(n_rows, share, count):
    assert splits.holdout_count(n_rows, share) == count


@pytest.mark.parametrize(("share", "count"), [(0.0, 0), (0.3, 2701), (1.0, 9001)])
def test_random_split_holds_out_lowest_hashes(spark, share, count):
    df = spark.range(9001).repartition(7)
    shuffled_ids = sorted(
        range(9001), key=lambda key: hashlib.md5(f"5:{key}".encode()).hexdigest()
    )
    assert held_out(df, splits.exact_random_split(df, F.col("id"), share, 5)) == sorted(
        shuffled_ids[:count]
    )


def test_hash_split_depends_only_on_key_and_seed(spark):
    split_col = splits.hash_split(F.col("id"), 0.2, 42)
    small = held_out(spark.range(500), split_col)
    large = held_out(spark.range(5000).repartition(3), split_col)
    assert small == large[: len(small)] and 900 < len(large) < 1100
    assert small != held_out(spark.range(500), splits.hash_split(F.col("id"), 0.2, 0))


def test_ordered_split_holds_out_last_rows(spark):
    split_df = splits.split_in_order(spark.range(11), [F.desc("id")], 0.2)
    assert held_out(split_df, F.col("split")) == [0, 1, 2]
