"""Deterministic train/test splits. Assignment depends only on keys, never on partitioning or task retries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadvalue.functions.numbers import seeded_hash, seeded_fraction, seeded_integer
from leadvalue.operators.ordering import top_n_condition, number_rows

SPLIT = "split"
TRAIN = "train"
TEST = "test"

# The maximum number of hex digits of a hash that fit in a signed 64-bit integer.
_SHUFFLE_DIGITS = 15


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col(SPLIT) == split)


def holdout_count(n_rows: int, test_fraction: float) -> int:
    """Compute ``ceil(n_rows * test_fraction)`` exactly; in floating point, 7% of 100 would round up to 8."""
    return math.ceil(n_rows * Fraction(str(test_fraction)))


def hash_split(key: Column, test_fraction: float, seed: int) -> Column:
    """Hold out about ``test_fraction`` of the rows. Assignments are stable when rows are added or removed."""
    return _split_name(seeded_fraction(key, seed) < test_fraction)


def exact_random_split(
    df: DataFrame, key: Column, test_fraction: float, seed: int
) -> Column:
    """Hold out exactly ``test_fraction`` of the rows, rounded up, chosen by a hash of their unique key."""
    sort_keys = [
        seeded_integer(key, seed, _SHUFFLE_DIGITS),
        seeded_hash(key, seed),
        key,
    ]
    is_test = top_n_condition(
        df,
        sort_keys,
        lambda n_rows: holdout_count(n_rows, test_fraction),
        (0, 16**_SHUFFLE_DIGITS - 1),
    )
    return _split_name(is_test)


def tail_split(df: DataFrame, key: Column, test_fraction: float) -> Column:
    """Hold out exactly ``test_fraction`` of the rows, rounded up, taking the highest unique integer keys."""
    return _split_name(
        ~top_n_condition(
            df, [key], lambda n_rows: n_rows - holdout_count(n_rows, test_fraction)
        )
    )


def split_in_order(
    df: DataFrame, order_by: Sequence[Column | str], test_fraction: float
) -> DataFrame:
    """Add ``seq_no``, the row number in the total order ``order_by``, and hold out the last ``test_fraction``."""
    numbered, n_rows = number_rows(df, order_by, "seq_no")
    return numbered.withColumn(
        SPLIT,
        _split_name(F.col("seq_no") > n_rows - holdout_count(n_rows, test_fraction)),
    )


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)
