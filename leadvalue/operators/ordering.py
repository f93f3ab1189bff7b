"""Exact ranks, medians and cutoffs, without sorting a table or a group in a single task.

A window over a whole table or a large group runs in a single task. These operators instead range-partition the
rows into slices of similar size, process each slice independently, and add an offset for the preceding slices.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadvalue.operators.joins import look_up
from leadvalue.storage import cut_lineage, store_lookup

_SLICE = "_slice"
# monotonically_increasing_id() stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1
_HISTOGRAM_BITS = 12
_SLICES_PER_PARTITION = 4


def top_n_rows(
    df: DataFrame, ascending_keys: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows with a leading 1-based rank column. Each task emits at most ``n`` rows."""
    entry = F.struct(*ascending_keys, F.struct("*").alias("row"))
    sorted_df = (
        df.orderBy(*ascending_keys)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return sorted_df.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias(output_col), "col.row.*"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number in the given order; return the DataFrame and its row count.

    Requires one shuffle and collects only the partition sizes. ``order_by`` must uniquely identify each row.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indices = {
        _SLICE: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
    }
    # Range partition boundaries are sampled and would change if the DataFrame were recomputed.
    indexed_df = cut_lineage(sorted_df.withColumns(indices))
    partition_sizes = dict(indexed_df.groupBy(_SLICE).count().collect())
    numbered_df = indexed_df.withColumn(
        output_col, _slice_offset(partition_sizes) + F.col(output_col) + 1
    )
    return numbered_df.drop(_SLICE), sum(partition_sizes.values())


def add_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``value`` over all preceding rows. ``order_by`` must uniquely identify each row.

    Each range partition is summed independently, and only one total per partition is collected.
    """
    sliced_df = cut_lineage(
        df.repartitionByRange(*order_by).withColumn(_SLICE, F.spark_partition_id())
    )
    totals = dict(sliced_df.groupBy(_SLICE).agg(F.sum(value)).collect())
    window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumsum = _slice_offset(totals) + F.sum(value).over(window) - value
    return (
        sliced_df.repartitionById(max(totals, default=0) + 1, _SLICE)
        .withColumn(output_col, cumsum)
        .drop(_SLICE)
    )


def number_rows_by_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. Large groups are distributed across multiple tasks."""
    numbered_df, _ = number_rows(df, [*group_by, *order_by], output_col)
    group_starts = store_lookup(
        numbered_df.groupBy(*group_by).agg(F.min(output_col).alias("_start"))
    )
    joined_df = look_up(
        numbered_df,
        group_starts,
        group_by,
        how="inner",
        usually_small=True,
        nulls_match=True,
    )
    return joined_df.withColumn(
        output_col, F.col(output_col) - F.col("_start") + 1
    ).drop("_start")


def add_ntile(
    df: DataFrame, order_by: Sequence[Column | str], n_buckets: int, output_col: str
) -> DataFrame:
    """Split the ordered rows into ``n_buckets`` whose sizes differ by at most one; add the 1-based bucket number."""
    numbered_df, n_rows = number_rows(df, order_by, output_col)
    return numbered_df.withColumn(
        output_col,
        F.expr(f"int(({output_col} - 1) * {n_buckets} DIV {max(n_rows, 1)}) + 1"),
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute the median of each group's non-null values, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This instead counts each
    group's values per slice and sorts only the slices that contain a middle value. ``df`` is scanned three times.
    """
    sliced_df = _slice_values(
        df.select(*group_by, value.cast("double").alias("_value")).dropna(
            subset="_value"
        )
    )
    slice_counts = sliced_df.groupBy(*group_by, _SLICE).count()
    totals = {
        "_total": F.sum("count").over(Window.partitionBy(*group_by)),
        "_before": F.lit(0),
    }
    median_slices = store_lookup(
        _filter_median_entries(slice_counts.withColumns(totals), group_by, _SLICE)
    )

    join_keys = [*group_by, _SLICE]
    candidates = look_up(
        sliced_df,
        median_slices,
        join_keys,
        how="inner",
        usually_small=True,
        nulls_match=True,
    )
    middle_values = _filter_median_entries(
        candidates.groupBy(*candidates.columns).count(), join_keys, "_value"
    )
    return middle_values.groupBy(*group_by).agg(F.avg("_value").alias(output_col))


def top_n_condition(
    df: DataFrame,
    order_by: Sequence[Column],
    limit_fn: Callable[[int], int],
    leading_range: tuple[int, int] | None = None,
) -> Column:
    """Build a filter condition that matches exactly the first ``limit_fn(n)`` of the ``n`` rows.

    The cutoff row is found by iteratively refining a histogram of the leading sort key, which takes a few
    scans of the key columns and shuffles no input rows. The keys must be non-null and uniquely identify a row,
    and the leading key must be an integer with few ties, such as an id or a hash.

    Args:
        leading_range: Lower and upper bounds of the leading key, to avoid computing them from the data.
    """
    key_names = [f"key_{index}" for index in range(len(order_by))]
    aliased_keys = [key.alias(name) for key, name in zip(order_by, key_names)]
    keys_df = df.select(*aliased_keys)
    leading_key = F.col(key_names[0]).cast("bigint")
    range_aggs = [F.min(leading_key), F.max(leading_key), F.count("*")]
    low, high, count = (
        (*leading_range, df.count())
        if leading_range
        else keys_df.agg(*range_aggs).first()
    )
    cutoff_rank = limit_fn(count)
    if cutoff_rank <= 0 or cutoff_rank >= count:
        return F.lit(cutoff_rank > 0)

    candidates = keys_df
    while count > 2**_HISTOGRAM_BITS and low < high:
        bucket = F.shiftright(
            leading_key, max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        )
        for bucket_id, low, high, count in sorted(
            candidates.groupBy(bucket).agg(*range_aggs).collect()
        ):
            if cutoff_rank <= count:
                break
            cutoff_rank -= count
        candidates = keys_df.filter(bucket == bucket_id)

    cutoff_row = candidates.orderBy(*key_names).offset(cutoff_rank - 1).first()
    cutoff = (
        F.lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(cutoff_row, keys_df.schema)
    )
    return F.struct(*aliased_keys) <= F.struct(*cutoff)


def _slice_offset(totals: Mapping[int, int]) -> Column:
    offsets = itertools.accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(_SLICE)
    ]


def _slice_values(df: DataFrame) -> DataFrame:
    """Bucketize ``_value`` at approximate quantiles, so that each slice is smaller than a shuffle partition."""
    n_slices = _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probabilities = ", ".join(f"{i / n_slices!r}D" for i in range(1, n_slices))
    (quantiles,) = df.selectExpr(
        f"percentile_approx(_value, array({probabilities}), {4 * n_slices})"
    ).first()
    bounds = sorted({-math.inf, 0.0, *(quantiles or ()), math.inf})
    return Bucketizer(splits=bounds, inputCol="_value", outputCol=_SLICE).transform(df)


def _filter_median_entries(
    counts_df: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the entries that contain a middle row out of ``_total``, adding preceding counts to ``_before``."""
    window = (
        Window.partitionBy(*group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = counts_df.withColumn(
        "_before", F.col("_before") + F.sum("count").over(window) - F.col("count")
    )
    return cumulative_df.filter(
        "2 * _before <= _total AND 2 * (_before + count) >= _total"
    ).drop("count")
