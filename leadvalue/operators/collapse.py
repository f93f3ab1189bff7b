"""Deduplication of event feeds to one row per key.

Both operators are plain aggregations. Partial aggregation runs before the shuffle, so a hot key that
holds a third of a feed costs no more than any other. Both also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.operators.columns import quote, select_columns


def first_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    break_ties: bool = False,
    with_span: bool = False,
) -> DataFrame:
    """Return one row per key with the first non-null value of every other column.

    Values are selected per column, so an output row may combine several input rows. Rows with a null key are
    dropped, as are the ``order_by`` columns.

    Args:
        break_ties: Set this unless ``order_by`` is non-null and uniquely identifies a row. Nulls then
            sort last, and ties resolve to the smallest value. Without it, numeric columns ordered by
            a single id use hash aggregation instead of a sort.
        with_span: Also return the min and max of each ``order_by`` column as ``first_<name>`` and ``last_<name>``.
    """
    order_cols = [quote(name) for name in order_by]
    aggregates = []
    if with_span:
        for name in order_by:
            aggregates += [
                F.min(quote(name)).alias(f"first_{name}"),
                F.max(quote(name)).alias(f"last_{name}"),
            ]
    for value_col in (
        quote(name) for name in df.columns if name not in {*keys, *order_by}
    ):
        non_null_filter = f"FILTER (WHERE {value_col} IS NOT NULL)"
        if break_ties:
            nulls_last = ", ".join(
                f"{order_col} IS NULL, {order_col}" for order_col in order_cols
            )
            first_value_sql = f"(min(struct({nulls_last}, {value_col} AS _value)) {non_null_filter})._value"
        else:
            first_value_sql = (
                f"min_by({value_col}, ({', '.join(order_cols)})) {non_null_filter}"
            )
        aggregates.append(F.expr(f"{first_value_sql} AS {value_col}"))
    keys_not_null = " AND ".join(f"{quote(key)} IS NOT NULL" for key in keys)
    return df.filter(keys_not_null).groupBy(*map(quote, keys)).agg(*aggregates)


def deduplicate_keep_last(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its highest value. Nulls compare as equal."""
    dedup_cols = [quote(name) for name in df.columns if name != order_col]
    return select_columns(
        df.groupBy(*dedup_cols).agg(F.max(quote(order_col)).alias(order_col)),
        df.columns,
    )
