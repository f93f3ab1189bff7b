"""Joins against lookup tables with one row per key.

Code lists and fitted vocabularies are broadcast after a file size check. Spark picks the strategy for all other
joins. If a join key may be skewed, a salt is added as an extra key, which has two effects:

* Rows with a null key never match, so the salt spreads them across partitions instead of sending them to one task.
* Spark no longer treats an aggregated lookup table as partitioned by the join keys. Each side then gets its
  own shuffle, the only plan in which adaptive query execution (AQE) can split a hot key across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.operators.columns import quote
from leadvalue.operators.sizing import fits_broadcast

PREFILTER_BUCKETS = 2**21

# Join key names shared by both sides, or a mapping from left to right column names.
JoinKeys = Sequence[str] | Mapping[str, str]


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    *,
    how: str = "left",
    usually_small: bool = False,
    scatter_by: str | None = None,
    matched: str | None = None,
    nulls_match: bool = False,
    one_to_one: bool = False,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table`` and append the columns of the matching row.

    The lookup table's join keys are not appended. On a name collision, the column from ``rows`` is kept.

    Args:
        table: Lookup table with at most one row per key.
        how: ``"left"``, or ``"inner"`` to drop unmatched rows.
        usually_small: Broadcast the table if it passes ``fits_broadcast``; otherwise use a regular join.
        scatter_by: An id column of ``rows``, used as a salt to spread null-key rows across partitions.
        matched: Name of an extra boolean column that flags matched rows.
        nulls_match: Compare join keys with null-safe equality.
        one_to_one: ``rows`` also has one row per key, so there is no skew and the join needs no salt.
    """
    key_map = _normalize_join_keys(on)
    excluded_cols = {name.lower() for name in [*rows.columns, *key_map.values()]}
    value_cols = [
        quote(name) for name in table.columns if name.lower() not in excluded_cols
    ]
    if matched:
        value_cols.append(f"true AS {quote(matched)}")
    right_df = table.selectExpr(*_aliased_keys_sql(key_map), *value_cols)
    condition = _key_condition_sql(key_map, nulls_match)
    if usually_small and fits_broadcast(table):
        right_df = F.broadcast(right_df)
    elif not one_to_one:
        condition += (
            f" AND {_salt_condition_sql(key_map, None if nulls_match else scatter_by)}"
        )
    joined_df = rows.join(right_df, F.expr(condition), how).drop(
        *_key_aliases(key_map).values()
    )
    return (
        joined_df.withColumn(matched, F.isnotnull(quote(matched)))
        if matched
        else joined_df
    )


def semi_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Keep the rows whose join keys occur in ``other``; null keys never match."""
    key_map = _normalize_join_keys(on)
    condition = f"{_key_condition_sql(key_map, nulls_match=False)} AND {_salt_condition_sql(key_map, None)}"
    return rows.join(
        other.selectExpr(*_aliased_keys_sql(key_map)).distinct(),
        F.expr(condition),
        "left_semi",
    )


def anti_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Drop the rows whose join keys occur in ``other``, using null-safe equality. Assumes neither side is skewed."""
    key_map = _normalize_join_keys(on)
    return rows.join(
        other.selectExpr(*_aliased_keys_sql(key_map)),
        F.expr(_key_condition_sql(key_map, nulls_match=True)),
        "left_anti",
    )


def prefilter(rows: DataFrame, keys_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Filter a large table during its scan to approximately the keys in ``keys_df``, a stored or cached table.

    This is only an optimization for a later join on those keys. It broadcasts the set of hash buckets that contain
    a key, at most ``PREFILTER_BUCKETS``; the more buckets are occupied, the higher the false positive rate.
    """
    if fits_broadcast(rows):
        return rows

    def bucket_sql(names: Iterable[str]) -> str:
        return f"pmod(xxhash64({', '.join(f'string({quote(name)})' for name in names)}), {PREFILTER_BUCKETS})"

    key_map = _normalize_join_keys(on)
    buckets_df = keys_df.selectExpr(f"{bucket_sql(key_map.values())} AS _wanted_bucket")
    if keys_df.count() > PREFILTER_BUCKETS:
        buckets_df = buckets_df.distinct()
    return rows.join(
        F.broadcast(buckets_df),
        F.expr(f"{bucket_sql(key_map)} = _wanted_bucket"),
        "left_semi",
    )


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    return on if isinstance(on, Mapping) else {name: name for name in on}


def _key_aliases(key_map: Mapping[str, str]) -> dict[str, str]:
    """Return aliases for the right side's join keys that stay unambiguous, even in a self-join."""
    return {name: f"_join_key_{index}" for index, name in enumerate(key_map)}


def _aliased_keys_sql(key_map: Mapping[str, str]) -> list[str]:
    return [
        f"{quote(key_map[name])} AS {alias}"
        for name, alias in _key_aliases(key_map).items()
    ]


def _key_condition_sql(key_map: Mapping[str, str], nulls_match: bool) -> str:
    operator = "<=>" if nulls_match else "="
    return " AND ".join(
        f"{quote(name)} {operator} {alias}"
        for name, alias in _key_aliases(key_map).items()
    )


def _salt_condition_sql(key_map: Mapping[str, str], scatter_by: str | None) -> str:
    """Build the salt condition. Both salts are 0 for rows that can match; ``hash & 0`` prevents constant folding."""
    left_key, right_key = next(iter(_key_aliases(key_map).items()))
    left_salt = f"hash({quote(left_key)}) & 0"
    right_salt = f"hash({right_key}) & 0"
    if scatter_by:
        has_null_key = " OR ".join(f"{quote(name)} IS NULL" for name in key_map)
        left_salt = f"IF({has_null_key}, hash({quote(scatter_by)}), {left_salt})"
    return f"({left_salt}) = ({right_salt})"
