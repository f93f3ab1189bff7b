"""Categorical encoders: ordinal, one-hot and smoothed target encoding.

Fitted mappings stay in a DataFrame and are applied with a join, so column cardinality is unbounded. All
columns share one lookup table, so Spark broadcasts or shuffles it only once.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.operators.columns import column, numeric_columns, quote
from leadvalue.operators.joins import look_up
from leadvalue.operators.ordering import number_rows
from leadvalue.storage import store_lookup

NUM_FOLDS = 5


@dataclass(frozen=True)
class Levels:
    """A vocabulary of each column's distinct non-null values, indexed consecutively from 0 across columns.

    Strings are ordered by code point and numbers by value.

    Attributes:
        table: Lookup table of ``level_key``, the column's ``position``, ``level`` as a string, and ``index``.
        sizes: The cardinality of each column, in column order.
    """

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, rows: DataFrame, names: Sequence[str]) -> Levels:
        """Build the vocabulary of the named columns."""
        distinct_levels = _stack_levels(rows, names).dropna(subset="level").distinct()
        numbered_df, _ = number_rows(
            distinct_levels, ["position", "number", "level"], "index"
        )
        table = _store_levels(numbered_df, "int(index - 1) AS index")
        sizes = dict(table.groupBy("position").count().collect())
        return cls(
            table, {name: sizes.get(position, 0) for position, name in enumerate(names)}
        )

    def add_codes(self, rows: DataFrame) -> DataFrame:
        """Add a 0-based ordinal ``<name>_code`` per column. Null and unseen values map to the column's cardinality."""
        offsets = itertools.accumulate(self.sizes.values(), initial=0)
        joined_df, index_cols = _look_up_levels(
            rows, list(self.sizes), self.table, "index"
        )
        codes = {
            f"{name}_code": F.expr(f"coalesce({index_col} - {offset}, {size})")
            for (name, size), offset, index_col in zip(
                self.sizes.items(), offsets, index_cols
            )
        }
        return joined_df.withColumns(codes).drop(*index_cols)

    def add_indicators(self, rows: DataFrame) -> DataFrame:
        """Add a sparse one-hot encoding: size ``n_indicators``, active indices ``ones``, and their ``one_names``."""
        joined_df, index_cols = _look_up_levels(
            rows, list(self.sizes), self.table, "index"
        )
        feature_names = (
            F.when(
                F.col(index_col).isNotNull(),
                F.concat(F.lit(f"{name}_"), column(name).cast("string")),
            )
            for name, index_col in zip(self.sizes, index_cols)
        )
        indicators = {
            "n_indicators": F.lit(sum(self.sizes.values())),
            "ones": F.array_compact(F.array(*index_cols)),
            "one_names": F.array_compact(F.array(*feature_names)),
        }
        return joined_df.withColumns(indicators).drop(*index_cols)


@dataclass(frozen=True)
class TargetEncoding:
    """Encodes a category as the mean label of its level, smoothed towards the global mean.

    Training rows use out-of-fold statistics to prevent target leakage; all other rows use
    statistics from every fold (Micci-Barreca 2001). Null is treated as its own level.

    Attributes:
        table: Lookup table of ``level_key``, ``position``, ``level``, and ``pools``: the level's row count ``n``
            and label sum ``total`` with each fold held out in turn, then over all folds.
        sizes: The cardinality of each column, in column order.
        n_rows: The number of training rows.
        pool_means: The global mean label for each entry of ``pools``; None for an empty pool.
        smoothing: The weight of the global mean, as an equivalent number of rows.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    n_rows: int
    pool_means: Sequence[float | None]
    smoothing: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        names: Sequence[str],
        label_col: str,
        fold_col: str,
        smoothing: float = 10.0,
    ) -> TargetEncoding:
        """Fit on labelled training rows, where ``fold_col`` ranges from 0 to ``NUM_FOLDS - 1``."""
        fold_aggs = [
            F.expr(aggregate)
            for fold in range(NUM_FOLDS)
            for aggregate in (
                f"count_if({quote(fold_col)} = {fold}) AS n_{fold}",
                f"sum(IF({quote(fold_col)} = {fold}, {quote(label_col)}, 0D)) AS total_{fold}",
            )
        ]
        levels = (
            _stack_levels(rows, names, [label_col, fold_col])
            .groupBy("position", "level")
            .agg(*fold_aggs)
        )
        table = _store_levels(
            levels,
            f"array({', '.join(map(_out_of_fold_sum_sql, range(NUM_FOLDS + 1)))}) AS pools",
        )

        means = (
            f"try_divide(sum(pools[{pool}].total), sum(pools[{pool}].n))"
            for pool in range(NUM_FOLDS + 1)
        )
        aggs = [
            "count(*) AS size",
            f"sum(pools[{NUM_FOLDS}].n) AS n_rows",
            f"array({', '.join(means)}) AS means",
        ]
        column_stats = sorted(
            table.groupBy("position").agg(*map(F.expr, aggs)).collect()
        )
        if not column_stats:
            return cls(
                table, dict.fromkeys(names, 0), 0, [None] * (NUM_FOLDS + 1), smoothing
            )
        sizes = {name: stats.size for name, stats in zip(names, column_stats)}
        return cls(
            table, sizes, column_stats[0].n_rows, column_stats[0].means, smoothing
        )

    def commonest_levels(
        self, names: Sequence[str], top_n: int
    ) -> dict[str, list[str]]:
        """Collect each named column's ``top_n`` most frequent non-null levels, sorted; ties are broken by level."""
        name_by_position = {
            position: name for position, name in enumerate(self.sizes) if name in names
        }
        rank = F.expr(
            f"row_number() OVER (PARTITION BY position ORDER BY pools[{NUM_FOLDS}].n DESC, level)"
        )
        levels_df = self.table.filter(
            F.col("position").isin(list(name_by_position))
        ).dropna(subset="level")
        levels_df = (
            levels_df.withColumn("place", rank)
            .filter(F.col("place") <= top_n)
            .select("position", "level")
        )
        levels: dict[str, list[str]] = {name: [] for name in name_by_position.values()}
        for position, level in sorted(levels_df.collect()):
            levels[name_by_position[position]].append(level)
        return levels

    def look_up(self, rows: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
        """Join the level statistics required by ``n_seen`` and ``encoded``, for all columns not in ``skip``."""
        return _look_up_levels(rows, list(self.sizes), self.table, "pools", skip)[0]

    def n_seen(self, name: str, fold_col: str | None = None) -> str:
        """Build SQL for the out-of-fold count of a row's level. Without ``fold_col``, count over all folds."""
        return self._figure(name, fold_col, "n")

    def encoded(
        self, name: str, fold_col: str | None = None, shared_prior: bool = False
    ) -> str:
        """Build SQL for the smoothed mean label of a row's level in its pool of folds; null if the pool is empty.

        With ``shared_prior``, every pool uses the mean of all folds as its prior. Otherwise rare levels leak
        the row's fold, which a tree can exploit.
        """
        priors = (
            "double(NULL)" if mean is None else f"{mean * self.smoothing!r}D"
            for mean in self.pool_means
        )
        prior = f"array({', '.join(priors)})[{_pool_index_sql(None if shared_prior else fold_col)}]"
        return f"({self._figure(name, fold_col, 'total')} + {prior}) / ({self.n_seen(name, fold_col)} + {self.smoothing!r}D)"

    def _figure(self, name: str, fold_col: str | None, statistic: str) -> str:
        return f"coalesce(_pools_{list(self.sizes).index(name)}[{_pool_index_sql(fold_col)}].{statistic}, 0)"


def _pool_index_sql(fold_col: str | None) -> str:
    return f"coalesce({quote(fold_col)}, {NUM_FOLDS})" if fold_col else str(NUM_FOLDS)


def _out_of_fold_sum_sql(left_out: int) -> str:
    """Build SQL summing all folds but ``left_out``. Subtracting it from the total would retain its rounding error."""
    other_folds = [fold for fold in range(NUM_FOLDS) if fold != left_out]
    count, total = (
        " + ".join(f"{statistic}_{fold}" for fold in other_folds)
        for statistic in ("n", "total")
    )
    return f"struct({count} AS n, {total} AS total)"


def _level_strings_sql(rows: DataFrame, names: Sequence[str]) -> list[str]:
    """Build SQL that casts each column to string; adding 0 to numeric columns normalizes -0.0 to 0.0."""
    numeric_cols = set(numeric_columns(rows))
    return [
        f"CAST({quote(name)}{' + 0' if name in numeric_cols else ''} AS STRING)"
        for name in names
    ]


def _level_key_sql(position: int | str, level_sql: str) -> str:
    """Build SQL for a join key that is unique across columns and non-null even when the level is null."""
    return f"concat_ws(':', CAST({position} AS STRING), {level_sql})"


def _stack_levels(
    rows: DataFrame, names: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    numeric_cols = set(numeric_columns(rows))
    structs = (
        f"struct({position}, {level_sql}, CAST({quote(name) if name in numeric_cols else 'NULL'} AS DOUBLE))"
        for position, (name, level_sql) in enumerate(
            zip(names, _level_strings_sql(rows, names))
        )
    )
    return rows.selectExpr(
        *map(quote, keep_cols),
        f"inline(array({', '.join(structs)})) AS (position, level, number)",
    )


def _store_levels(levels: DataFrame, value_sql: str) -> DataFrame:
    key_sql = f"{_level_key_sql('position', 'level')} AS level_key"
    return store_lookup(levels.selectExpr(key_sql, "position", "level", value_sql))


def _look_up_levels(
    rows: DataFrame,
    names: Sequence[str],
    table: DataFrame,
    value_col: str,
    skip: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Look up ``value_col`` for each column's level; return the joined DataFrame and the added column names."""
    level_exprs = _level_strings_sql(rows, names)
    positions = [position for position, name in enumerate(names) if name not in skip]
    keys, output_cols = (
        [f"_{prefix}_{position}" for position in positions]
        for prefix in ("level_key", value_col)
    )
    rows = rows.selectExpr(
        "*",
        *(
            f"{_level_key_sql(i, level_exprs[i])} AS {key}"
            for i, key in zip(positions, keys)
        ),
    )
    for key, name in zip(keys, output_cols):
        lookup_df = table.selectExpr("level_key", f"{value_col} AS {name}")
        rows = look_up(rows, lookup_df, {key: "level_key"}, usually_small=True)
    return rows.drop(*keys), output_cols
