"""Column-level statistics. Each is computed in a single table scan, regardless of the number of columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField

from leadvalue.operators.alignment import union_all
from leadvalue.operators.columns import quote, string_array_sql
from leadvalue.operators.ordering import number_rows_by_group

COLUMN_NAME = "column_name"


def name_at(position: Column, names: Sequence[str]) -> Column:
    """Return the name at a zero-based position. Grouping by position is cheaper than grouping by name."""
    return F.expr(string_array_sql(names))[position]


def describe_numbers(
    rows: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, population standard deviation, min and max, one row per group and numeric column."""
    is_constant = F.min("value") == F.max("value")
    return _with_column_names(
        _stack(rows, columns, "DOUBLE", group_cols)
        .groupBy(*group_cols, "position")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_present"),
            F.avg("value").alias("mean_value"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_pop("value"))
            .alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        ),
        columns,
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value in the given columns and rank the values by frequency within each column."""
    counts = (
        _stack(rows, columns, "STRING")
        .dropna(subset="value")
        .groupBy("position", "value")
        .count()
    )
    ranked = number_rows_by_group(
        counts, ["position"], [F.desc("count"), "value"], "rank_no"
    )
    return _with_column_names(ranked, columns).selectExpr(
        COLUMN_NAME, "value AS category", "count AS n_rows", "rank_no"
    )


def cardinalities(rows: DataFrame) -> DataFrame:
    """Compute exact non-null and distinct counts for every column.

    Columns of the same type are unpivoted into a shared ``slot_*`` column, which avoids casting values
    to strings and keeps the shuffled rows narrow.
    """
    distinct_types = list(dict.fromkeys(data_type for _, data_type in rows.dtypes))
    column_exprs = [
        {
            "is_present": f"{quote(name)} IS NOT NULL",
            **{
                f"slot_{slot}": (
                    quote(name)
                    if slot_type == data_type
                    else f"CAST(NULL AS {slot_type})"
                )
                for slot, slot_type in enumerate(distinct_types)
            },
        }
        for name, data_type in rows.dtypes
    ]
    non_null = _stack_cells(rows, column_exprs).filter("is_present")
    counts = non_null.groupBy(*non_null.columns).count().select("position", "count")
    totals = (
        counts.union(_all_column_positions(rows).withColumn("count", F.lit(0)))
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_present"),
            F.count_if(F.col("count") > 0).alias("n_distinct"),
        )
    )
    return _with_column_names(totals, rows.columns)


def approximate_cardinalities(rows: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate ``cardinalities`` with HyperLogLog sketches, without shuffling the input rows.

    The relative standard error is about ``1.04 / sqrt(2 ** precision)``, 0.8% by default.
    """
    hashed = rows.selectExpr(
        *(
            f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in map(quote, rows.columns)
        )
    )
    agg_exprs = [
        {
            "n_present": f"count({name})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({name}, {precision}))",
        }
        for name in map(quote, rows.columns)
    ]
    return _aggregate_per_column(hashed, agg_exprs)


def null_counts(rows: DataFrame) -> DataFrame:
    """Count the nulls in every column."""
    return _aggregate_per_column(
        rows, [{"n_null": f"count(*) - count({quote(name)})"} for name in rows.columns]
    )


def profile_constant_columns(rows: DataFrame) -> DataFrame:
    """Count the nulls in every column and flag columns with at most one distinct value.

    Null is treated as 0 in numeric columns, false in boolean columns and a distinct value otherwise. Values
    are compared by 64-bit hash, because min and max on a string column would require a sort-based aggregation.
    """
    column_exprs = [
        {
            "is_null": f"{quote(field.name)} IS NULL",
            "digest": f"xxhash64({_null_as_zero(field)})",
        }
        for field in rows.schema
    ]
    grouped = (
        _stack_cells(rows, column_exprs)
        .unionByName(_all_column_positions(rows), allowMissingColumns=True)
        .groupBy("position")
    )
    is_constant = F.min("digest").eqNullSafe(F.max("digest")).alias("is_constant")
    return _with_column_names(
        grouped.agg(F.count_if("is_null").alias("n_null"), is_constant), rows.columns
    )


def non_constant_columns(rows: DataFrame) -> list[str]:
    """Return the columns that ``profile_constant_columns`` does not flag as constant, in schema order."""
    constant_cols = {
        row[COLUMN_NAME]
        for row in profile_constant_columns(rows).filter("is_constant").collect()
    }
    return [name for name in rows.columns if name not in constant_cols]


def frequent_values(rows: DataFrame, column: str, min_support: float) -> DataFrame:
    """Use a top-k sketch to find values that make up at least ``min_support`` of a column's non-null rows.

    The sketch is sized to keep the error below a tenth of ``min_support``. There are no false negatives,
    and no value below half that fraction is reported.
    """
    threshold = 0.75 * min_support
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(50 / min_support)
    key = f"CAST({quote(column)} AS STRING)"
    return (
        rows.filter(f"{quote(column)} IS NOT NULL")
        .selectExpr(
            "count(*) AS n_present",
            f"approx_top_k({key}, {top_k}, {max_items_tracked}) AS top",
        )
        .selectExpr("n_present", "inline(top) AS (key_value, approx_rows)")
        .filter(F.col("approx_rows") >= F.col("n_present") * threshold)
        .select("key_value", "n_present", "approx_rows")
    )


def bin_number(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return a non-null value's equal-width bin index between ``low`` and ``high``; the last bin includes ``high``."""
    bin_index = F.least(F.floor((value - low) * bins / (high - low)), F.lit(bins - 1))
    return F.when(high > low, bin_index).otherwise(0).cast("int")


def histogram(rows: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Count non-null values in equal-width bins, including empty bins. Return no rows if there are no values."""
    values = rows.selectExpr(f"CAST({quote(column)} AS DOUBLE) AS value").dropna()
    bounds = values.agg(F.min("value"), F.max("value")).first()
    low, high = (F.lit(bound).cast("double") for bound in bounds)
    bin_index = F.col("bin_no")
    binned = values.select(
        bin_number(F.col("value"), low, high, bins).alias("bin_no"),
        F.lit(1).alias("rows"),
    )
    all_bins = (
        rows.sparkSession.range(0, bins, 1, 1)
        .selectExpr("int(id)", "0")
        .filter(low.isNotNull())
    )
    return (
        binned.union(all_bins)
        .groupBy(bin_index)
        .agg(F.sum("rows").alias("n_rows"))
        .select(
            bin_index,
            (low + bin_index * (high - low) / bins).alias("bin_low"),
            (low + (bin_index + 1) * (high - low) / bins).alias("bin_high"),
            "n_rows",
        )
    )


def table_shapes(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the row and column counts of each table, with the table name in ``name_col``."""
    return union_all(
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias(name_col),
            "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
        )
        for name, df in tables.items()
    )


def _stack(
    rows: DataFrame, columns: Sequence[str], data_type: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns into ``position`` and ``value`` rows, keeping ``id_cols``."""
    casts_sql = ", ".join(f"CAST({quote(name)} AS {data_type})" for name in columns)
    explode_sql = f"posexplode(CAST(array({casts_sql}) AS ARRAY<{data_type}>)) AS (position, value)"
    return rows.selectExpr(*map(quote, id_cols), explode_sql)


def _stack_cells(
    rows: DataFrame, column_exprs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Unpivot to one row per cell, with the column's ``position`` and its SQL fields from ``column_exprs``."""
    structs = [
        {"position": str(position), **fields}
        for position, fields in enumerate(column_exprs)
    ]
    return rows.select(F.inline(_array_of_structs(structs)))


def _all_column_positions(rows: DataFrame) -> DataFrame:
    """Return one row per column position, so that results list every column even for an empty table."""
    return rows.sparkSession.range(0, len(rows.columns), 1, 1).selectExpr(
        "int(id) AS position"
    )


def _with_column_names(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    named = rows.withColumn("position", name_at(F.col("position"), columns))
    return named.withColumnRenamed("position", COLUMN_NAME)


def _aggregate_per_column(
    rows: DataFrame, agg_exprs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Evaluate SQL aggregates in one pass. ``agg_exprs`` maps by position to the leading columns of ``rows``."""
    aggregated = rows.agg(_array_of_structs(agg_exprs).alias("figures"))
    exploded = aggregated.selectExpr(
        "posexplode(figures) AS (position, figure)"
    ).select("position", "figure.*")
    return _with_column_names(exploded, rows.columns)


def _array_of_structs(structs: Sequence[Mapping[str, str]]) -> Column:
    field_lists = (
        ", ".join(f"{sql} AS {name}" for name, sql in struct.items())
        for struct in structs
    )
    return F.expr(f"array({', '.join(f'struct({fields})' for fields in field_lists)})")


def _null_as_zero(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return f"coalesce({quote(field.name)}, 0)"
    if isinstance(field.dataType, BooleanType):
        return f"coalesce({quote(field.name)}, false)"
    return quote(field.name)
