"""Type inference and casting for tables read as strings, such as CSV files and worksheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadvalue.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from leadvalue.operators.columns import apply_sql_template, quote, string_array_sql
from leadvalue.operators.profile import COLUMN_NAME, name_at

# Common missing-value tokens in exports. "None" is excluded because it is a ZIP placeholder that must be preserved.
NULL_TOKENS = ("", "N/A", "n/a", "NA", "#N/A", "<NA>", "NULL", "null", "NaN", "nan")

# Ordered from narrowest to widest; a column gets the widest type that any of its values requires.
_TYPES = ("bigint", "double", "string")


def nullify_missing_values(
    df: DataFrame, exclude_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace values that exactly match one of ``NULL_TOKENS`` with null, except in ``exclude_cols``."""
    target_cols = [name for name in df.columns if name not in exclude_cols]
    return df.withColumns(
        apply_sql_template(
            target_cols,
            f"IF(array_contains({string_array_sql(NULL_TOKENS)}, {{0}}), NULL, {{0}})",
        )
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer each column's type from all of its non-null values, defaulting to ``double`` if there are none."""
    value = F.col("field")
    type_rank = (
        F.when(
            ~value.contains(".")
            & value.rlike(INTEGER_PATTERN)
            & value.try_cast("bigint").isNotNull(),
            0,
        )
        .when(value.rlike(DECIMAL_PATTERN), 1)
        .when(value.isNotNull(), 2)
    )
    exploded_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quote, df.columns))})) AS (position, field)"
    )
    all_positions_df = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id)", "NULL", "false"
    )
    return (
        exploded_df.select(
            "position", type_rank.alias("width"), value.isNull().alias("is_missing")
        )
        .union(all_positions_df)
        .groupBy("position")
        .agg(
            F.coalesce(name_at(F.max("width"), _TYPES), F.lit("double")).alias(
                "inferred_type"
            ),
            F.count_if("is_missing").alias("n_missing"),
            F.count("width").alias("n_present"),
        )
        .select(
            name_at(F.col("position"), df.columns).alias(COLUMN_NAME),
            (F.col("position") + 1).alias("column_no"),
            "inferred_type",
            "n_missing",
            "n_present",
        )
    )


def apply_types(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Cast columns to their types in ``schema``, matching by name, and infer the types of the rest.

    A value that cannot be cast to its declared type fails the job.
    """
    declared_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema or ()
    }
    column_types = {
        name: declared_types[name.lower()]
        for name in df.columns
        if name.lower() in declared_types
    }
    if len(column_types) < len(df.columns):
        column_types |= dict(
            infer_types(df.drop(*column_types))
            .select(COLUMN_NAME, "inferred_type")
            .collect()
        )
    return df.selectExpr(
        *(
            f"CAST({quote(name)} AS {column_types[name]}) AS {quote(name)}"
            for name in df.columns
        )
    )
