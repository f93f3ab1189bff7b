"""Load and clean the label file, which contains lifetime values calculated after the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions.numbers import parse_currency
from leadvalue.operators.collapse import deduplicate_keep_last
from leadvalue.operators.columns import (
    column,
    numeric_columns,
    find_single_column,
    prefix_columns,
)
from leadvalue.plans.families import POST_SALE
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources
from leadvalue.sources.schemas import LABEL

LABEL_ROW = f"{POST_SALE}row_no"
LABELLED_APPLICATION = f"{POST_SALE}application_id"


def clean_labels(labels: DataFrame) -> DataFrame:
    """Parse amounts, deduplicate rows (keeping the last) and prefix the columns. Supports streaming input.

    Amounts are parsed first, so ``$1,234.50`` and ``1234.5`` count as duplicates. Distinct labels for the same
    application are all retained.
    """
    ltv_col = find_single_column(labels, LABEL)
    amount = (
        column(ltv_col).cast("double")
        if ltv_col in numeric_columns(labels)
        else parse_currency(column(ltv_col))
    )
    return prefix_columns(
        deduplicate_keep_last(labels.withColumn(ltv_col, amount), "row_no"), POST_SALE
    )


def build_amounts(sources: Sources) -> DataFrame:
    """Return the ``application_id`` and ``ltv`` of each cleaned label row."""
    labels = clean_labels(sources.ltv_labels)
    amount = column(find_single_column(labels, LABEL))
    return labels.select(
        F.col(LABELLED_APPLICATION).alias("application_id"), amount.alias(LABEL)
    )


def label_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the label file, parse its currency strings and deduplicate its rows."""
    return clean_labels(Sources.from_folder(spark, data_dir, settings).ltv_labels)
