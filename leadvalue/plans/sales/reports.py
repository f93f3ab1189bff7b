"""Reports on the priced sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions.dates import age_band
from leadvalue.operators.ordering import top_n_rows
from leadvalue.plans.sales.pricing import (
    build_flat_priced_sales,
    build_rate_card,
    build_state_priced_sales,
    price_by_state,
)
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources
from leadvalue.sources.schemas import LABEL

PREVIEW_ROWS = 5


def monthly_totals(priced_df: DataFrame) -> DataFrame:
    """Aggregate sales counts and total LTV by carrier and submission month. Supports streaming DataFrames."""
    month = F.trunc("submitted_date", "month").alias("submitted_month")
    return priced_df.groupBy(F.col("carrier_hc").alias("carrier"), month).agg(
        F.count("*").alias("n_sales"),
        F.count(LABEL).alias("n_priced"),
        F.sum(LABEL).alias("total_ltv"),
    )


def ltv_by_carrier_and_age(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sales counts and LTV by carrier and age band."""
    priced_df = build_state_priced_sales(Sources.from_folder(spark, data_dir, settings))
    return priced_df.groupBy(
        F.col("carrier_hc").alias("carrier"), age_band(F.col("age")).alias("age_range")
    ).agg(
        F.count("*").alias("n_sales"),
        F.count_if(F.col("rate_source") == "state").alias("n_state_rate"),
        F.count(LABEL).alias("n_priced"),
        F.sum(LABEL).alias("total_ltv"),
        F.avg(LABEL).alias("mean_ltv"),
    )


def rate_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count sales by carrier, state and rate source, attributing unpriced sales to the first applicable cause."""
    priced_df = build_state_priced_sales(Sources.from_folder(spark, data_dir, settings))
    has_rates = F.col("rate_source") != "none"
    has_duration = F.isnotnull("duration_in_months")
    group_cols = [
        F.col("carrier_hc").alias("carrier"),
        F.upper("state").alias("state"),
        "rate_source",
    ]
    return priced_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_sales"),
        F.count(LABEL).alias("n_priced"),
        F.count_if(~has_rates).alias("n_no_rate_row"),
        F.count_if(has_rates & ~has_duration).alias("n_no_duration"),
        F.count_if(has_rates & has_duration & F.isnull(LABEL)).alias("n_null_rate"),
    )


def flat_versus_state_pricing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare flat and state-based LTV by carrier and customer type, for sales priced under both schedules."""
    sources = Sources.from_folder(spark, data_dir, settings)
    flat_df = build_flat_priced_sales(sources).withColumnRenamed(LABEL, "flat_value")
    priced_df = price_by_state(
        flat_df, build_rate_card(sources.commission_rates)
    ).dropna(subset=["flat_value", LABEL])
    abs_diff = F.abs(F.col("flat_value") - F.col(LABEL))
    return priced_df.groupBy(F.col("carrier_hc").alias("carrier"), "customer_type").agg(
        F.count("*").alias("n_sales"),
        F.sum("flat_value").alias("total_flat"),
        F.sum(LABEL).alias("total_by_state"),
        F.avg(abs_diff).alias("mean_abs_gap"),
        F.max(abs_diff).alias("max_abs_gap"),
    )


def preview_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first five flat-priced sales by ``sale_id``, as a sanity check on a new sales file."""
    priced_df = build_flat_priced_sales(Sources.from_folder(spark, data_dir, settings))
    preview_df = priced_df.selectExpr("sale_id", "carrier_hc AS carrier", LABEL)
    return top_n_rows(preview_df, [F.col("sale_id")], PREVIEW_ROWS, "seq_no")
