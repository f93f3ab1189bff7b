"""Reports on the real labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions.dates import ENROLLMENT_PERIODS
from leadvalue.operators.columns import column, find_single_column
from leadvalue.operators.joins import look_up
from leadvalue.operators.ordering import exact_median
from leadvalue.operators.profile import histogram
from leadvalue.plans.families import POST_SALE
from leadvalue.plans.features.applications import (
    build_application_features,
    build_in_scope,
)
from leadvalue.plans.labels.label_file import (
    LABELLED_APPLICATION,
    build_amounts,
    clean_labels,
)
from leadvalue.plans.sales.preparation import normalize_carriers
from leadvalue.plans.sales.pricing import build_rate_card, price_by_state
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources
from leadvalue.sources.schemas import LABEL
from leadvalue.storage import cut_lineage


def label_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a histogram of the real lifetime values with 50 equal-width bins."""
    amounts = build_amounts(Sources.from_folder(spark, data_dir, settings))
    return histogram(cut_lineage(amounts.select(LABEL)), LABEL)


def label_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile labels with applications to find orphaned, missing and conflicting labels before training."""
    sources = Sources.from_folder(spark, data_dir, settings)
    labels = (
        build_amounts(sources)
        .dropna(subset="application_id")
        .withColumn("is_label", F.lit(True))
    )
    applications = build_in_scope(sources, settings).select(
        "application_id", F.lit(False).alias("is_label")
    )
    outcome = (
        F.when(F.col("is_orphan"), "orphan")
        .when(F.col("n_labels") == 0, "unlabelled")
        .when(F.col("min_ltv").isNull(), "no_amount")
        .when(F.col("min_ltv") != F.col("max_ltv"), "conflict")
        .otherwise("ok")
    )
    return (
        labels.unionByName(applications, allowMissingColumns=True)
        .groupBy("application_id")
        .agg(
            F.count_if("is_label").alias("n_labels"),
            F.min(LABEL).alias("min_ltv"),
            F.max(LABEL).alias("max_ltv"),
            F.bool_and("is_label").alias("is_orphan"),
        )
        .withColumn("outcome", outcome)
        .drop("is_orphan")
    )


def label_versus_commission(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare real labels with commissions from the synthetic pricing logic, to check if the two can be blended.

    Each label's predicted duration is used as the sale duration. Labels that cannot be priced are excluded.
    """
    sources = Sources.from_folder(spark, data_dir, settings)
    labels = clean_labels(sources.ltv_labels)
    labels = labels.select(
        F.col(LABELLED_APPLICATION).alias("application_id"),
        F.col(f"{POST_SALE}model_predicted_duration").alias("duration_in_months"),
        column(find_single_column(labels, LABEL)).alias("label"),
    )
    applications = build_application_features(sources, settings)
    buyers = applications.selectExpr(
        "application_id", "carrier", "carrier AS carrier_hc", "bk_state AS state", "age"
    )
    sales = normalize_carriers(
        look_up(labels, buyers, ["application_id"], how="inner"), sources
    )
    priced_sales = price_by_state(
        sales, build_rate_card(sources.commission_rates)
    ).dropna(subset=["label", LABEL])
    return priced_sales.groupBy("carrier").agg(
        F.count("*").alias("n_labels"),
        F.avg("label").alias("mean_label"),
        F.avg(LABEL).alias("mean_commission"),
        F.avg(F.abs(F.col("label") - F.col(LABEL))).alias("mean_abs_gap"),
    )


def add_lead_details(df: DataFrame, sources: Sources, salt_col: str) -> DataFrame:
    """Left join ``lead_source`` and ``lead_type`` on the lead ID, without filtering leads by product."""
    leads = sources.leads.select("leadid", "lead_source", "lead_type").distinct()
    return look_up(df, leads, {"lead_id": "leadid"}, scatter_by=salt_col)


def ltv_by_lead_source(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare mean and median lifetime value across lead sources and enrollment periods."""
    sources = Sources.from_folder(spark, data_dir, settings)
    period = F.coalesce(
        *(F.when(F.col(name) == 1, name) for name in ENROLLMENT_PERIODS), F.lit("none")
    )
    applications = add_lead_details(
        build_application_features(sources, settings), sources, "application_id"
    )
    applications = applications.select(
        "application_id", "lead_source", period.alias("enrollment_period")
    )
    amounts = build_amounts(sources).dropna(subset=LABEL)
    labelled_df = cut_lineage(
        look_up(amounts, applications, ["application_id"], how="inner")
    )

    group_cols = ["lead_source", "enrollment_period"]
    group_stats = labelled_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_labels"),
        F.count_distinct("application_id").alias("n_applications"),
        F.avg(LABEL).alias("mean_ltv"),
    )
    medians = exact_median(labelled_df, group_cols, F.col(LABEL), "median_ltv")
    return look_up(group_stats, medians, group_cols, nulls_match=True)
