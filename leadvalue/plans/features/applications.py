"""Extract in-scope applications and derive the features that need no enrichment feed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions import dates, text
from leadvalue.operators.collapse import first_non_null
from leadvalue.operators.columns import select_columns
from leadvalue.operators.joins import look_up
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace

STAR_TABLES = ("applications", "policy_versions", "call_records", "dim_codes")

# Maps each dimension to the application's foreign key and the output column for its description.
_DIMENSIONS = {
    "product": ("sk_product", "bk_product_type"),
    "carrier": ("sk_carrier", "carrier"),
    "gender": ("sk_owner_gender", "bk_gender"),
    "state": ("sk_state", "bk_state"),
}

_EXTRACT_COLUMNS = (
    "application_id",
    "owner_email",
    "application_name",
    "policy_id",
    "owner_id",
    "owner_phone",
    "sk_submitted_date",
    "owner_name",
    "sk_date_of_birth",
    "app_zip_code",
    "pol_zip_code",
    "parent_application_id",
    "sk_referral_flag",
    "bk_product_type",
    "carrier",
    "bk_gender",
    "bk_state",
    "lead_id",
)


def build_in_scope(sources: Sources, settings: Settings) -> DataFrame:
    """Return one row per application for a configured product, inner joined to all four dimension descriptions."""
    applications = sources.applications
    for dimension, (foreign_key, output_col) in _DIMENSIONS.items():
        dim_df = sources.dimension(dimension)
        if dimension == "product":
            dim_df = dim_df.filter(F.col("code").isin(list(settings.product_codes)))
        descriptions = dim_df.selectExpr("sk", f"descr AS {output_col}")
        applications = look_up(
            applications,
            descriptions,
            {foreign_key: "sk"},
            how="inner",
            usually_small=True,
        )
    return applications.dropDuplicates(["application_id"])


def build_policy_zips(sources: Sources) -> DataFrame:
    """Return the first non-null ZIP code for each policy."""
    versions = sources.policy_versions.selectExpr(
        "policy_id", "sk_policy", "zip_code AS pol_zip_code"
    )
    return first_non_null(
        versions.dropna(subset="pol_zip_code"), ["policy_id"], ["sk_policy"]
    )


def build_first_leads(sources: Sources) -> DataFrame:
    """Return the first non-null lead ID, in call order, for each parent application."""
    calls = sources.call_records.select("application_id", "call_id", "lead_id")
    return first_non_null(
        calls.dropna(subset="lead_id"), ["application_id"], ["call_id"]
    )


def attach_policy_and_lead(
    in_scope: DataFrame, policy_zips: DataFrame, first_leads: DataFrame
) -> DataFrame:
    """Join the policy ZIP and first lead. Calls are logged against the owner's first (parent) application.

    Policy versions and calls are already deduplicated by join key, so the joins do not fan out.
    """
    extract = in_scope.withColumnRenamed("zip_code", "app_zip_code")
    extract = look_up(extract, policy_zips, ["policy_id"], scatter_by="application_id")
    extract = look_up(
        extract,
        first_leads,
        {"parent_application_id": "application_id"},
        scatter_by="application_id",
    )
    return select_columns(extract, _EXTRACT_COLUMNS)


def build_extract(sources: Sources, settings: Settings) -> DataFrame:
    """Build the raw extract, with one row per in-scope application."""
    sources.open(*STAR_TABLES)
    in_scope = build_in_scope(sources, settings)
    return attach_policy_and_lead(
        in_scope, build_policy_zips(sources), build_first_leads(sources)
    )


def derive_features(extract: DataFrame, as_of: datetime.date) -> DataFrame:
    """Clean the extract and replace the full name and both raw dates with derived features."""
    full_name, phone, submitted_date, age = (
        F.col(name) for name in ("owner_name", "owner_phone", "_submitted", "_age")
    )
    temp_cols = {
        "_submitted": dates.parse_date_key(F.col("sk_submitted_date")),
        "_age": dates.age_in_years(
            dates.parse_date_key(F.col("sk_date_of_birth")), as_of
        ),
    }
    feature_cols = {
        "owner_phone": text.clean_phone(phone),
        "app_zip_code": text.application_zip(F.col("app_zip_code")),
        "pol_zip_code": text.policy_zip(F.col("pol_zip_code")),
        "first_name": text.first_name(full_name),
        "last_name": text.last_name(full_name),
        **dates.date_parts(submitted_date, "interaction_", ("weekday", "day", "month")),
        **dates.enrollment_flags(submitted_date),
        "area_code": text.area_code(phone),
        "age": age,
        "age_range": dates.age_band(age),
    }
    cleaned = extract.withColumns(temp_cols).withColumns(feature_cols)
    return cleaned.drop(
        *temp_cols, "owner_name", "sk_submitted_date", "sk_date_of_birth"
    )


def build_application_features(sources: Sources, settings: Settings) -> DataFrame:
    """Build one row of cleaned features per in-scope application."""
    return derive_features(build_extract(sources, settings), settings.as_of)


def application_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract one raw row per in-scope application, with its dimension descriptions, policy ZIP and first lead."""
    return build_extract(Sources.from_folder(spark, data_dir, settings), settings)


def application_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive and save each application's name, date, enrollment period, phone, age and ZIP features."""
    features = build_application_features(
        Sources.from_folder(spark, data_dir, settings), settings
    )
    return Workspace.for_job(spark, "application_features", settings).save(
        "application_features", features
    )


def unusable_application_fields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count invalid ages, phones, ZIPs and names, and missing leads, per month to catch a broken form early."""
    extract = build_extract(Sources.from_folder(spark, data_dir, settings), settings)
    helper_cols = {
        "submitted_month": F.trunc(
            dates.parse_date_key(F.col("sk_submitted_date")), "month"
        ),
        "has_space": F.col("owner_name").contains(" "),
    }
    validity_checks = {
        "n_undefined_age": F.col("age") >= 0,
        "n_bad_phone": F.col("owner_phone").rlike(r"\A[2-9]\d{9}\z"),
        "n_bad_zip": F.col("app_zip_code").rlike(r"\A\d{5}\z"),
        "n_bad_name": F.expr("has_space AND first_name != '' AND last_name != ''"),
        "n_no_lead": F.isnotnull("lead_id"),
    }
    invalid_counts = (
        F.count_if(~is_valid.eqNullSafe(True)).alias(name)
        for name, is_valid in validity_checks.items()
    )
    features = derive_features(extract.withColumns(helper_cols), settings.as_of)
    return features.groupBy("submitted_month").agg(
        F.count("*").alias("n_applications"), *invalid_counts
    )


def dropped_applications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the applications excluded from the extract, with reasons, to surface unmatched dimension keys."""
    sources = Sources.from_folder(spark, data_dir, settings)
    applications = sources.applications
    for dimension, (foreign_key, _) in _DIMENSIONS.items():
        dim_df = sources.dimension(dimension).selectExpr(
            "sk", f"code AS {dimension}_code"
        )
        applications = look_up(
            applications,
            dim_df,
            {foreign_key: "sk"},
            usually_small=True,
            matched=f"has_{dimension}",
        )

    is_product_in_scope = F.coalesce(
        F.col("product_code").isin(list(settings.product_codes)), F.lit(False)
    )
    reasons = {
        "no_product": ~F.col("has_product"),
        "other_product": F.col("has_product") & ~is_product_in_scope,
        "no_carrier": ~F.col("has_carrier"),
        "no_gender": ~F.col("has_gender"),
        "no_state": ~F.col("has_state"),
    }
    return (
        applications.withColumns(reasons)
        .select("application_id", *reasons)
        .filter(" OR ".join(reasons))
        .distinct()
    )
