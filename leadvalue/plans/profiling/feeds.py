"""Profiles of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.operators import profile
from leadvalue.operators.alignment import union_all
from leadvalue.operators.sizing import ensure_parallelism
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace
from leadvalue.storage import cut_lineage

# The enrichment join key of each table.
JOIN_KEYS = {
    "lead_audits": "tcpa_universal_id",
    "call_records": "application_id",
    "bureau_events": "phone_number",
    "applications": "zip_code",
}
HOT_KEY_SHARE = 0.01


def column_cardinalities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact cardinality of each bureau column, to help choose its encoding."""
    return profile.cardinalities(
        Sources.from_folder(spark, data_dir, settings).bureau_events
    )


def approx_cardinalities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the cardinality of each column in the audit feed, which is too large for frequent exact counts."""
    return profile.approximate_cardinalities(
        Sources.from_folder(spark, data_dir, settings).lead_audits
    )


def constant_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which audit columns are constant, and save the audits without them."""
    audits = Sources.from_folder(spark, data_dir, settings).lead_audits
    report = cut_lineage(profile.profile_constant_columns(audits))
    constant_cols = [
        row[profile.COLUMN_NAME] for row in report.filter("is_constant").collect()
    ]
    if len(constant_cols) < len(audits.columns):
        pruned_audits = ensure_parallelism(audits, "audit_id").drop(*constant_cols)
        Workspace.for_job(spark, "constant_columns", settings).save(
            "informative_audits", pruned_audits
        )
    return report


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find hot join keys that account for at least 1% of a feed's rows; these are mostly placeholders."""
    sources = Sources.from_folder(spark, data_dir, settings)
    return union_all(
        profile.frequent_values(
            getattr(sources, table), join_key, HOT_KEY_SHARE
        ).select(F.lit(f"{table}.{join_key}").alias(profile.COLUMN_NAME), "*")
        for table, join_key in JOIN_KEYS.items()
    )
