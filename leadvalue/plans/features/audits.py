"""Lead audit features: a lead's age, authenticity and how widely it had been shopped when it was received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions.dates import date_parts, parse_timestamp
from leadvalue.operators.collapse import first_non_null
from leadvalue.operators.columns import alias_columns, prefix_columns, select_columns
from leadvalue.operators.joins import semi_join, look_up
from leadvalue.plans.families import AUDIT
from leadvalue.plans.features.applications import build_extract
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace
from leadvalue.sources.schemas import AUDIT_MEASURES

TOKEN = "tcpa_universal_id"
LEAD_PRODUCT = "MEDICARE"


def first_measures_per_token(audits: DataFrame, with_span: bool = False) -> DataFrame:
    """Return the first non-null value of each measure per consent token. Also supports streaming input."""
    measures = select_columns(audits, [TOKEN, "audit_id", *AUDIT_MEASURES])
    return first_non_null(measures, [TOKEN], ["audit_id"], with_span=with_span)


def build_audit_features(
    sources: Sources, applications: DataFrame | None = None
) -> DataFrame:
    """Build one row of measures per audited Medicare lead, limited to the leads in ``applications`` if given.

    Audits are aggregated before the join to leads, because the most frequent token is shared by several leads.
    """
    leads = sources.leads.filter(F.col("product") == LEAD_PRODUCT).selectExpr(
        "leadid AS lead_id", TOKEN
    )
    # Once the ID is known to be unique, Spark can prune this entire feed from jobs that use none of its columns.
    leads = leads.dropDuplicates(["lead_id"])
    if applications is not None:
        leads = semi_join(leads, applications, ["lead_id"])
    audited_leads = look_up(
        leads, first_measures_per_token(sources.lead_audits), [TOKEN], how="inner"
    )
    return prefix_columns(audited_leads.drop(TOKEN), AUDIT)


def expand_event_dates(audits: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per audit with its parsed timestamp and date parts; ``strict`` fails on unparseable values."""
    raw_date = F.col("event_date")
    event_time = F.col("event_time")
    parsed = audits.withColumn("event_time", parse_timestamp(raw_date, strict=strict))
    events = parsed.select(
        "audit_id",
        event_time,
        (raw_date.isNotNull() & event_time.isNull()).alias("is_invalid"),
    ).distinct()
    date_cols = date_parts(event_time, f"{AUDIT}event_", ("day", "month", "year"))
    return events.select(
        "audit_id", event_time, *alias_columns(date_cols), "is_invalid"
    )


def audit_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the audit feed to one row of measures per lead linked to an application, and save the result."""
    sources = Sources.from_folder(spark, data_dir, settings)
    features = build_audit_features(sources, build_extract(sources, settings))
    return Workspace.for_job(spark, "audit_features", settings).save(
        "audit_features", features
    )


def audit_event_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each audit's timestamp string into calendar features, flagging unparseable values."""
    return expand_event_dates(
        Sources.from_folder(spark, data_dir, settings).lead_audits,
        settings.strict_dates,
    )
