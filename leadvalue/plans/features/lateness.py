"""Late-arriving feed values: received after the application, so available in training but not in pre-sale scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions.dates import parse_date_key
from leadvalue.operators.collapse import first_non_null
from leadvalue.operators.columns import (
    apply_sql_template,
    prefix_columns,
    select_columns,
)
from leadvalue.operators.joins import look_up
from leadvalue.operators.profile import name_at
from leadvalue.plans.families import AUDIT, BUREAU
from leadvalue.plans.features.applications import build_extract, derive_features
from leadvalue.plans.features.audits import build_audit_features
from leadvalue.plans.features.bureau import (
    IDENTITY,
    PERSON,
    VALUES,
    clean_events,
    lowercase_names,
)
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources
from leadvalue.sources.schemas import AUDIT_MEASURES

# Sentinel day for feed rows with no timestamp. It precedes every real date, so these values never count as late.
_UNKNOWN_DAY = -(2**30)


def late_feature_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the values of each audit and bureau feature that arrived after the application's submission date.

    Each non-null feed value is replaced with its row's arrival day. The usual aggregation and joins then give each
    application the arrival day of the exact value stored in the feature table.
    """
    sources = Sources.from_folder(spark, data_dir, settings)
    audits = _as_arrival_days(sources.lead_audits, AUDIT_MEASURES, "received_at")
    events = _as_arrival_days(clean_events(sources.bureau_events), VALUES, "created_at")
    bureau_arrivals = first_non_null(
        select_columns(events, [*PERSON, "bureau_id", *VALUES]), PERSON, ["bureau_id"]
    )

    submitted_day = F.unix_date(parse_date_key(F.col("sk_submitted_date")))
    extract = (
        build_extract(sources, settings)
        .withColumn("submitted_day", submitted_day)
        .dropna(subset="submitted_day")
    )
    applications = lowercase_names(derive_features(extract, settings.as_of))
    applications = look_up(
        applications,
        prefix_columns(bureau_arrivals, BUREAU),
        IDENTITY,
        scatter_by="application_id",
    )
    audit_arrivals = build_audit_features(sources.replace(lead_audits=audits))
    applications = look_up(
        applications,
        audit_arrivals,
        {"lead_id": f"{AUDIT}lead_id"},
        scatter_by="application_id",
    )

    feature_cols = [
        *(AUDIT + name for name in AUDIT_MEASURES),
        *(BUREAU + name for name in VALUES),
    ]
    unpivoted = applications.selectExpr(
        "submitted_day",
        f"posexplode_outer(array({', '.join(feature_cols)})) AS (position, day)",
    )
    all_features = spark.range(0, len(feature_cols), 1, 1).selectExpr(
        "NULL", "int(id)", "NULL"
    )
    days_late = F.when(
        F.col("day") > F.col("submitted_day"), F.col("day") - F.col("submitted_day")
    )
    stats = (
        unpivoted.union(all_features)
        .groupBy("position")
        .agg(
            F.count("submitted_day").alias("n_applications"),
            F.count("day").alias("n_present"),
            F.count(days_late).alias("n_late"),
            F.count_if(F.col("day") == _UNKNOWN_DAY).alias("n_undated"),
            F.avg(days_late).alias("mean_days_late"),
            F.max(days_late).alias("max_days_late"),
        )
    )
    return stats.withColumn(
        "position", name_at(F.col("position"), feature_cols)
    ).withColumnRenamed("position", "feature")


def _as_arrival_days(
    feed: DataFrame, columns: Sequence[str], timestamp_col: str
) -> DataFrame:
    with_arrival_day = feed.withColumn(
        "_day",
        F.coalesce(F.unix_date(F.col(timestamp_col).cast("date")), F.lit(_UNKNOWN_DAY)),
    )
    return with_arrival_day.withColumns(
        apply_sql_template(columns, "IF({0} IS NULL, NULL, _day)")
    ).drop("_day")
