"""The feature table: every application, enriched with audit, census, county and bureau data."""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.operators.columns import select_columns
from leadvalue.operators.joins import look_up
from leadvalue.plans.families import compact_view
from leadvalue.plans.features.applications import build_application_features
from leadvalue.plans.features.audits import build_audit_features
from leadvalue.plans.features.bureau import (
    IDENTITY,
    build_bureau_features,
    lowercase_names,
)
from leadvalue.plans.features.geography import (
    build_county_features,
    build_zcta_features,
)
from leadvalue.session import run_concurrently
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace

FEATURE_TABLE = "feature_table"


@dataclass(frozen=True)
class Feeds:
    """The four enrichment feeds, each aggregated to one row per join key."""

    audit: DataFrame
    zcta: DataFrame
    county: DataFrame
    bureau: DataFrame

    @classmethod
    def build(cls, sources: Sources) -> Feeds:
        """Build the features for each feed without filtering to applicants."""
        builders = (
            build_audit_features,
            build_zcta_features,
            build_county_features,
            build_bureau_features,
        )
        return cls(
            *run_concurrently(
                sources.spark,
                [functools.partial(builder, sources) for builder in builders],
            )
        )

    def enrich(self, applications: DataFrame, mark_matches: bool = False) -> DataFrame:
        """Left join each feed to ``applications``, preserving the row count.

        If ``mark_matches`` is set, add a boolean ``has_<feed>`` match flag for each feed.
        """
        feeds = {
            name: feed.withColumn(f"has_{name}", F.lit(True))
            for name, feed in vars(self).items()
        }
        geo_df = (
            feeds["zcta"]
            .withColumnRenamed("zcta_zcta", "zcta")
            .join(feeds["county"], "zcta", "full")
        )
        # Run the two shuffle joins first to avoid shuffling the geographic columns.
        df = look_up(
            lowercase_names(applications),
            feeds["bureau"],
            IDENTITY,
            scatter_by="application_id",
        )
        df = look_up(
            df, feeds["audit"], {"lead_id": "jrn_lead_id"}, scatter_by="application_id"
        )
        df = look_up(
            df,
            geo_df,
            {"app_zip_code": "zcta"},
            usually_small=True,
            scatter_by="application_id",
        )
        match_flags = [f"has_{name}" for name in feeds]
        df = df.fillna(False, match_flags) if mark_matches else df.drop(*match_flags)

        # Column order determines feed precedence when the ZIP, state and city columns are coalesced.
        column_order = [
            name
            for table in (applications, *vars(self).values(), df)
            for name in table.columns
        ]
        return select_columns(df, sorted(df.columns, key=column_order.index))


def build_feature_table(
    sources: Sources, settings: Settings, mark_matches: bool = False
) -> DataFrame:
    """Build the feature table as a single query plan, without writing output."""
    builders = [
        lambda: Feeds.build(sources),
        lambda: build_application_features(sources, settings),
    ]
    feeds, applications = run_concurrently(sources.spark, builders)
    return feeds.enrich(applications, mark_matches)


def open_feature_table(sources: Sources, settings: Settings) -> DataFrame:
    """Build the feature table, or load the saved one if ``settings.rebuild_features`` is disabled."""
    if settings.rebuild_features:
        return build_feature_table(sources, settings)
    return Workspace.for_job(sources.spark, FEATURE_TABLE, settings).load(FEATURE_TABLE)


def save_feature_table(
    sources: Sources, settings: Settings, workspace: Workspace
) -> DataFrame:
    """Build and save the feature table, also saving each intermediate stage for inspection."""

    def save_applicant_features() -> list[DataFrame]:
        applications = workspace.save(
            "application_features", build_application_features(sources, settings)
        )
        write_tasks = [
            lambda: workspace.save(
                "audit_features", build_audit_features(sources, applications)
            ),
            lambda: workspace.save(
                "bureau_features", build_bureau_features(sources, applications)
            ),
        ]
        return [applications, *run_concurrently(workspace.spark, write_tasks)]

    def save_geo_features() -> list[DataFrame]:
        zcta = workspace.save("zcta_features", build_zcta_features(sources))
        return [zcta, workspace.save("county_features", build_county_features(sources))]

    (applications, audit, bureau), (zcta, county) = run_concurrently(
        workspace.spark, [save_applicant_features, save_geo_features]
    )
    return workspace.save(
        FEATURE_TABLE, Feeds(audit, zcta, county, bureau).enrich(applications)
    )


def feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and save the feature table: one row per application, enriched from all feeds."""
    workspace = Workspace.for_job(spark, FEATURE_TABLE, settings)
    features = save_feature_table(
        Sources.from_folder(spark, data_dir, settings), settings, workspace
    )
    return compact_view(features, pack_application=True)


def enrichment_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the applications matched by each feed per state, to show coverage gaps in paid data."""
    features = build_feature_table(
        Sources.from_folder(spark, data_dir, settings), settings, mark_matches=True
    )
    match_flags = {
        feed: f"has_{feed}" for feed in ("audit", "zcta", "county", "bureau")
    }
    return features.groupBy("bk_state").agg(
        F.count("*").alias("n_applications"),
        F.count("lead_id").alias("n_with_lead"),
        *(F.count_if(flag).alias(f"n_{feed}") for feed, flag in match_flags.items()),
        F.count_if(F.least(*match_flags.values())).alias("n_all"),
        F.count_if(~F.greatest(*match_flags.values())).alias("n_none"),
    )
