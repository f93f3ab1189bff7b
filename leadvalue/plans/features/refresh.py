"""Incremental refresh of the stored feature table.

A late-arriving call, audit or bureau record may predate the rows that a stored value was derived from, so new
rows cannot simply overwrite old values. A refresh instead finds the applications that the new rows can affect
and recomputes them from their full history. Unrelated history is filtered out at scan time.

Event time does not indicate ingestion time. A ledger stored alongside the table therefore tracks a checksum for each
merged ID range, and all rows in a range whose checksum has changed are treated as new arrivals.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.operators.alignment import union_all
from leadvalue.operators.columns import quote
from leadvalue.operators.joins import anti_join, semi_join, look_up, prefilter
from leadvalue.plans.families import compact_view
from leadvalue.plans.features.applications import build_application_features
from leadvalue.plans.features.audits import TOKEN
from leadvalue.plans.features.bureau import lowercase_names
from leadvalue.plans.features.table import Feeds, build_feature_table
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import KeyedTable, Sources, Workspace
from leadvalue.storage import cut_lineage, store_lookup

_APPLICATION_JOIN_KEYS = ("application_id",)
_PERSON_JOIN_KEYS = {
    "owner_phone": "phone_number",
    "first_name": "first_name",
    "last_name": "last_name",
}
_ID_COLUMNS = {
    "applications": "application_id",
    "call_records": "call_id",
    "lead_audits": "audit_id",
    "bureau_events": "bureau_id",
}
_ID_RANGE_BITS = 8


def split_sources_by_date(
    sources: Sources, cutoff_date: datetime.date
) -> tuple[Sources, Sources]:
    """Split applications, calls, audits and bureau records into rows dated before ``cutoff_date`` and the rest.

    All other tables are included unfiltered in both results.
    """
    cutoff_ts = F.lit(cutoff_date.isoformat()).cast("timestamp_ntz")
    predicates: dict[str, Column] = {
        "applications": F.col("sk_submitted_date")
        < int(cutoff_date.strftime("%Y%m%d")),
        "call_records": F.col("call_time") < cutoff_ts,
        "lead_audits": F.col("received_at") < cutoff_ts,
        "bureau_events": F.col("created_at") < cutoff_ts,
    }
    before_cutoff = {
        name: getattr(sources, name).filter(pred) for name, pred in predicates.items()
    }
    remaining = {
        name: getattr(sources, name).filter(~pred | pred.isNull())
        for name, pred in predicates.items()
    }
    return sources.replace(**before_cutoff), sources.replace(**remaining)


def merge_arrivals(
    table: KeyedTable, sources: Sources, new_batch: Sources, settings: Settings
) -> DataFrame:
    """Upsert the applications added or changed by ``new_batch``. Idempotent: a repeated merge writes no rows.

    Args:
        table: The stored feature table.
        sources: All input to date, including the new batch.
        new_batch: The new applications, calls, audits and bureau records. Changes to the other tables
            require a full rebuild.

    Returns:
        The ``application_id`` and ``change_kind`` (``inserted`` or ``updated``) of each upserted row.
    """
    stored_df = table.read()
    affected_ids = store_lookup(_find_affected_ids(stored_df, sources, new_batch))
    affected_df = store_lookup(
        semi_join(sources.applications, affected_ids, _APPLICATION_JOIN_KEYS)
    )
    rebuilt_df = _rebuild_features(affected_df, sources, settings)

    changes = cut_lineage(
        find_changed_rows(
            rebuilt_df, prefilter(stored_df, affected_ids, _APPLICATION_JOIN_KEYS)
        )
    )
    table.upsert(changes.drop("change_kind"))
    return changes.select("application_id", "change_kind")


def find_changed_rows(rebuilt_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows of ``rebuilt_df`` that are new or differ from ``stored_df``, with their ``change_kind``."""
    previous_df = stored_df.selectExpr("application_id", "struct(*) AS _before")
    # Build this struct after the join to avoid shuffling every rebuilt value twice.
    rebuilt_struct = F.struct(*map(quote, rebuilt_df.columns))
    return (
        look_up(rebuilt_df, previous_df, _APPLICATION_JOIN_KEYS, one_to_one=True)
        .filter(~rebuilt_struct.eqNullSafe(F.col("_before")))
        .withColumn("change_kind", F.expr("IF(_before IS NULL, 'inserted', 'updated')"))
        .drop("_before")
    )


def refresh_feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge all rows ingested since the last refresh into the stored feature table, regardless of event time.

    If the table does not exist, it is first initialized from the rows before ``settings.refresh_since``. Returns the
    full table, with ``change_kind`` marking each row as inserted, updated or unchanged by this refresh.
    """
    sources = Sources.from_folder(spark, data_dir, settings)
    workspace = Workspace.for_job(spark, "refresh_feature_table", settings)
    table = KeyedTable(
        spark, workspace.path("current_features"), _APPLICATION_JOIN_KEYS
    )
    ledger = KeyedTable(spark, workspace.path("merged_id_ranges"), ["feed", "id_range"])
    if not (table.exists() and ledger.exists()):
        initial_sources, _ = split_sources_by_date(sources, settings.refresh_since)
        ledger.replace(_summarize_id_ranges(initial_sources))
        table.replace(build_feature_table(initial_sources, settings))

    # Snapshot the checksums before the merge and commit them after it, so an interrupted run is safe to retry.
    current_ranges = store_lookup(_summarize_id_ranges(sources))
    changed_ranges = store_lookup(
        anti_join(current_ranges, ledger.read(), current_ranges.columns)
    )
    changes = merge_arrivals(
        table, sources, _filter_to_id_ranges(changed_ranges, sources), settings
    )
    ledger.replace(current_ranges)
    current_df = compact_view(table.read(), pack_application=True)
    return look_up(current_df, changes, _APPLICATION_JOIN_KEYS, one_to_one=True).fillna(
        {"change_kind": "unchanged"}
    )


def _with_id_range(sources: Sources, feed: str) -> DataFrame:
    return getattr(sources, feed).withColumn(
        "id_range", F.shiftright(_ID_COLUMNS[feed], _ID_RANGE_BITS)
    )


def _summarize_id_ranges(sources: Sources) -> DataFrame:
    return union_all(
        _with_id_range(sources, feed)
        .groupBy(F.lit(feed).alias("feed"), "id_range")
        .agg(F.count("*").alias("n_rows"), F.sum(F.hash(id_column)).alias("checksum"))
        for feed, id_column in _ID_COLUMNS.items()
    )


def _filter_to_id_ranges(id_ranges: DataFrame, sources: Sources) -> Sources:
    def filter_feed(feed: str) -> DataFrame:
        feed_ranges = id_ranges.filter(F.col("feed") == feed).select("id_range")
        return look_up(
            _with_id_range(sources, feed),
            feed_ranges,
            ["id_range"],
            how="inner",
            usually_small=True,
        )

    return sources.replace(
        **{feed: filter_feed(feed).drop("id_range") for feed in _ID_COLUMNS}
    )


def _find_affected_ids(
    stored_df: DataFrame, sources: Sources, new_batch: Sources
) -> DataFrame:
    audited_leads = semi_join(sources.leads, new_batch.lead_audits, [TOKEN])
    affected_dfs = [
        new_batch.applications,
        semi_join(
            stored_df,
            new_batch.call_records,
            {"parent_application_id": "application_id"},
        ),
        semi_join(stored_df, audited_leads, {"lead_id": "leadid"}),
        semi_join(
            stored_df, lowercase_names(new_batch.bureau_events), _PERSON_JOIN_KEYS
        ),
    ]
    return union_all(df.select("application_id") for df in affected_dfs).distinct()


def _rebuild_features(
    affected_df: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Recompute features for the raw applications in ``affected_df``, using only their related history."""
    calls = prefilter(
        sources.call_records, affected_df, {"application_id": "parent_application_id"}
    )
    policies = prefilter(sources.policy_versions, affected_df, ["policy_id"])
    application_sources = sources.replace(
        applications=affected_df, call_records=calls, policy_versions=policies
    )
    applications = store_lookup(
        build_application_features(application_sources, settings)
    )

    leads = store_lookup(semi_join(sources.leads, applications, {"leadid": "lead_id"}))
    enrichment_sources = sources.replace(
        leads=leads,
        lead_audits=prefilter(sources.lead_audits, leads, [TOKEN]),
        bureau_events=prefilter(
            sources.bureau_events, applications, {"phone_number": "owner_phone"}
        ),
    )
    return Feeds.build(enrichment_sources).enrich(applications)
