"""Streaming enrichment and scoring of applications."""

from __future__ import annotations

import contextlib
import dataclasses
import functools
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadvalue.models.model import LtvModel
from leadvalue.operators.joins import prefilter
from leadvalue.plans.features import applications
from leadvalue.plans.features.table import Feeds
from leadvalue.plans.scoring.applications import score
from leadvalue.session import run_concurrently
from leadvalue.settings import Settings
from leadvalue.sources import KeyedTable, Sources, schemas
from leadvalue.storage import store_lookup
from leadvalue.streaming.inbox import Inbox

# Features shown to agents alongside the score.
OUTPUT_FEATURES = ("age", "jrn_response_audit_entity_value", "tu_credit_score")
_KEYS = ("application_id",)


@dataclasses.dataclass(frozen=True)
class Enricher:
    """Lookup tables for enriching applications, aggregated and materialized once instead of per micro-batch.

    This is a snapshot: to pick up newer calls and feeds, create a new one and restart the stream with it.
    """

    sources: Sources
    settings: Settings
    policy_zips: DataFrame
    first_leads: DataFrame
    feeds: Feeds

    @classmethod
    def store(cls, sources: Sources, settings: Settings) -> Enricher:
        """Build and materialize the lookup tables."""
        dimensions = [
            applications.build_policy_zips(sources),
            applications.build_first_leads(sources),
        ]
        write_tasks = [
            functools.partial(store_lookup, df)
            for df in (*dimensions, *vars(Feeds.build(sources)).values())
        ]
        policy_zips, first_leads, *feeds = run_concurrently(sources.spark, write_tasks)
        return cls(sources, settings, policy_zips, first_leads, Feeds(*feeds))

    @contextlib.contextmanager
    def features_of(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the feature table rows for a micro-batch of in-scope applications.

        The large lookups are filtered to the batch's join keys at scan time. A plain stream-static join would
        shuffle them in full for every batch. The batch contains PII, so it is cached for the duration of the
        ``with`` block and never written to the shared directory.
        """
        with contextlib.ExitStack() as stack:

            def cache_until_exit(df: DataFrame) -> DataFrame:
                stack.callback(df.persist().unpersist)
                return df

            batch_df = cache_until_exit(batch_df)
            joined_df = applications.attach_policy_and_lead(
                batch_df,
                prefilter(self.policy_zips, batch_df, ["policy_id"]),
                prefilter(
                    self.first_leads,
                    batch_df,
                    {"application_id": "parent_application_id"},
                ),
            )
            applicants_df = cache_until_exit(
                applications.derive_features(joined_df, self.settings.as_of)
            )
            yield dataclasses.replace(
                self.feeds,
                audit=prefilter(
                    self.feeds.audit, applicants_df, {"jrn_lead_id": "lead_id"}
                ),
                bureau=prefilter(
                    self.feeds.bureau, applicants_df, {"tu_phone_number": "owner_phone"}
                ),
            ).enrich(applicants_df)


def start_scoring(
    inbox: Inbox, enricher: Enricher, model: LtvModel, path: str
) -> StreamingQuery:
    """Start or resume the query that upserts one scored row per in-scope application into the table at ``path``.

    The streaming state tracks the ids seen so far, so duplicate applications are not rescored.
    """
    spark = enricher.sources.spark
    settings = enricher.settings
    scores_table = KeyedTable(spark, path, _KEYS)

    def score_batch(batch_df: DataFrame) -> None:
        with enricher.features_of(batch_df) as features_df:
            scores_table.upsert(
                score(features_df, model, settings, [*_KEYS, *OUTPUT_FEATURES])
            )

    streaming_sources = enricher.sources.replace(
        applications=inbox.read(spark, schemas.APPLICATIONS)
    )
    return inbox.for_each_batch(
        score_batch,
        applications.build_in_scope(streaming_sources, settings),
        "application_scores",
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the scores as of the last completed micro-batch."""
    return KeyedTable(spark, path, _KEYS).read()
