"""Streaming queries that price incoming sales and maintain their running totals."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from leadvalue.plans.sales.pricing import build_state_priced_sales
from leadvalue.plans.sales.reports import monthly_totals
from leadvalue.sources import KeyedTable, Sources, schemas
from leadvalue.streaming.inbox import Inbox

_POLL_SECONDS = 1
_TOTALS_KEYS = ("carrier", "submitted_month")
# Sales are partially aggregated before the shuffle, and key cardinality does not grow with sales volume.
_TOTALS_PARTITIONS = 2
_TOTALS_INPUT_SCHEMA = (
    StructType()
    .add("carrier_hc", "string")
    .add("submitted_date", "date")
    .add("ltv", "double")
)


def start_pricing(inbox: Inbox, sources: Sources, priced_path: str) -> StreamingQuery:
    """Start or resume the query that prices incoming sales by state and appends them to ``priced_path``.

    Carrier aliases and rates come from ``sources``.
    """
    streaming_sources = sources.replace(
        synthetic_sales=inbox.read(sources.spark, schemas.SYNTHETIC_SALES)
    )
    return inbox.append_to(
        priced_path, build_state_priced_sales(streaming_sources), "priced_sales"
    )


def start_totals(
    spark: SparkSession, inbox: Inbox, priced_path: str, totals_path: str
) -> StreamingQuery:
    """Start or resume the query that aggregates the output of ``start_pricing`` by carrier and month.

    Reading the priced table instead of the inbox keeps the totals consistent with it when rates change.
    """
    priced_inbox = dataclasses.replace(
        inbox, folder=priced_path, state_partitions=_TOTALS_PARTITIONS
    )
    totals_df = monthly_totals(priced_inbox.read(spark, _TOTALS_INPUT_SCHEMA))
    return priced_inbox.for_each_batch(
        KeyedTable(spark, totals_path, _TOTALS_KEYS).upsert, totals_df, "sales_totals"
    )


def price_and_total(
    inbox: Inbox, sources: Sources, priced_path: str, totals_path: str
) -> None:
    """Run both queries until all available files are processed or, with a trigger interval, until either stops."""
    pricing_query = start_pricing(inbox, sources, priced_path)
    if not inbox.interval:
        pricing_query.awaitTermination()
    totals_query = start_totals(sources.spark, inbox, priced_path, totals_path)
    active_queries = [pricing_query, totals_query] if inbox.interval else [totals_query]
    try:
        while not any(
            query.awaitTermination(_POLL_SECONDS) for query in active_queries
        ):
            pass
    finally:
        for query in active_queries:
            query.stop()


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Read the running totals as of the last completed micro-batch."""
    return KeyedTable(spark, totals_path, _TOTALS_KEYS).read()
