"""Update the aggregated feeds and the label table incrementally, without reprocessing their history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from leadvalue.plans.families import POST_SALE
from leadvalue.plans.features.audits import TOKEN, first_measures_per_token
from leadvalue.plans.features.bureau import IDENTITY, collapse_identities
from leadvalue.plans.labels.label_file import clean_labels
from leadvalue.sources import KeyedTable, schemas
from leadvalue.streaming.inbox import Inbox


@dataclass(frozen=True)
class AggregatedFeed:
    """A materialized aggregate of all data ingested so far, with one row per key.

    The streaming state tracks the source id of each value, so a row with a lower id takes precedence even
    if it arrives in a later batch, and duplicate rows have no effect.
    """

    name: str
    schema: StructType
    collapse: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]

    def start(self, spark: SparkSession, inbox: Inbox, path: str) -> StreamingQuery:
        """Start or resume the query that aggregates the inbox and upserts into the table at ``path``."""
        aggregated_df = self.collapse(inbox.read(spark, self.schema))
        return inbox.for_each_batch(
            KeyedTable(spark, path, self.keys).upsert, aggregated_df, self.name
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path`` as of the last completed micro-batch."""
        return KeyedTable(spark, path, self.keys).read()


AUDIT_FIRST_VALUES = AggregatedFeed(
    name="audit_first_values",
    schema=schemas.LEAD_AUDITS,
    collapse=lambda audits_df: first_measures_per_token(audits_df, with_span=True),
    keys=[TOKEN],
)
BUREAU_IDENTITIES = AggregatedFeed(
    name="bureau_identities",
    schema=schemas.BUREAU_EVENTS,
    collapse=collapse_identities,
    keys=list(IDENTITY.values()),
)
LABELS = AggregatedFeed(
    name="labels",
    schema=schemas.USUAL_LABEL_FILE,
    collapse=clean_labels,
    keys=[
        POST_SALE + name for name in schemas.USUAL_LABEL_FILE.names if name != "row_no"
    ],
)
