"""Registry of streaming jobs. Each takes ``(inbox, sources, settings)`` and blocks until it terminates."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from leadvalue.models.model import LtvModel
from leadvalue.settings import Settings
from leadvalue.sources import Sources, Workspace
from leadvalue.streaming import feeds, sales, scoring
from leadvalue.streaming.inbox import Inbox


def keep_audits_current(inbox: Inbox, sources: Sources, settings: Settings) -> None:
    """Maintain one row of audit measures per consent token."""
    _run_feed_stream(feeds.AUDIT_FIRST_VALUES, inbox, sources, settings)


def keep_identities_current(inbox: Inbox, sources: Sources, settings: Settings) -> None:
    """Maintain one row of bureau scores and demographics per person."""
    _run_feed_stream(feeds.BUREAU_IDENTITIES, inbox, sources, settings)


def keep_labels_current(inbox: Inbox, sources: Sources, settings: Settings) -> None:
    """Maintain the cleaned, deduplicated label table."""
    _run_feed_stream(feeds.LABELS, inbox, sources, settings)


def price_arriving_sales(inbox: Inbox, sources: Sources, settings: Settings) -> None:
    """Price incoming sales and maintain running totals per carrier and month."""
    workspace = Workspace.for_job(sources.spark, "sales_stream", settings)
    sales.price_and_total(
        inbox, sources, workspace.path("priced_sales"), workspace.path("sales_totals")
    )


def score_arriving_applications(
    inbox: Inbox, sources: Sources, settings: Settings
) -> None:
    """Enrich incoming applications and score them with the model at ``settings.model_path``."""
    if not settings.model_path:
        raise ValueError(
            "Set model_path to the saved model that is to score the applications."
        )
    model = LtvModel.load(sources.spark, settings.model_path)
    path = Workspace.for_job(sources.spark, "scoring_stream", settings).path(
        "application_scores"
    )
    scoring.start_scoring(
        inbox, scoring.Enricher.store(sources, settings), model, path
    ).awaitTermination()


def _run_feed_stream(
    feed: feeds.AggregatedFeed, inbox: Inbox, sources: Sources, settings: Settings
) -> None:
    path = Workspace.for_job(sources.spark, feed.name, settings).path(feed.name)
    feed.start(sources.spark, inbox, path).awaitTermination()


STREAMS: Mapping[str, Callable[[Inbox, Sources, Settings], None]] = {
    "audits": keep_audits_current,
    "bureau": keep_identities_current,
    "labels": keep_labels_current,
    "sales": price_arriving_sales,
    "applications": score_arriving_applications,
}
