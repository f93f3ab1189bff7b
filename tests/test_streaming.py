"""Streaming outputs match their SQL definitions regardless of arrival order or crashes."""

from __future__ import annotations

import dataclasses
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadvalue.operators import sizing
from leadvalue.plans.definitions import resolve_sql_definition
from leadvalue.plans.features.applications import build_in_scope
from leadvalue.plans.features.table import open_feature_table
from leadvalue.plans.scoring.applications import score_applications
from leadvalue.sources import KeyedTable, Sources
from leadvalue.streaming import feeds, jobs, sales, scoring
from leadvalue.streaming.inbox import Inbox
from tests.helpers import assert_matches_sql, rows_of, collect_first_column


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    (tmp_path / "inbox").mkdir()
    return Inbox(
        str(tmp_path / "inbox"),
        str(tmp_path / "progress"),
        files_per_batch=1,
        state_partitions=2,
    )


def write_input_files(
    inbox: Inbox, data_dir: str, table: str, row_offsets: list[int]
) -> None:
    """Write one Parquet file to the inbox per offset, containing every third row of the table from that offset."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    for offset in row_offsets:
        path = Path(
            inbox.folder, f"delivery-{len(list(Path(inbox.folder).iterdir()))}.parquet"
        )
        # Spark ignores file names starting with an underscore, so a running stream never reads a partial file.
        temp_path = path.with_name(f"_{path.name}")
        pq.write_table(rows.take(list(range(offset, len(rows), 3))), temp_path)
        temp_path.rename(path)


@pytest.mark.parametrize(
    ("feed", "table", "definition"),
    [
        (feeds.AUDIT_FIRST_VALUES, "lead_audits", "first_audit_values"),
        (feeds.BUREAU_IDENTITIES, "bureau_events", "bureau_identities"),
        (feeds.LABELS, "ltv_labels", "label_table"),
    ],
)
def test_feed_recovers_from_crash_between_write_and_commit(
    spark, rough_dir, inbox, tmp_path, monkeypatch, feed, table, definition
):
    path = str(tmp_path / "table")
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(target_table, batch_df):
        is_second_batch = target_table.exists()
        original_upsert(target_table, batch_df)
        if is_second_batch:
            raise ConnectionError("a crash made up for this test")

    write_input_files(inbox, rough_dir, table, [2, 0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="a crash"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        feed.start(spark, inbox, path).awaitTermination()
    write_input_files(inbox, rough_dir, table, [1, 2])
    feed.start(
        spark, dataclasses.replace(inbox, files_per_batch=2), path
    ).awaitTermination()
    assert_matches_sql(
        feed.read(spark, path), rough_dir, resolve_sql_definition(definition)
    )
    assert list(
        Path(inbox.progress_dir).rglob("*.changelog")
    ), "the state should be in RocksDB"


def test_stream_rejects_input_with_missing_columns(spark, tiny_dir, inbox, tmp_path):
    write_input_files(inbox, tiny_dir, "leads", [0])
    with pytest.raises(ValueError, match="lacks the columns audit_id"):
        feeds.AUDIT_FIRST_VALUES.start(spark, inbox, str(tmp_path / "table"))


def test_sales_are_priced_and_counted_exactly_once(spark, rough_dir, inbox, settings):
    sources = Sources.from_folder(spark, rough_dir)
    for row_offsets in ([1, 2], [], [0]):
        write_input_files(inbox, rough_dir, "synthetic_sales", row_offsets)
        jobs.price_arriving_sales(inbox, sources, settings)
    totals_df = sales.read_totals(spark, f"{settings.output_dir}/sales_totals")
    assert_matches_sql(
        totals_df, rough_dir, resolve_sql_definition("monthly_sales_totals")
    )
    priced_df = spark.read.parquet(f"{settings.output_dir}/priced_sales")
    assert rows_of(priced_df.select("sale_id")) == rows_of(
        sources.synthetic_sales.select("sale_id")
    )


def test_interval_trigger_aggregates_sales_until_either_stream_stops(
    spark, tiny_dir, inbox, tmp_path
):
    sources = Sources.from_folder(spark, tiny_dir)
    totals_path = f"{tmp_path}/totals"
    polling_inbox = dataclasses.replace(inbox, interval="1 second", files_per_batch=3)

    def count_processed_sales() -> int:
        if not KeyedTable(spark, totals_path, []).exists():
            return 0
        return sum(
            collect_first_column(
                sales.read_totals(spark, totals_path).select("n_sales")
            )
        )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            sales.price_and_total,
            polling_inbox,
            sources,
            f"{tmp_path}/priced",
            totals_path,
        )
        write_input_files(inbox, tiny_dir, "synthetic_sales", [0, 1, 2])
        expected_count = sources.synthetic_sales.count()
        deadline = time.monotonic() + 120
        while (
            count_processed_sales() < expected_count
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        for query in spark.streams.active[:1]:
            query.stop()
        future.result()
    assert count_processed_sales() == expected_count and not spark.streams.active


def test_small_batch_filters_large_lookups_with_broadcast_semi_join(
    spark, small_dir, saved_features, monkeypatch
):
    sources = Sources.from_folder(spark, small_dir)
    enricher = scoring.Enricher.store(sources, saved_features)
    batch = build_in_scope(sources, saved_features).limit(20)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 12_000)

    def get_checkpoints_and_cached_rdds() -> tuple[set, set]:
        files = Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*")
        return set(files), set(spark.sparkContext._jsc.getPersistentRDDs())

    resources_before = get_checkpoints_and_cached_rdds()
    with enricher.features_of(batch) as features:
        plan = features._jdf.queryExecution().executedPlan().toString()
        for join_key in ("jrn_lead_id", "tu_phone_number"):
            assert re.search(f"BroadcastHashJoin.*{join_key}.*LeftSemi", plan)
        assert (
            features.count() == 20
            and features.exceptAll(
                open_feature_table(sources, saved_features)
            ).isEmpty()
        )
    assert all(
        after <= before
        for after, before in zip(get_checkpoints_and_cached_rdds(), resources_before)
    )
