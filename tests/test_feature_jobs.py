"""Tests for feature and label job behavior: persistence, restarts, incremental refresh and validation."""

from __future__ import annotations

import datetime
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadvalue.operators import sizing
from leadvalue.plans.features.applications import build_application_features
from leadvalue.plans.features.bureau import (
    IDENTITY,
    build_bureau_features,
    extract_scores,
)
from leadvalue.plans.features.refresh import (
    split_sources_by_date,
    merge_arrivals,
    refresh_feature_table,
)
from leadvalue.plans.features.table import FEATURE_TABLE, Feeds, build_feature_table
from leadvalue.plans.inputs.real import (
    build_model_input,
    model_input,
    model_input_min_max,
    numeric_feature_matrix,
)
from leadvalue.plans.labels.label_file import clean_labels
from leadvalue.plans.labels.training import (
    attach_labels,
    training_table,
    training_table_restart,
)
from leadvalue.plans.profiling.feeds import constant_columns
from leadvalue.plans.sales.pricing import build_state_priced_sales, sales_ltv_flat
from leadvalue.session import configured
from leadvalue.settings import DEFAULTS
from leadvalue.sources import KeyedTable, Sources, Workspace
from leadvalue.sources.csv_files import read_csv_text
from leadvalue.sources.workspace import IncompleteOutputError
from leadvalue.storage import store_lookup
from tests.helpers import (
    NO_BROADCAST,
    executed_plan,
    rows_of,
    create_dataframe,
    collect_first_column,
)


@pytest.fixture(scope="module")
def sources(spark, tiny_dir):
    return Sources.from_folder(spark, tiny_dir)


def read_saved_csv(spark, settings, name):
    return read_csv_text(
        spark, Workspace(spark, settings.output_dir).current_version(name)
    )


def test_phone_match_with_different_name_passes_bureau_filter_but_does_not_join(
    spark, sources
):
    # All personal data is synthetic.
    applicants_df = create_dataframe(
        spark,
        [(1, "111", "Ann", "Lee", None, None), (2, "222", "Bo", "Kim", None, None)],
        "application_id int, owner_phone string, first_name string, last_name string, lead_id int, app_zip_code string",
    )
    bureau_df = create_dataframe(
        spark,
        [
            (1, "111", "BO", "lee", "borrowed"),
            (2, "222", "BO", "KIM", "own"),
            (3, "333", "Bo", "Kim", "stranger"),
        ],
        "bureau_id bigint, phone_number string, first_name string, last_name string, city string",
    )
    events_df = sources.bureau_events.limit(0).unionByName(
        bureau_df, allowMissingColumns=True
    )
    sources = sources.replace(bureau_events=events_df)
    assert rows_of(build_bureau_features(sources, applicants_df).select("tu_city")) == [
        ("borrowed",),
        ("own",),
    ]
    enriched_df = Feeds.build(sources).enrich(applicants_df)
    assert rows_of(enriched_df.select("application_id", "tu_city")) == [
        (1, None),
        (2, "own"),
    ]


def test_attach_labels_keeps_all_labels_without_leaking_label_columns(spark):
    features_df = create_dataframe(
        spark, [(1, "fl"), (2, None)], "application_id bigint, bk_state string"
    )
    schema = "row_no bigint, application_id bigint, state string, ltv_usd int"
    labels_df = clean_labels(
        create_dataframe(
            spark, [(1, 2, "leak", 10), (2, 2, "leak", 20), (3, 3, "leak", 30)], schema
        )
    )
    settings = DEFAULTS.replace(unite_tokens="state")
    labelled_df = attach_labels(features_df, labels_df, settings).select(
        "ltv", "application_id", "state"
    )
    assert rows_of(labelled_df) == [(10, 2, None), (20, 2, None), (30, None, None)]


def test_product_codes_and_as_of_date_are_configurable(sources):
    def collect_ages(**overrides):
        features_df = build_application_features(sources, DEFAULTS.replace(**overrides))
        return dict(
            features_df.filter("age > 20").select("application_id", "age").collect()
        )

    default_ages = collect_ages()
    later_ages = collect_ages(product_codes=[1048], as_of=datetime.date(2026, 7, 25))
    assert 0 < len(later_ages) < len(default_ages)
    assert {later_ages[key] - default_ages[key] for key in later_ages} == {4}


def test_pricing_does_not_shuffle_sales(spark, sources):
    with configured(spark, NO_BROADCAST):
        plan = executed_plan(build_state_priced_sales(sources).select("sale_id", "ltv"))
    assert (
        "Exchange" not in plan[: plan.index("FileScan")]
        and "sale_id" in plan.split("FileScan")[1]
    )
    assert "usc_" not in plan


def test_feature_plan_avoids_python_udfs_and_prunes_unused_columns(spark, sources):
    features_df = build_feature_table(sources, DEFAULTS)
    with configured(spark, NO_BROADCAST):
        plan = executed_plan(features_df.select("application_id", "county", "tu_city"))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert not re.search("audit_id|call_id|scores|owner_email", plan)


def test_geographic_features_are_joined_once(sources):
    plan = (
        build_feature_table(sources, DEFAULTS)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert len(re.findall("Join .*app_zip_code", plan)) == 1


def test_bureau_feed_is_filtered_before_parsing_and_shuffling(
    spark, sources, monkeypatch
):
    applicants_df = store_lookup(
        build_application_features(sources, DEFAULTS).select(*IDENTITY)
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    with configured(spark, NO_BROADCAST):
        plan = executed_plan(build_bureau_features(sources, applicants_df))
    bureau_plan = plan[: plan.index("FileScan")]
    assert bureau_plan.count("Exchange hashpartitioning") <= 2
    assert (
        bureau_plan.index("parseJson")
        < bureau_plan.rindex("Exchange")
        < bureau_plan.index("BroadcastHashJoin")
    )


def test_extract_scores_returns_null_for_json_with_trailing_content(spark):
    raw_scores = [
        "[[1,2,3],[1,2,4]]",
        '[[1,2,3],[1,2,4]],"end"',
        "[[1,2,3],[1,2,4]],0]",
    ]
    scores_df = extract_scores(
        create_dataframe(spark, list(enumerate(raw_scores)), "id int, scores string")
    )
    assert rows_of(scores_df) == [(0, 3.0, 4.0), (1, None, None), (2, None, None)]


def test_second_refresh_ingests_late_arriving_rows(
    spark, sources, tiny_dir, settings, tmp_path
):
    id_columns = {"call_records": "call_id", "bureau_events": "bureau_id"}
    settings = settings.replace(
        table_paths={feed: f"{tmp_path}/{feed}.parquet" for feed in id_columns}
    )
    for is_late in (False, True):
        for feed, key in id_columns.items():
            batch_df = getattr(sources, feed).filter((F.hash(key) % 4 == 0) == is_late)
            batch_df.write.parquet(settings.table_paths[feed], mode="append")
        refreshed_df = refresh_feature_table(spark, tiny_dir, settings)
    assert set(collect_first_column(refreshed_df.select("change_kind"))) == {
        "updated",
        "unchanged",
    }
    feature_table = KeyedTable(
        spark, f"{settings.output_dir}/current_features", ["application_id"]
    )
    assert rows_of(feature_table.read()) == rows_of(
        build_feature_table(sources, DEFAULTS)
    )


def test_restart_fails_without_saved_features_when_rebuild_is_disabled(
    spark, tiny_dir, settings
):
    with pytest.raises(IncompleteOutputError, match="Nothing has been saved"):
        training_table_restart(
            spark, tiny_dir, settings.replace(rebuild_features=False)
        )


def test_restart_reads_only_saved_features_and_labels(
    spark, small_dir, saved_features, tmp_path
):
    settings = saved_features.replace(
        table_paths={"ltv_labels": f"{small_dir}/ltv_labels.parquet"}
    )
    initial_rows, restart_rows = (
        rows_of(job(spark, str(tmp_path), settings))
        for job in (training_table, training_table_restart)
    )
    exported_df = read_saved_csv(spark, settings, "training_table_csv")
    assert initial_rows == restart_rows
    assert (exported_df.count(), len(exported_df.columns)) == (len(initial_rows), 97)


def test_restart_rejects_partially_written_features(spark, tiny_dir, settings):
    Path(
        Workspace(spark, settings.output_dir).new_version(FEATURE_TABLE, "parquet")
    ).mkdir(parents=True)
    with pytest.raises(IncompleteOutputError):
        training_table_restart(spark, tiny_dir, settings)


def test_every_stage_is_saved_with_flat_schema(spark, saved_features):
    workspace = Workspace(spark, saved_features.output_dir)
    column_counts = {
        "application": 26,
        "audit": 31,
        "zcta": 20,
        "county": 5,
        "bureau": 20,
    }
    assert {
        stage: len(workspace.load(f"{stage}_features").columns)
        for stage in column_counts
    } == column_counts
    assert len(workspace.load(FEATURE_TABLE).columns) == 96


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, small_dir, saved_features, tmp_path, monkeypatch
):
    sources = Sources.from_folder(spark, small_dir)
    table = KeyedTable(spark, str(tmp_path), ["application_id"])
    initial_sources, new_batch = split_sources_by_date(
        sources, datetime.date(2022, 7, 10)
    )
    table.replace(build_feature_table(initial_sources, DEFAULTS))
    # The new batch fits under this broadcast threshold, but the full feeds do not.
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 60_000)
    changes_df = merge_arrivals(table, sources, new_batch, DEFAULTS)
    assert set(collect_first_column(changes_df.select("change_kind"))) == {
        "inserted",
        "updated",
    }
    assert merge_arrivals(table, sources, new_batch, DEFAULTS).isEmpty()
    assert rows_of(table.read()) == rows_of(
        Workspace(spark, saved_features.output_dir).load(FEATURE_TABLE)
    )


def test_train_and_test_splits_are_saved_separately(spark, small_dir, saved_features):
    settings = saved_features.replace(test_share=0.5, scale_on_all_rows=True)
    scaled_df = model_input_min_max(spark, small_dir, settings)
    for split in ("train", "test"):
        saved_df = read_saved_csv(spark, settings, f"model_input_min_max_{split}")
        assert sorted(map(int, collect_first_column(saved_df))) == sorted(
            collect_first_column(scaled_df.filter(F.col("split") == split))
        )
    assert saved_df.count() == pytest.approx(scaled_df.count() / 2, rel=0.1)
    assert (len(saved_df.columns), saved_df.columns[-2:]) == (78, ["gender", "ltv"])
    assert scaled_df.filter(
        "array_min(tu_numbers) < 0 OR array_max(jrn_numbers) > 1"
    ).isEmpty()


def test_model_input_rejects_unknown_excluded_column(spark, small_dir, saved_features):
    with pytest.raises(ValueError, match="owner_mail"):
        model_input(
            spark,
            small_dir,
            saved_features.replace(unwanted_application_columns=["owner_mail"]),
        )


def test_missing_labels_can_be_filled_instead_of_dropped(
    spark, small_dir, saved_features
):
    sources = Sources.from_folder(spark, small_dir)
    filled_df = build_model_input(sources, saved_features.replace(label_fill=0.0))
    filtered_df = build_model_input(sources, saved_features)
    assert (
        filled_df.count()
        == clean_labels(sources.ltv_labels).count()
        > filtered_df.count()
    )


def test_feature_matrix_stores_feature_names_in_metadata(
    spark, small_dir, saved_features
):
    matrix_df = numeric_feature_matrix(spark, small_dir, saved_features)
    names = matrix_df.schema["features"].metadata["names"]
    assert (
        names == sorted(names)
        and len(names) == len(matrix_df.first().features)
        and "ltv" not in names
    )


def test_reports_carrier_with_duplicate_flat_rates(spark, tiny_dir, settings, caplog):
    priced_df = sales_ltv_flat(spark, tiny_dir, settings)
    (duplicate_carrier,) = set(
        collect_first_column(priced_df.filter("rate_rows > 1").select("carrier"))
    )
    assert duplicate_carrier in caplog.text
    assert rows_of(
        Workspace(spark, settings.output_dir).load("repeated_flat_carriers")
    ) == [(duplicate_carrier, 2)]
    assert (
        read_saved_csv(spark, settings, "labelled_sales").count() == priced_df.count()
    )


def test_audits_are_saved_without_constant_columns(spark, sources, tiny_dir, settings):
    constant_names = collect_first_column(
        constant_columns(spark, tiny_dir, settings).filter("is_constant")
    )
    saved_df = Workspace(spark, settings.output_dir).load("informative_audits")
    assert constant_names and rows_of(saved_df) == rows_of(
        sources.lead_audits.drop(*constant_names)
    )
