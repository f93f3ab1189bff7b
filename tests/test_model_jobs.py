"""Tests for the holdout accuracy and saved artifacts of model training jobs, run on the sample tables."""

from __future__ import annotations

import json
import math
import re
from pathlib import Path

import numpy as np
import pytest

from leadvalue.plans.definitions import resolve_sql_definition
from leadvalue.plans.evaluation import held_out
from leadvalue.plans.scoring import applications as scoring
from leadvalue.plans.scoring import leads, routing
from leadvalue.plans.training.run import open_run_log
from leadvalue.sources import Workspace
from tests.helpers import open_tables

SPLITS = ("train", "test")
EXACT_TEST_PERCENT = {"one_hot_model": 30, "compact_model": 33}


@pytest.fixture(scope="module")
def run(spark, small_dir, quick_models):
    return lambda job, **overrides: job(
        spark, small_dir, quick_models.replace(**overrides)
    ).toPandas()


@pytest.fixture(scope="module")
def defined(small_dir):
    return lambda name: open_tables(small_dir).sql(resolve_sql_definition(name)).df()


@pytest.fixture(scope="module")
def workspace(spark, quick_models):
    return Workspace(spark, quick_models.output_dir)


@pytest.fixture(scope="module")
def scores(run):
    return run(scoring.score_applications).set_index("application_id")


@pytest.fixture(scope="module")
def carrier_model(run, workspace):
    """Train a carrier model and return settings overrides with its saved path and an unreadable labels path."""
    assert_beats_mean_baseline(run(routing.train_carrier_model))
    return {
        "model_path": workspace.current_version("carrier_model/model"),
        "table_paths": {"ltv_labels": "none.csv"},
    }


@pytest.fixture(scope="module")
def offers(run, carrier_model):
    return run(routing.rank_carriers_per_application, **carrier_model)


def assert_beats_mean_baseline(scored_pdf):
    train, test = (scored_pdf[scored_pdf.split == split] for split in SPLITS)
    assert np.isfinite(scored_pdf.prediction).all()
    assert ((test.ltv - test.prediction) ** 2).mean() < 0.8 * (
        (test.ltv - train.ltv.mean()) ** 2
    ).mean()


def get_logged_runs(workspace, name_prefix):
    return (
        open_run_log(workspace)
        .read()
        .where(f"startswith(run_name, '{name_prefix}')")
        .collect()
    )


def test_scores_all_medicare_leads_using_lead_features(
    run, small_dir, defined, workspace
):
    scored_pdf = run(leads.score_leads)
    expected_ids = (
        open_tables(small_dir)
        .sql("SELECT DISTINCT leadid FROM leads WHERE product = 'MEDICARE'")
        .df()
        .leadid
    )
    assert (
        sorted(scored_pdf.leadid) == sorted(expected_ids)
        and np.isfinite(scored_pdf.prediction).all()
    )
    assert scored_pdf.has_applied.equals(
        scored_pdf.leadid.isin(defined("application_extract").lead_id.dropna())
    )
    model_metadata = json.loads(
        Path(workspace.current_version("lead_model/model"), "model.json").read_text()
    )
    assert len(model_metadata["input_schema"]["fields"]) == 32


def test_ranks_all_carriers_for_each_application(offers, scores):
    offers = offers.sort_values(
        ["application_id", "prediction", "carrier"], ascending=[True, False, True]
    )
    by_application = offers.groupby("application_id")
    assert len(offers) == len(scores) * offers.carrier.nunique()
    assert (offers.rank_no == by_application.cumcount() + 1).all()
    assert (
        by_application.is_current.sum().max() == 1
        and by_application.prediction.nunique().max() > 1
    )
