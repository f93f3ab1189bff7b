"""Lift and calibration reports that validate the real-data model for lead routing. Both use only the test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadvalue.models.evaluation import calibration_table, lift_table
from leadvalue.operators.splits import TEST, filter_split
from leadvalue.plans.inputs.real import ROW_NO, build_model_input
from leadvalue.plans.scoring.applications import load_or_fit
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources
from leadvalue.sources.schemas import LABEL
from leadvalue.storage import cut_lineage


def prediction_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report lift by decile: how much actual value agents capture by calling the highest-scoring leads first."""
    return lift_table(
        _score_test_rows(spark, data_dir, settings, with_variance=False), [ROW_NO]
    )


def variance_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and observed dispersion by quintile, from lowest to highest predicted variance."""
    return calibration_table(
        _score_test_rows(spark, data_dir, settings, with_variance=True), [ROW_NO]
    )


def _score_test_rows(
    spark: SparkSession, data_dir: str, settings: Settings, with_variance: bool
) -> DataFrame:
    model_input = cut_lineage(
        build_model_input(Sources.from_folder(spark, data_dir, settings), settings)
    )
    model = load_or_fit(spark, lambda: model_input, settings, with_variance)
    return cut_lineage(model.predict(filter_split(model_input, TEST), [ROW_NO, LABEL]))
