"""Evaluate and log group-mean baselines on the sales data."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.models.baseline import GroupMeanModel
from leadvalue.models.evaluation import (
    adjusted_r2,
    error_metrics,
    error_quantiles,
    with_median_error,
)
from leadvalue.models.run_log import flatten_metrics
from leadvalue.operators.splits import SPLIT, TRAIN, filter_split
from leadvalue.plans.inputs.sales import build_split_sales
from leadvalue.plans.sales.preparation import repartition_sales
from leadvalue.plans.training.run import open_run_log
from leadvalue.session import run_concurrently
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace
from leadvalue.sources.schemas import LABEL
from leadvalue.storage import cut_lineage

BASELINE_GROUP = "carrier_hc"
CANDIDATE_GROUPS = ("carrier_hc", "state", "gender")
ERROR_PERCENTS = (50, 90, 99)


def regression_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute regression metrics per split for the baseline that predicts each carrier's mean label."""
    model, predictions = _fit_and_predict(
        _materialize_sales(spark, data_dir, settings, [BASELINE_GROUP]), BASELINE_GROUP
    )
    return with_median_error(error_metrics(predictions), predictions).select(
        SPLIT,
        "n_rows",
        "mae",
        "median_abs_error",
        "rmse",
        "r2",
        adjusted_r2(F.col("r2"), model.n_rows, n_features=1).alias("adjusted_r2"),
        "mean_prediction",
        "mean_stdev",
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper quantiles of the carrier baseline's absolute errors without a sort."""
    _, predictions = _fit_and_predict(
        _labelled_sales(Sources.from_folder(spark, data_dir, settings), settings),
        BASELINE_GROUP,
    )
    return error_quantiles(predictions, ERROR_PERCENTS)


def run_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Log the carrier, state and gender baselines, then return the run log with the best run flagged."""
    sales = _materialize_sales(spark, data_dir, settings, CANDIDATE_GROUPS)
    log = open_run_log(Workspace.for_job(spark, "baselines", settings))

    def log_baseline(group_col: str) -> None:
        _, predictions = _fit_and_predict(sales, group_col)
        metrics = flatten_metrics(
            error_metrics(predictions).select(SPLIT, "mae", "rmse").collect()
        )
        log.append(
            f"by_{group_col}", {"group_column": group_col}, metrics, {"target": LABEL}
        )

    run_concurrently(
        spark,
        [functools.partial(log_baseline, group_col) for group_col in CANDIDATE_GROUPS],
    )
    return log.mark_best("rmse_test").select(
        "run_name",
        "params.group_column",
        "tags.target",
        "metrics.mae_train",
        "metrics.mae_test",
        "metrics.rmse_train",
        "metrics.rmse_test",
        "is_best",
    )


def _labelled_sales(sources: Sources, settings: Settings) -> DataFrame:
    return build_split_sales(sources, settings).filter(F.isnotnull(LABEL))


def _materialize_sales(
    spark: SparkSession, data_dir: str, settings: Settings, group_cols: Sequence[str]
) -> DataFrame:
    """Materialize only the columns a baseline needs, to avoid rehashing every sale ID on each pass."""
    sales = _labelled_sales(
        repartition_sales(Sources.from_folder(spark, data_dir, settings)), settings
    )
    return cut_lineage(sales.select(SPLIT, LABEL, *group_cols))


def _fit_and_predict(
    sales: DataFrame, group_col: str
) -> tuple[GroupMeanModel, DataFrame]:
    model = GroupMeanModel.fit(filter_split(sales, TRAIN), group_col, LABEL)
    return model, model.predict(sales)
