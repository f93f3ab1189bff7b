"""Route each application to the carrier with the highest predicted LTV."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadvalue.models.model import PREDICTION, LtvModel
from leadvalue.models.recipe import SQUARED_LOSS
from leadvalue.operators.columns import string_array_sql, coalesce_columns
from leadvalue.operators.splits import TRAIN, filter_split
from leadvalue.plans.inputs.real import ROW_NO
from leadvalue.plans.scoring.applications import (
    materialize_model_input,
    materialize_features,
)
from leadvalue.plans.training import recipes
from leadvalue.plans.training.run import TrainingRun
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace

CARRIER_MODEL = "carrier_model"
MAX_CARRIERS = 1000


def train_carrier_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and log the real model with carrier as a feature, saving it with the carriers seen in training."""
    sources = Sources.from_folder(spark, data_dir, settings)
    return _fit(materialize_features(sources, settings), sources, settings).publish()


def route_applications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save each application's best carrier by predicted LTV, and the gain over its current carrier.

    If ``settings.model_path`` points to a saved carrier model, training is skipped and no labels are read.
    """
    features_df, model = _get_features_and_model(
        Sources.from_folder(spark, data_dir, settings), settings
    )
    candidates = F.expr(string_array_sql(model.choices["carrier"]))
    current_carrier = F.col("own_carrier")
    scored_df = _score_carriers(
        features_df,
        model,
        F.array_union(candidates, F.array(current_carrier)),
        settings,
    )

    sort_key = F.struct((-F.col(PREDICTION)).alias("loss"), "carrier")
    routes_df = scored_df.groupBy("application_id", "own_carrier").agg(
        F.max(
            F.when(F.col("carrier").eqNullSafe(current_carrier), F.col(PREDICTION))
        ).alias("current_prediction"),
        F.min(F.when(F.array_contains(candidates, F.col("carrier")), sort_key)).alias(
            "best"
        ),
    )
    routes_df = routes_df.selectExpr(
        "application_id",
        "own_carrier AS carrier",
        f"{len(model.choices['carrier'])} AS n_candidates",
        "current_prediction",
        "best.carrier AS best_carrier",
        "-best.loss AS best_prediction",
        "-best.loss - current_prediction AS gain",
    )
    return Workspace.for_job(spark, "routes", settings).save("routes", routes_df)


def rank_carriers_per_application(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each application, rank the carriers seen in training by descending predicted LTV."""
    features_df, model = _get_features_and_model(
        Sources.from_folder(spark, data_dir, settings), settings
    )
    rank_window = Window.partitionBy("application_id").orderBy(
        F.desc(PREDICTION), "carrier"
    )
    return _score_carriers(
        features_df, model, F.expr(string_array_sql(model.choices["carrier"])), settings
    ).select(
        "application_id",
        "carrier",
        F.col("carrier").eqNullSafe(F.col("own_carrier")).alias("is_current"),
        PREDICTION,
        F.row_number().over(rank_window).alias("rank_no"),
    )


def _fit(features_df: DataFrame, sources: Sources, settings: Settings) -> TrainingRun:
    model_input_df = materialize_model_input(
        features_df, sources, settings, keep=["carrier"]
    )
    carrier_rows = (
        filter_split(model_input_df, TRAIN)
        .select("carrier")
        .dropna()
        .distinct()
        .take(MAX_CARRIERS + 1)
    )
    if len(carrier_rows) > MAX_CARRIERS:
        raise ValueError(
            f"More than {MAX_CARRIERS} carriers are too many to offer to every applicant."
        )
    workspace = Workspace.for_job(sources.spark, CARRIER_MODEL, settings)
    # Routing only uses the predicted mean, and the mean trees are the same whether or not variance is fitted.
    config = recipes.REAL.replace(loss=SQUARED_LOSS).under(settings)
    run = TrainingRun.fit(
        CARRIER_MODEL, workspace, model_input_df, [ROW_NO], config, settings
    )
    model = dataclasses.replace(
        run.model, choices={"carrier": sorted(name for (name,) in carrier_rows)}
    )
    return dataclasses.replace(run, model=model)


def _get_features_and_model(
    sources: Sources, settings: Settings
) -> tuple[DataFrame, LtvModel]:
    """Return the features and carrier model, training and saving one first if ``settings.model_path`` is unset."""
    features_df = materialize_features(sources, settings)
    model_path = settings.model_path
    if not model_path:
        run = _fit(features_df, sources, settings)
        run.publish()
        model_path = run.workspace.current_version(f"{CARRIER_MODEL}/model")
    model = LtvModel.load(sources.spark, model_path)
    model.require_category("carrier")
    if "carrier" not in model.choices:
        raise ValueError(
            f"The model at {model_path} was saved without its carriers; use one from train_carrier_model."
        )
    return features_df, model.without_variance()


def _score_carriers(
    features_df: DataFrame, model: LtvModel, carriers: Column, settings: Settings
) -> DataFrame:
    # Repartition before exploding to one row per carrier, so selecting the best carrier needs no extra shuffle.
    applications_df = coalesce_columns(features_df, settings.unite_tokens).repartition(
        "application_id"
    )
    applications_df = applications_df.withColumn("own_carrier", F.col("carrier"))
    return model.predict_alternatives(
        applications_df, "carrier", carriers, ["application_id", "own_carrier"]
    )
