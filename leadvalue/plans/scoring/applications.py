"""Application scoring and call list prioritization."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadvalue.models.fitting import TrainingSet
from leadvalue.models.model import PREDICTION, LtvModel
from leadvalue.operators.columns import drop_columns, coalesce_columns
from leadvalue.operators.joins import look_up
from leadvalue.operators.splits import TRAIN, filter_split
from leadvalue.plans.features.table import open_feature_table
from leadvalue.plans.inputs.real import ROW_NO, training_table_to_model_input
from leadvalue.plans.labels.label_file import build_amounts, clean_labels
from leadvalue.plans.labels.training import attach_labels
from leadvalue.plans.training import recipes
from leadvalue.plans.training.real import REAL_MODEL
from leadvalue.plans.training.run import save_model
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace
from leadvalue.storage import cut_lineage

CALL_LIST_LENGTH = 100


def load_or_fit(
    spark: SparkSession,
    get_model_input: Callable[[], DataFrame],
    settings: Settings,
    with_variance: bool,
) -> LtvModel:
    """Load ``settings.model_path`` if set, else fit the real model on materialized data from ``get_model_input``."""
    if settings.model_path:
        return LtvModel.load(spark, settings.model_path)
    config = recipes.REAL.under(settings)
    training_set = TrainingSet.prepare(
        filter_split(get_model_input(), TRAIN), [ROW_NO], config, settings
    )
    return training_set.fit(config) if with_variance else training_set.fit_mean(config)


def get_or_create_model(
    features_df: DataFrame, sources: Sources, settings: Settings
) -> LtvModel:
    """Load the model at ``settings.model_path``. If no path is set, fit and save the real model first."""
    spark = sources.spark
    model_path = settings.model_path
    if not model_path:
        model = load_or_fit(
            spark,
            lambda: materialize_model_input(features_df, sources, settings),
            settings,
            with_variance=True,
        )
        model_path = save_model(
            Workspace.for_job(spark, REAL_MODEL, settings), REAL_MODEL, model
        )
    return LtvModel.load(spark, model_path)


def score(
    features_df: DataFrame, model: LtvModel, settings: Settings, keep: Sequence[str]
) -> DataFrame:
    """Coalesce features as in training and score them, passing through the ``keep`` columns. Supports streaming."""
    return model.predict(coalesce_columns(features_df, settings.unite_tokens), keep)


def score_applications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict LTV and its variance for every application, and flag those that already have a label."""
    sources = Sources.from_folder(spark, data_dir, settings)
    features_df = materialize_features(sources, settings)
    model = get_or_create_model(features_df, sources, settings)
    scored_df = _mark_labelled(
        score(features_df, model, settings, ["application_id"]), sources
    )
    return scored_df.select("application_id", "has_label", *model.output_schema.names)


def prioritize_applications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 100 unlabelled applications per state by predicted LTV, for agents to call first."""
    sources = Sources.from_folder(spark, data_dir, settings)
    features_df = materialize_features(sources, settings)
    model = load_or_fit(
        spark,
        lambda: materialize_model_input(features_df, sources, settings),
        settings,
        with_variance=False,
    )
    candidates_df = _mark_labelled(features_df, sources).filter(~F.col("has_label"))
    scored_df = cut_lineage(
        score(candidates_df, model, settings, ["state", "application_id"])
    )
    state_counts_df = scored_df.groupBy("state").agg(F.count("*").alias("n_candidates"))
    # Spark applies the row_number limit before the shuffle, so a large state cannot overload a single task.
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc(PREDICTION), "application_id")
    )
    top_n_df = scored_df.withColumn("rank_no", rank).filter(
        F.col("rank_no") <= CALL_LIST_LENGTH
    )
    call_list_df = look_up(top_n_df, state_counts_df, ["state"], nulls_match=True)
    return call_list_df.select(
        "state", "rank_no", "n_candidates", "application_id", PREDICTION
    )


def _mark_labelled(df: DataFrame, sources: Sources) -> DataFrame:
    labelled_ids_df = (
        build_amounts(sources).dropna().select("application_id").distinct()
    )
    return look_up(
        df, labelled_ids_df, ["application_id"], matched="has_label", one_to_one=True
    )


def materialize_features(sources: Sources, settings: Settings) -> DataFrame:
    """Return the feature table without PII, materialized once for both training and scoring."""
    drop_cols = [
        name
        for name in settings.unwanted_application_columns
        if name not in ("application_id", "carrier")
    ]
    features_df = drop_columns(open_feature_table(sources, settings), drop_cols)
    return cut_lineage(features_df) if settings.rebuild_features else features_df


def materialize_model_input(
    features_df: DataFrame,
    sources: Sources,
    settings: Settings,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build and materialize the model input from the output of ``materialize_features``."""
    training_df = attach_labels(features_df, clean_labels(sources.ltv_labels), settings)
    drop_cols = [
        name
        for name in settings.unwanted_application_columns
        if name in training_df.columns
    ]
    return cut_lineage(
        training_table_to_model_input(
            training_df, settings.replace(unwanted_application_columns=drop_cols), keep
        )
    )
