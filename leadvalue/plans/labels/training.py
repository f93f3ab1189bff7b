"""The main job: build the training table by joining each label to its application's features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadvalue.operators.columns import (
    find_columns_containing,
    find_single_column,
    select_columns,
    coalesce_columns,
)
from leadvalue.operators.joins import look_up
from leadvalue.plans.families import POST_SALE, compact_view
from leadvalue.plans.features.table import (
    FEATURE_TABLE,
    open_feature_table,
    save_feature_table,
)
from leadvalue.plans.labels.label_file import (
    LABEL_ROW,
    LABELLED_APPLICATION,
    clean_labels,
)
from leadvalue.session import run_concurrently
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace
from leadvalue.sources.schemas import LABEL

TRAINING_TABLE = "training_table"


def attach_labels(
    features: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Left join the cleaned labels to their application features, returning one row per label row.

    The amount is renamed to ``ltv``, and columns matching ``settings.unite_tokens`` are coalesced. Label file
    columns are excluded from coalescing to prevent target leakage.
    """
    keyed_features = features.withColumn("_id", features["application_id"])
    df = look_up(
        labels, keyed_features, {LABELLED_APPLICATION: "_id"}, scatter_by=LABEL_ROW
    )
    df = select_columns(df, [*features.columns, *labels.columns])
    df = df.withColumnRenamed(find_single_column(df, LABEL), LABEL)
    return coalesce_columns(
        df,
        settings.unite_tokens,
        exclude=[LABEL, *find_columns_containing(df, POST_SALE)],
    )


def build_training_table(sources: Sources, settings: Settings) -> DataFrame:
    """Build the training table as a single query plan, without writing output."""
    builders = [
        lambda: open_feature_table(sources, settings),
        lambda: clean_labels(sources.ltv_labels),
    ]
    return attach_labels(*run_concurrently(sources.spark, builders), settings)


def training_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the training table from the raw tables and save it as Parquet and CSV.

    The feature table is saved before labels are joined. If ``settings.rebuild_features`` is disabled, the job
    resumes from that saved table and the label file is the only source it reads.
    """
    sources = Sources.from_folder(spark, data_dir, settings)
    workspace = Workspace.for_job(spark, TRAINING_TABLE, settings)
    labels = clean_labels(sources.ltv_labels)
    if settings.rebuild_features:
        features = save_feature_table(sources, settings, workspace)
    else:
        features = workspace.load(FEATURE_TABLE)
    training_df = workspace.save(
        TRAINING_TABLE, attach_labels(features, labels, settings)
    )
    workspace.save_csv(f"{TRAINING_TABLE}_csv", training_df)
    return compact_view(training_df, pack_application=True)


def training_table_restart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the training table from the saved feature table, e.g. after a failure or when new labels arrive.

    If the output folder has no feature table, one is built and saved first; if ``settings.rebuild_features``
    is disabled, an error is raised instead. A partially written table is always rejected.
    """
    workspace = Workspace.for_job(spark, TRAINING_TABLE, settings)
    if settings.rebuild_features and not workspace.has(FEATURE_TABLE):
        save_feature_table(
            Sources.from_folder(spark, data_dir, settings), settings, workspace
        )
    return training_table(
        spark,
        data_dir,
        settings.replace(output_dir=workspace.root, rebuild_features=False),
    )


def unite_with_fallback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Coalesce each application's ZIP, state, city and gender across feeds, skipping placeholder strings.

    The training table treats placeholders such as ``None`` as valid values. This report shows what the other
    feeds could fill in, and records the source of each ZIP in ``zip_source``.
    """
    features = open_feature_table(
        Sources.from_folder(spark, data_dir, settings), settings
    )
    coalesced_df = coalesce_columns(
        features,
        settings.unite_tokens,
        placeholders=settings.placeholders,
        traced=["zip"],
    )
    output_cols = {"application_id", "zip_source", *settings.unite_tokens}
    return select_columns(
        coalesced_df, [name for name in coalesced_df.columns if name in output_cols]
    )
