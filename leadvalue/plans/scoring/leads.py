"""Score leads before they apply, using only lead source, lead type and audit data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.models.model import LtvModel
from leadvalue.operators.columns import find_single_column, prefix_columns
from leadvalue.operators.joins import look_up
from leadvalue.plans.families import AUDIT
from leadvalue.plans.features.applications import build_extract
from leadvalue.plans.features.audits import (
    LEAD_PRODUCT,
    TOKEN,
    first_measures_per_token,
)
from leadvalue.plans.inputs.real import ROW_NO
from leadvalue.plans.inputs.tables import to_model_input
from leadvalue.plans.labels.label_file import (
    LABEL_ROW,
    LABELLED_APPLICATION,
    clean_labels,
)
from leadvalue.plans.training import recipes
from leadvalue.plans.training.run import TrainingRun
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace
from leadvalue.sources.schemas import LABEL
from leadvalue.storage import store_lookup

LEAD_MODEL = "lead_model"

_OUTPUT_COLUMNS = (
    "leadid",
    "lead_source",
    "lead_type",
    f"{AUDIT}response_audit_entity_value",
    "has_applied",
)


def build_lead_features(sources: Sources) -> DataFrame:
    """Return one row per Medicare lead with its source, type and audit measures (null if unaudited)."""
    leads_df = sources.leads.filter(F.col("product") == LEAD_PRODUCT).select(
        "leadid", "lead_source", "lead_type", TOKEN
    )
    measures_df = prefix_columns(first_measures_per_token(sources.lead_audits), AUDIT)
    return look_up(
        leads_df.distinct(), measures_df, {TOKEN: AUDIT + TOKEN}, scatter_by="leadid"
    ).drop(TOKEN)


def score_leads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict and save the LTV of every lead, using a model trained on leads that converted to a sale.

    If ``settings.model_path`` points to a saved lead model, training is skipped and no labels are read.
    """
    sources = Sources.from_folder(spark, data_dir, settings)
    workspace = Workspace.for_job(spark, LEAD_MODEL, settings)
    applications_df = store_lookup(
        build_extract(sources, settings)
        .selectExpr("application_id", "lead_id AS leadid")
        .dropna()
    )
    leads_df = build_lead_features(sources)
    leads_df = look_up(
        leads_df,
        applications_df.select("leadid").distinct(),
        ["leadid"],
        matched="has_applied",
        one_to_one=True,
    )
    leads_df = store_lookup(leads_df)

    model_path = settings.model_path
    if not model_path:
        labels_df = clean_labels(sources.ltv_labels)
        labels_df = labels_df.withColumnsRenamed(
            {LABEL_ROW: ROW_NO, find_single_column(labels_df, LABEL): LABEL}
        )
        sales_df = look_up(
            labels_df,
            applications_df,
            {LABELLED_APPLICATION: "application_id"},
            how="inner",
        )
        sales_df = look_up(sales_df, leads_df, ["leadid"], how="inner")
        model_input_df = store_lookup(
            to_model_input(sales_df, ROW_NO, ["leadid", "has_applied"], settings)
        )
        TrainingRun.fit(
            LEAD_MODEL,
            workspace,
            model_input_df,
            [ROW_NO],
            recipes.LEADS.under(settings),
            settings,
        ).publish()
        model_path = workspace.current_version(f"{LEAD_MODEL}/model")
    return workspace.save(
        "lead_scores",
        LtvModel.load(spark, model_path).predict(leads_df, _OUTPUT_COLUMNS),
    )
