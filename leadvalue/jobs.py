"""Registry of batch jobs by name. Each takes ``(spark, data_dir, settings)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadvalue.plans.evaluation import baselines, held_out
from leadvalue.plans.features import (
    applications,
    audits,
    bureau,
    geography,
    lateness,
    refresh,
    table,
)
from leadvalue.plans.inputs import blend
from leadvalue.plans.inputs import real as real_inputs
from leadvalue.plans.inputs import sales as sales_inputs
from leadvalue.plans.labels import label_file, training
from leadvalue.plans.labels import reports as label_reports
from leadvalue.plans.profiling import drift, feeds, stages
from leadvalue.plans.sales import preparation, pricing
from leadvalue.plans.sales import reports as sales_reports
from leadvalue.plans.scoring import applications as scoring
from leadvalue.plans.scoring import leads, routing
from leadvalue.plans.training import blended as blended_models
from leadvalue.plans.training import comparisons, experiments, searches
from leadvalue.plans.training import real as real_models
from leadvalue.plans.training import sales as sales_models
from leadvalue.settings import Settings

Job = Callable[[SparkSession, str, Settings], DataFrame]

JOBS_BY_SUBJECT: Mapping[str, Sequence[Job]] = {
    "Features": [
        applications.application_extract,
        applications.application_features,
        audits.audit_features,
        audits.audit_event_dates,
        geography.zcta_features,
        geography.county_features,
        bureau.bureau_features,
        table.feature_table,
        refresh.refresh_feature_table,
        training.unite_with_fallback,
    ],
    "Labels": [
        label_file.label_table,
        training.training_table,
        training.training_table_restart,
        label_reports.label_histogram,
        label_reports.ltv_by_lead_source,
    ],
    "Synthetic sales": [
        preparation.prepared_sales,
        pricing.rate_card,
        pricing.sales_ltv_by_state,
        pricing.sales_ltv_flat,
        sales_reports.preview_sales,
        sales_reports.ltv_by_carrier_and_age,
        sales_reports.flat_versus_state_pricing,
    ],
    "Model input": [
        real_inputs.model_input,
        real_inputs.model_input_standardized,
        real_inputs.model_input_min_max,
        real_inputs.masked_model_input,
        real_inputs.numeric_feature_matrix,
        blend.blended_training_set,
        sales_inputs.sales_model_input,
        sales_inputs.random_split,
        sales_inputs.ordered_split,
        sales_inputs.one_hot_sales,
        sales_inputs.category_codes,
        sales_inputs.zip_target_encoding,
    ],
    "Training": [
        real_models.train_real_model,
        real_models.train_absolute_loss_model,
        real_models.train_numeric_model,
        real_models.train_leaf_limited_model,
        real_models.train_one_hot_model,
        real_models.train_compact_model,
        sales_models.train_sales_model,
        sales_models.model_save_reload,
        blended_models.train_blended_model,
        blended_models.validation_curve,
        routing.train_carrier_model,
        searches.tune_blended_model,
        searches.tune_real_model,
        experiments.track_experiments,
    ],
    "Evaluation": [
        baselines.regression_metrics,
        baselines.approx_error_quantiles,
        baselines.run_log,
        comparisons.compare_carrier_feature,
        comparisons.compare_feature_families,
        comparisons.compare_training_sources,
        held_out.prediction_lift,
        held_out.variance_calibration,
        sales_models.explain_predictions,
        blended_models.knowledge_uncertainty,
    ],
    "Scoring": [
        scoring.score_applications,
        scoring.prioritize_applications,
        routing.rank_carriers_per_application,
        routing.route_applications,
        leads.score_leads,
    ],
    "Data checks": [
        applications.dropped_applications,
        applications.unusable_application_fields,
        table.enrichment_coverage,
        lateness.late_feature_values,
        drift.feature_drift,
        label_reports.label_reconciliation,
        label_reports.label_versus_commission,
        preparation.carrier_names_seen,
        sales_reports.rate_coverage,
        blend.blend_side_comparison,
        stages.stage_shapes,
        stages.column_roles,
        stages.category_value_counts,
        feeds.column_cardinalities,
        feeds.approx_cardinalities,
        feeds.constant_columns,
        feeds.approx_frequent_keys,
    ],
}

JOBS: Mapping[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
