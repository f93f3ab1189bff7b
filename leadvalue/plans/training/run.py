"""Shared training workflow: fit a model, score the train and test splits, and save and log the results."""

from __future__ import annotations

import dataclasses
import functools
import logging
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadvalue.models.attribution import Attributions
from leadvalue.models.evaluation import adjusted_r2, error_metrics, with_median_error
from leadvalue.models.fitting import TrainingSet
from leadvalue.models.model import LtvModel
from leadvalue.models.recipe import Recipe
from leadvalue.models.run_log import RunLog, flatten_metrics
from leadvalue.operators.splits import TEST, filter_split
from leadvalue.session import run_concurrently
from leadvalue.settings import Settings
from leadvalue.sources import Workspace
from leadvalue.sources.schemas import LABEL
from leadvalue.storage import cut_lineage

logger = logging.getLogger(__name__)

RUN_LOG = "run_log"


@dataclasses.dataclass(frozen=True)
class TrainingRun:
    """A model fitted on a table's training split, with methods to save and log its results.

    All artifacts are saved under ``<workspace>/<name>/``, except the run log, which is shared across runs.
    """

    name: str
    workspace: Workspace
    training: TrainingSet
    model: LtvModel
    settings: Settings

    @classmethod
    def fit(
        cls,
        name: str,
        workspace: Workspace,
        df: DataFrame,
        key_cols: Sequence[str],
        config: Recipe,
        settings: Settings,
        label: str = LABEL,
    ) -> TrainingRun:
        """Fit on a materialized, labelled DataFrame. All columns except the keys, split and label are features."""
        training_set = TrainingSet.prepare(df, key_cols, config, settings, label)
        return cls(name, workspace, training_set, training_set.fit(config), settings)

    @functools.cached_property
    def scored(self) -> DataFrame:
        """The keys, split, label and model outputs for every row."""
        return cut_lineage(self.model.predict_encoded(self.training.encoded))

    def publish(
        self, *reports: Callable[[], object], median_error: bool = False
    ) -> DataFrame:
        """Save the model, metrics and any additional ``reports``, log the run, and return the scored rows."""
        actions = [
            self.save_model,
            functools.partial(self.save_metrics, median_error),
            *reports,
        ]
        model_path, metrics_df, *_ = run_concurrently(self.workspace.spark, actions)
        self.log(metrics_df, model=model_path)
        return self.scored

    def save(self, report_name: str, df: DataFrame) -> DataFrame:
        """Save a report table alongside the model."""
        return self.workspace.save(f"{self.name}/{report_name}", df)

    def save_model(self) -> str:
        """Save the model and return its path."""
        return save_model(self.workspace, self.name, self.model)

    def save_metrics(self, median_error: bool = False) -> DataFrame:
        """Save the row count, feature count and error metrics for each split."""
        n_features = self.model.encoder.width
        metrics_df = error_metrics(
            self.scored, label=self.training.label.name
        ).withColumns(
            {
                "adjusted_r2": adjusted_r2(
                    F.col("r2"), self.training.label.n_rows, n_features
                ),
                "n_features": F.lit(n_features),
            }
        )
        if median_error:
            metrics_df = with_median_error(
                metrics_df, self.scored, self.training.label.name
            )
        return self.save("metrics", metrics_df)

    def log(self, metrics_df: DataFrame, **tags: str) -> None:
        """Append the model parameters and ``metrics_df`` (one row per split) to the run log."""
        metrics = flatten_metrics(metrics_df.collect())
        logger.info("%s: %s", self.name, metrics)
        run_name = self.settings.run_name or self.name
        tags = {"target": self.training.label.name, **tags}
        log_run(self.workspace, run_name, self.model, metrics, tags, self.settings)

    def save_explanation(
        self, split: str = TEST, tops: Sequence[int] = (), against_values: bool = False
    ) -> None:
        """Save feature importances for one split, ranked by mean absolute Shapley value.

        Args:
            tops: Save a top-N ranking for each given N, instead of a single ranking of all features.
            against_values: Also save the distribution of Shapley values by feature value for the ranked features.
        """
        max_features = max(tops, default=self.model.encoder.width)
        split_df = filter_split(self.training.encoded, split)
        attributions = self.model.explain_encoded(split_df, at_least=max_features)
        if against_values:
            attributions = Attributions(
                cut_lineage(attributions.rows), attributions.names
            )
            self.save(
                f"attribution_by_value_{split}", attributions.distribution(max_features)
            )
        importance_df = self.save(
            f"importance_{split}_top{max_features}",
            attributions.importance(max_features),
        )
        for top_n in set(tops) - {max_features}:
            self.save(
                f"importance_{split}_top{top_n}",
                importance_df.filter(F.col("rank_no") <= top_n),
            )


def open_run_log(workspace: Workspace) -> RunLog:
    """Return the workspace's run log."""
    return RunLog(workspace.spark, workspace.path(RUN_LOG))


def log_run(
    workspace: Workspace,
    name: str,
    model: LtvModel,
    metrics: Mapping,
    tags: Mapping,
    settings: Settings,
) -> None:
    """Log a run under ``settings.experiment``. User tags in ``settings.tags`` override the job's tags."""
    tags = {"user": workspace.spark.sparkContext.sparkUser(), **tags, **settings.tags}
    open_run_log(workspace).append(
        name, model.parameters, metrics, tags, settings.experiment
    )


def save_model(workspace: Workspace, name: str, model: LtvModel) -> str:
    """Save a new version of the named model and return its path."""
    path = workspace.new_version(f"{name}/model", "model")
    model.save(path)
    return path


def summary_table(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of per-trial or per-tree metrics, using Arrow to avoid Python worker tasks."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([pa.array(values) for values in zip(*records)], struct_type.names),
        struct_type,
    )
