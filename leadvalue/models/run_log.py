"""A queryable log of training runs."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadvalue.operators.splits import SPLIT
from leadvalue.settings import DEFAULT_EXPERIMENT
from leadvalue.storage import join_path

_RUN = pa.schema(
    {
        "experiment": pa.string(),
        "run_name": pa.string(),
        "logged_at": pa.timestamp("us", tz="UTC"),
        "params": pa.map_(pa.string(), pa.string()),
        "metrics": pa.map_(pa.string(), pa.float64()),
        "tags": pa.map_(pa.string(), pa.string()),
    }
)


class RunLog:
    """An append-only Parquet table of runs. Parameters, metrics and tags are map columns that accept arbitrary keys.

    Each run is written to its own partition, so concurrent appends are safe and never modify other runs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def append(
        self,
        run_name: str,
        params: Mapping[str, object],
        metrics: Mapping[str, float | None],
        tags: Mapping[str, object],
        experiment: str = DEFAULT_EXPERIMENT,
    ) -> str:
        """Record a run and return its ``run_id``."""
        run = {
            "experiment": experiment,
            "run_name": run_name,
            "logged_at": datetime.datetime.now(datetime.UTC),
            "params": _stringify_values(params),
            "metrics": dict(metrics),
            "tags": _stringify_values(tags),
        }
        run_id = str(uuid.uuid4())
        run_df = self.spark.createDataFrame(pa.Table.from_pylist([run], _RUN))
        run_df.write.parquet(join_path(self.path, f"run_id={run_id}"))
        return run_id

    def read(self) -> DataFrame:
        """Read all logged runs."""
        return self.spark.read.parquet(self.path)

    def mark_best(self, metric: str) -> DataFrame:
        """Return all runs, with ``is_best`` flagging the one with the lowest ``metric``. Run name breaks ties."""
        runs_df = self.read().withColumn(
            "_score", F.try_element_at("metrics", F.lit(metric))
        )
        best_df = runs_df.dropna(subset="_score").agg(
            F.min_by("run_id", F.struct("_score", "run_name", "run_id"))
        )
        return runs_df.withColumn(
            "is_best", F.col("run_id").eqNullSafe(best_df.scalar())
        ).drop("_score")


def flatten_metrics(rows: Iterable[Row]) -> dict[str, float | None]:
    """Flatten one row of metrics per dataset split into a dictionary with keys such as ``rmse_test``."""
    return {
        f"{name}_{row[SPLIT]}": value
        for row in rows
        for name, value in row.asDict().items()
        if name != SPLIT
    }


def _stringify_values(values: Mapping[str, object]) -> dict[str, str | None]:
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }
