"""Summarize per-row attributions as feature importances and attribution distributions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.operators.ordering import top_n_rows
from leadvalue.operators.profile import bin_number, name_at

VALUES = "feature_values"
ATTRIBUTIONS = "attributions"


@dataclass(frozen=True)
class Attributions:
    """Rows whose ``feature_values`` and ``attributions`` arrays have one element per feature in ``names``."""

    rows: DataFrame
    names: Sequence[str]

    def importance(self, top_n: int) -> DataFrame:
        """Rank the ``top_n`` features by mean absolute attribution."""
        return self._leading(top_n).select("feature", "rank_no", "mean_abs_attribution")

    def distribution(self, top_n: int, bins: int = 10) -> DataFrame:
        """Compute attribution statistics for the ``top_n`` features over equal-width bins of each feature's values.

        This scans ``rows`` twice.
        """
        # Safe to broadcast: there is at most one row per feature, regardless of input size.
        value_ranges = F.broadcast(
            self._leading(top_n).select("position", "low", "high")
        )
        return (
            self._cells()
            .join(value_ranges, "position")
            .groupBy(
                "position",
                bin_number(F.col("value"), F.col("low"), F.col("high"), bins).alias(
                    "bin_no"
                ),
            )
            .agg(
                F.count("*").alias("n_rows"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                F.avg("attribution").alias("mean_attribution"),
                F.min("attribution").alias("min_attribution"),
                F.max("attribution").alias("max_attribution"),
            )
            .withColumn("position", name_at(F.col("position"), self.names))
            .withColumnRenamed("position", "feature")
        )

    def _cells(self) -> DataFrame:
        # Plain posexplode adds a filter on the array, from which Spark infers 2 ** len(names) constraints.
        exploded_df = self.rows.selectExpr(
            VALUES, f"posexplode_outer({ATTRIBUTIONS}) AS (position, attribution)"
        )
        return exploded_df.selectExpr(
            "position", f"{VALUES}[position] AS value", "attribution"
        )

    def _leading(self, top_n: int) -> DataFrame:
        feature_stats = (
            self._cells()
            .groupBy("position")
            .agg(
                F.avg(F.abs("attribution")).alias("mean_abs_attribution"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
        )
        named_stats = feature_stats.withColumn(
            "feature", name_at(F.col("position"), self.names)
        )
        # Round to nine decimals so that floating-point summation order does not break ties between features.
        return top_n_rows(
            named_stats,
            [-F.round("mean_abs_attribution", 9), F.col("feature")],
            top_n,
            "rank_no",
        )
