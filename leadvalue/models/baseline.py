"""Group-mean baseline for evaluating boosted models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.models.model import PREDICTION, VARIANCE
from leadvalue.operators.columns import quote
from leadvalue.operators.joins import look_up
from leadvalue.storage import store_lookup


@dataclass(frozen=True)
class GroupMeanModel:
    """Predicts the mean and population variance of the training labels in a row's group.

    Null is treated as its own group. Groups unseen in training fall back to the overall mean and variance.
    """

    group: str
    by_group: DataFrame
    n_rows: int
    overall_mean: float | None
    overall_variance: float | None

    @classmethod
    def fit(cls, df: DataFrame, group_col: str, label_col: str) -> GroupMeanModel:
        """Fit the model in a single scan of the labelled training data."""
        aggregations = [
            F.avg(quote(label_col)).alias(PREDICTION),
            F.var_pop(quote(label_col)).alias(VARIANCE),
        ]
        group_stats = store_lookup(
            df.groupBy(quote(group_col)).agg(
                F.count("*").alias("_n_rows"), *aggregations
            )
        )
        n_rows, mean = group_stats.selectExpr(
            "sum(_n_rows)", f"sum(_n_rows * {PREDICTION}) / sum(_n_rows)"
        ).first()
        # Law of total variance: within-group variance plus between-group variance.
        mean_squared_deviation = (
            F.col(VARIANCE) + (F.col(PREDICTION) - F.lit(mean)) ** 2
        )
        (variance,) = group_stats.select(
            F.sum(F.col("_n_rows") * mean_squared_deviation) / F.sum("_n_rows")
        ).first()
        return cls(group_col, group_stats.drop("_n_rows"), n_rows or 0, mean, variance)

    def predict(self, df: DataFrame) -> DataFrame:
        """Append the ``prediction`` and ``variance`` columns."""
        defaults = {PREDICTION: self.overall_mean, VARIANCE: self.overall_variance}
        joined_df = look_up(
            df, self.by_group, [self.group], usually_small=True, nulls_match=True
        )
        return joined_df.withColumns(
            {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
        )
