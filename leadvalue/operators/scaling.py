"""Numeric feature scaling, with statistics fitted on one DataFrame and applied to any other.

MLlib's scalers work on vectors, use the sample standard deviation and map a constant column to 0.5. These
keep columns flat, use the population standard deviation and map a constant column to 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.operators.columns import quote
from leadvalue.operators.profile import describe_numbers

STANDARDIZE = "standardize"
MIN_MAX = "min_max"

# The (offset, scale) pair for each scaling method, computed from a row of describe_numbers.
_OFFSET_AND_SCALE = {
    STANDARDIZE: lambda stats: (stats.mean_value, stats.stddev_value),
    MIN_MAX: lambda stats: (stats.min_value, stats.max_value - stats.min_value),
}


@dataclass(frozen=True)
class Scaler:
    """Scales each column to ``(value - offset) / scale``, or to 0 if its scale is 0."""

    origin_and_unit: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], method: str = STANDARDIZE
    ) -> Scaler:
        """Compute scaling parameters for the given columns in one pass. Fit on training rows only."""
        if method not in _OFFSET_AND_SCALE:
            raise ValueError(
                f"Unknown scaling '{method}'; choose from {', '.join(_OFFSET_AND_SCALE)}."
            )
        column_stats = describe_numbers(df, columns).filter("n_present > 0").collect()
        params = {
            stats.column_name: _OFFSET_AND_SCALE[method](stats)
            for stats in column_stats
        }
        return cls({name: params.get(name, (0.0, 0.0)) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with scaled values. Values outside the fitted range are not clipped."""
        return df.withColumns(
            {
                name: F.expr(
                    f"({quote(name)} - {offset!r}D) / {scale!r}D" if scale else "0D"
                )
                for name, (offset, scale) in self.origin_and_unit.items()
            }
        )
