"""Column families: a column's prefix identifies its source feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadvalue.operators.columns import numeric_columns, pack_columns

AUDIT = "jrn_"
CENSUS = "zcta_"
BUREAU = "tu_"
# Only available after the sale, so excluded from features to avoid leakage.
POST_SALE = "post_raw_"

FEED_PREFIXES = (AUDIT, CENSUS, BUREAU)


def get_column_family(column: str) -> str:
    """Return a column's prefix without the trailing underscore, or ``base`` for application columns."""
    return next(
        (
            prefix[:-1]
            for prefix in (*FEED_PREFIXES, POST_SALE)
            if column.startswith(prefix)
        ),
        "base",
    )


def compact_view(df: DataFrame, pack_application: bool = False) -> DataFrame:
    """Pack each feed's numeric columns into one array to make a wide table easier to inspect.

    Jobs return this view but save the flat table. With ``pack_application``, the application's own ``int``
    columns are also packed into ``app_numbers``.
    """
    numeric_cols = numeric_columns(df)
    groups = {
        f"{prefix}numbers": [name for name in numeric_cols if name.startswith(prefix)]
        for prefix in FEED_PREFIXES
    }
    if pack_application:
        groups["app_numbers"] = [
            name
            for name, data_type in df.dtypes
            if data_type == "int" and get_column_family(name) == "base"
        ]
    return pack_columns(df, groups)
