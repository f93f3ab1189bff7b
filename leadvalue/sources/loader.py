"""Load and save tables in any of the supported file formats."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadvalue.operators.columns import nullify_non_finite
from leadvalue.sources.csv_files import read_csv, write_csv
from leadvalue.sources.schemas import LABEL, conform
from leadvalue.sources.workbooks import read_workbooks, write_workbooks

logger = logging.getLogger(__name__)

_READERS = {
    ".csv": read_csv,
    ".xlsx": read_workbooks,
    ".parquet": lambda spark, path, _schema: spark.read.parquet(path),
}
_WRITERS = {
    ".csv": write_csv,
    ".xlsx": write_workbooks,
    ".parquet": lambda df, path: df.write.parquet(path),
}


def load_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Load a file or directory as CSV, XLSX or Parquet, based on the suffix of ``path``.

    Non-finite numbers become null. If ``schema`` is given, the table is validated and cast to match it.
    An unsupported suffix logs a warning and returns an empty DataFrame with only the label column.
    """
    suffix = _suffix(path)
    if suffix not in _READERS:
        logger.warning(
            "%s does not end in %s; no rows are loaded.", path, ", ".join(_READERS)
        )
        return spark.range(0).select(F.lit(None).cast("double").alias(LABEL))
    df = _READERS[suffix](spark, path, schema)
    return conform(df, schema, path) if schema else nullify_non_finite(df)


def load_table_parts(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Load the parts of one table. A column that is a string in any part is read as a string in all of them.

    Otherwise, ZIP codes in a CSV part without placeholders would be inferred as numeric and lose leading zeros.
    """
    dfs_by_path = {path: load_table(spark, path) for path in paths}
    string_cols = {
        name
        for df in dfs_by_path.values()
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    string_schema = StructType(
        [StructField(name, StringType()) for name in string_cols]
    )
    for path, df in dfs_by_path.items():
        if any(name in string_cols and dtype != "string" for name, dtype in df.dtypes):
            dfs_by_path[path] = nullify_non_finite(
                _READERS[_suffix(path)](spark, path, string_schema)
            )
    return [dfs_by_path[path] for path in paths]


def save_table(df: DataFrame, path: str) -> None:
    """Write CSV, XLSX or Parquet files to a new directory, based on the suffix of ``path``."""
    if _suffix(path) not in _WRITERS:
        raise ValueError(f"{path} must end in {', '.join(_WRITERS)}.")
    _WRITERS[_suffix(path)](df, path)


def _suffix(path: str) -> str:
    return posixpath.splitext(path.rstrip("/"))[1].lower()
