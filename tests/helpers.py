"""Test helpers for comparing DataFrames and inspecting query plans."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from leadvalue.sources import Sources

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_dataframe(
    spark: SparkSession, records: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows. Using Arrow is much faster than starting Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def rows_of(table: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted so that the order does not depend on partitioning."""
    return sorted(map(tuple, table.collect()), key=_sort_key)


def collect_first_column(table: DataFrame) -> list:
    """Collect the values of the first column in the order Spark returns them."""
    return [row[0] for row in table.collect()]


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in Sources.declared():
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(table: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the input tables."""
    relation = open_tables(data_dir).sql(sql)
    assert dict(table.dtypes) == dict(
        zip(relation.columns, (_spark_type(str(dtype)) for dtype in relation.types))
    )
    assert_same_rows(table.select(*relation.columns).collect(), relation.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that two lists contain the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert _is_close(found, wanted), f"{found} != {wanted}"


def executed_plan(table: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(table: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_sizes = Counter(
        table.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
