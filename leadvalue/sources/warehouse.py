"""Extract SQL query results from a relational warehouse over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadvalue.operators.columns import lowercase_columns
from leadvalue.storage import store_lookup


@dataclass(frozen=True)
class Warehouse:
    """JDBC connection settings. The database's JDBC driver must be on Spark's classpath.

    Attributes:
        url: The JDBC URL. Like ``options``, it is excluded from ``repr`` because it may contain credentials.
        options: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: Maximum number of concurrent connections per read.
        fetch_size: Rows fetched per round trip. Some JDBC drivers default to only ten.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    fetch_size: int = 10_000

    def read(
        self, spark: SparkSession, query: str, split_by: str | None = None
    ) -> DataFrame:
        """Return the result of ``query`` with lowercase column names.

        Every action on the result reruns the query, so persist it before reusing it.

        Args:
            split_by: The partition column: an evenly distributed integer column of the result, as written
                in the warehouse's SQL. Its range is split across connections, with nulls in the first
                partition. If omitted, a single task reads all rows, which only suits small lookup tables.
        """
        default_options = {
            "url": self.url,
            "fetchsize": self.fetch_size,
            "preferTimestampNTZ": True,
        }
        reader = (
            spark.read.format("jdbc").options(**default_options).options(**self.options)
        )
        if split_by:
            bounds_query = f"SELECT MIN({split_by}) AS low_key, MAX({split_by}) AS high_key FROM ({query}) q"
            ((lower_bound, upper_bound),) = (
                reader.option("dbtable", f"({bounds_query}) extremes").load().collect()
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=int(lower_bound),
                    upperBound=int(upper_bound),
                    numPartitions=self.connections,
                )
        return lowercase_columns(reader.option("dbtable", f"({query}) q").load())


def extract_table(
    spark: SparkSession,
    table: str,
    split_by: str | None = None,
    **warehouse_kwargs: Any,
) -> DataFrame:
    """Stage a warehouse table in shared storage. ``warehouse_kwargs`` are passed to ``Warehouse``.

    Staging ensures that the table is extracted only once, every step of a job sees the same snapshot, and
    comparisons follow Spark's rules for case and trailing spaces rather than the database's collation.
    """
    return store_lookup(
        Warehouse(**warehouse_kwargs).read(spark, f"SELECT * FROM {table}", split_by)
    )
