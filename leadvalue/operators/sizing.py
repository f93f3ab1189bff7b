"""Size-based broadcast and repartition decisions. Sizes come from file listings and footers; no rows are read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadvalue import storage
from leadvalue.operators.columns import quote

BROADCAST_BYTES = 16 * 2**20

_MIN_BYTES_PER_TASK = 256 * 2**10
# A table with more files than this is assumed to have enough read parallelism.
_MAX_FILES_TO_INSPECT = 8


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of a plan's inputs. Sources of unknown size, such as JDBC, count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast, assuming it has no more rows than its input."""
    return input_bytes(table) <= BROADCAST_BYTES


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a freshly read table by ``key`` if its Parquet row groups would use at most half of the cores.

    The shuffle pays off before expensive per-row work, such as writing CSV. Other tables are returned unchanged.
    """
    spark = rows.sparkSession
    n_partitions = min(
        spark.sparkContext.defaultParallelism, input_bytes(rows) // _MIN_BYTES_PER_TASK
    )
    files = rows.inputFiles() if n_partitions > 1 else []
    if not 0 < len(files) <= _MAX_FILES_TO_INSPECT or not all(
        file.endswith(".parquet") for file in files
    ):
        return rows
    n_row_groups = sum(storage.count_row_groups(spark, file) for file in files)
    return (
        rows.repartition(n_partitions, quote(key))
        if 2 * n_row_groups <= n_partitions
        else rows
    )
