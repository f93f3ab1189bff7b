"""Materialize intermediate tables in shared storage, so that losing an executor only costs a retry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadvalue import storage
from leadvalue.session import configured

# Session settings applied for the duration of each action that an operator triggers internally.
ACTION_SETTINGS = {
    # These actions' shuffle files are never read again once the action completes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default batch sizes suit short rows. With full documents, each copy of a batch takes tens of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table that outlives the call, so a lazy result can read it later."""
    return ScratchSpace(df.sparkSession).store(df)


class ScratchSpace:
    """Context manager for a computation's temporary tables. On exit, it deletes only the tables it wrote."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.release(*(table for table, _ in self._written))

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = storage.new_folder_path(self._spark, "corpus")
        with configured(self._spark, ACTION_SETTINGS):
            df.write.option("parquet.block.size", 16 * 2**20).parquet(
                path, compression="zstd"
            )
        table = self._spark.read.schema(df.schema).parquet(path)
        self._written.append((table, path))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the files backing tables returned by ``store``. The tables must not be read afterwards."""
        for table, path in self._written:
            if any(table is released for released in tables):
                hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(
                    self._spark._jsc.hadoopConfiguration()
                ).delete(hadoop_path, True)
