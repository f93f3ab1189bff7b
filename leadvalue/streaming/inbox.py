"""Streaming source for a landing directory of Parquet files."""

from __future__ import annotations

import contextlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leadvalue.operators.columns import (
    lowercase_columns,
    nullify_non_finite,
    require_columns,
)
from leadvalue.session import configured
from leadvalue.storage import join_path

# Use RocksDB: the streams retain one state row per key indefinitely, which would outgrow the heap.
_ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A stream's landing directory and ingestion options.

    Attributes:
        folder: The directory to watch. Files must be placed in it atomically.
        progress_dir: A shared directory for streaming checkpoints. A query restarted with the same
            directory resumes where it stopped.
        files_per_batch: The maximum number of files per micro-batch, which bounds the work on a backlog.
        interval: The trigger interval, such as ``"5 minutes"``. If unset, the query processes all
            available files and then stops, which suits scheduled runs.
        state_partitions: The number of state store partitions; defaults to the session's shuffle partitions.
            It cannot be changed after the query first starts, so size it for future key growth.
    """

    folder: str
    progress_dir: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the directory as a stream with the given schema, replacing non-finite numbers with null.

        Spark reads a missing column as null, so the columns are validated first if any files already exist.
        """
        with contextlib.suppress(AnalysisException):
            require_columns(
                lowercase_columns(spark.read.parquet(self.folder)),
                schema.names,
                self.folder,
            )
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark skips files over a week older than the newest one, such as restored files.
        return nullify_non_finite(
            reader.option("maxFileAge", "36500d").parquet(self.folder)
        )

    def for_each_batch(
        self, handler: Callable[[DataFrame], None], df: DataFrame, name: str
    ) -> StreamingQuery:
        """Start a query that passes the new and updated rows of each micro-batch to ``handler``.

        A batch is replayed after a failure, so the handler must be idempotent, such as an upsert.
        """
        writer = df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _batch_id: handler(batch_df)
        )
        return self._start(df.sparkSession, writer, name)

    def append_to(self, path: str, df: DataFrame, name: str) -> StreamingQuery:
        """Start appending rows to a Parquet table. Spark's file sink commits each batch exactly once."""
        return self._start(
            df.sparkSession, df.writeStream.format("parquet").option("path", path), name
        )

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        """Start the query. It copies the session config at startup, so the overrides are only temporary."""
        conf = {key: spark.conf.get(key, value) for key, value in _ROCKSDB.items()}
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with configured(spark, conf):
            return (
                writer.option("checkpointLocation", join_path(self.progress_dir, name))
                .trigger(**trigger)
                .start()
            )
