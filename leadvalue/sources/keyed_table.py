"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue import storage
from leadvalue.operators.columns import quote
from leadvalue.operators.joins import anti_join
from leadvalue.operators.sizing import input_bytes
from leadvalue.sources.workspace import (
    IncompleteOutputError,
    list_versions,
    version_path,
)

# Version types: a full snapshot, the changes from one upsert, and the merged changes since the last snapshot.
_SNAPSHOT = "snapshot.parquet"
_CHANGES = "changes.parquet"
_MERGED_CHANGES = "merged.parquet"
_VERSION_IN_PATH = r"/v(\d+)\.\w+\.parquet/[^/]+$"
# Rewrite the snapshot only when the changes reach this fraction of its size.
_COMPACTION_THRESHOLD = 0.25


class KeyedTable:
    """A single-writer Parquet table with one row per key.

    An upsert writes only its own rows to a new directory, which becomes visible once Spark commits it.
    Upserts are therefore atomic and idempotent, and their cost is independent of table size. To keep
    reads cheap, changes are compacted after ``compact_after`` upserts: they are merged with each other
    or, once large enough, into the snapshot.

    A writer lists the directory only before its first write, then tracks the live versions in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.compact_after = compact_after
        self._last_number = 0
        self._written: tuple[str | None, list[str]] | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self._live_versions())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, _SNAPSHOT)

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing existing rows with matching keys. Keys must be unique within ``rows``."""
        self._write(rows, _CHANGES)
        snapshot_path, change_paths = self._live_versions()
        if len(change_paths) < self.compact_after:
            return
        changes_df = self._latest_of(change_paths)
        if snapshot_path and input_bytes(
            changes_df
        ) < _COMPACTION_THRESHOLD * input_bytes(self.spark.read.parquet(snapshot_path)):
            self._write(changes_df, _MERGED_CHANGES)
        else:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current state of the table. Later upserts do not affect the returned DataFrame."""
        snapshot_path, change_paths = self._live_versions()
        if not change_paths:
            if not snapshot_path:
                raise IncompleteOutputError(f"Nothing has been saved at {self.path}.")
            return self.spark.read.parquet(snapshot_path)
        changes_df = self._latest_of(change_paths)
        if not snapshot_path:
            return changes_df
        return anti_join(
            self.spark.read.parquet(snapshot_path), changes_df, self.keys
        ).unionByName(changes_df)

    def _write(self, rows: DataFrame, version_type: str) -> None:
        snapshot_path, change_paths = self._live_versions()
        self._last_number = (
            self._last_number or max(list_versions(self.spark, self.path), default=0)
        ) + 1
        path = version_path(self.path, self._last_number, version_type)
        storage.writer_with_success_marker(rows).parquet(path)
        if version_type == _SNAPSHOT:
            self._written = path, []
        else:
            self._written = snapshot_path, (
                [path, *change_paths] if version_type == _CHANGES else [path]
            )

    def _latest_of(self, change_paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.parquet(*change_paths)
        if len(change_paths) == 1:
            return df
        version = F.regexp_extract(
            F.col("_metadata.file_path"), _VERSION_IN_PATH, 1
        ).cast("bigint")
        latest_row = F.max_by(F.struct(*map(quote, df.columns)), "_version").alias(
            "_row"
        )
        return (
            df.withColumn("_version", version)
            .groupBy(*map(quote, self.keys))
            .agg(latest_row)
            .select("_row.*")
        )

    def _live_versions(self) -> tuple[str | None, list[str]]:
        """Return the paths of the latest committed snapshot, if any, and the committed changes to apply to it."""
        if self._written:
            return self._written
        change_paths: list[str] = []
        for path in reversed(list_versions(self.spark, self.path).values()):
            is_superseded = (
                bool(change_paths)
                and change_paths[-1].endswith(_MERGED_CHANGES)
                and not path.endswith(_SNAPSHOT)
            )
            if not is_superseded and storage.is_complete(self.spark, path):
                if path.endswith(_SNAPSHOT):
                    return path, change_paths
                change_paths.append(path)
        return None, change_paths
