"""Versioned storage for job outputs.

Each save writes a new version: ``<root>/<name>/v00002.parquet`` supersedes ``v00001.parquet``.
Reruns never duplicate rows or delete files that are being read, and a failed run leaves existing
data intact. Expiring old versions is left to the storage layer's retention policy.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from leadvalue import storage
from leadvalue.settings import Settings
from leadvalue.sources.csv_files import write_csv
from leadvalue.sources.loader import load_table

logger = logging.getLogger(__name__)

_VERSION = re.compile(r"v(\d+)\..+")


class IncompleteOutputError(RuntimeError):
    """Raised when an output is missing or the job that wrote it did not finish."""


def list_versions(spark: SparkSession, directory: str) -> dict[int, str]:
    """Return version paths keyed by version number, oldest first, including incomplete versions."""
    matches = filter(
        None, map(_VERSION.fullmatch, storage.child_names(spark, directory))
    )
    return dict(
        sorted(
            (int(match[1]), storage.join_path(directory, match[0])) for match in matches
        )
    )


def version_path(directory: str, version: int, suffix: str) -> str:
    """Return the path of the given version in a directory."""
    return storage.join_path(directory, f"v{version:05d}.{suffix}")


class Workspace:
    """A directory of named, versioned outputs. Each output supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, settings: Settings
    ) -> Workspace:
        """Return a workspace rooted at ``settings.output_dir`` or, if unset, at a new directory in shared storage."""
        return cls(
            spark, settings.output_dir or storage.new_folder_path(spark, job_name)
        )

    def path(self, name: str) -> str:
        """Return the directory of an output."""
        return storage.join_path(self.root, name)

    def has(self, name: str) -> bool:
        """Return whether any version of an output exists, even an incomplete one."""
        return bool(list_versions(self.spark, self.path(name)))

    def new_version(self, name: str, suffix: str) -> str:
        """Return the path for the next version of an output."""
        directory = self.path(name)
        path = version_path(
            directory, max(list_versions(self.spark, directory), default=0) + 1, suffix
        )
        logger.info("Writing %s", path)
        return path

    def current_version(self, name: str) -> str:
        """Return the path of an output's latest version.

        Raises ``IncompleteOutputError`` if that version is incomplete, rather than silently using stale data.
        """
        versions = list_versions(self.spark, self.path(name))
        if not versions:
            raise IncompleteOutputError(f"Nothing has been saved at {self.path(name)}.")
        latest_path = versions[max(versions)]
        if not storage.is_complete(self.spark, latest_path):
            raise IncompleteOutputError(f"{latest_path} is only half written.")
        return latest_path

    def save(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Save a DataFrame as Parquet and read it back, which also truncates its lineage."""
        path = self.new_version(name, "parquet")
        storage.writer_with_success_marker(df).parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_csv(self, name: str, df: DataFrame) -> str:
        """Save a DataFrame as CSV for consumers outside Spark and return its path."""
        path = self.new_version(name, "csv")
        write_csv(df, path)
        return path

    def load(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return load_table(self.spark, self.current_version(name))
