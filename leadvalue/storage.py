"""Utilities for the storage shared by all executors.

Intermediate results are written to the directory set by ``spark.checkpoint.dir``, so they survive
executor loss. These functions never delete or overwrite a file.
"""

from __future__ import annotations

import contextlib
import re
import tempfile
import uuid
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
# Transfer in chunks: bytes are sent to the JVM as text, which both sides copy several times.
_CHUNK_BYTES = 2**18


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="leadvalue-")
    if checkpoint_dir is None or not _plain_path(spark, checkpoint_dir).is_relative_to(
        _plain_path(spark, folder)
    ):
        sc.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(
        get_shared_folder(spark), "leadvalue", f"{purpose}-{uuid.uuid4().hex}"
    )


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that multiple actions can reuse the result."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store_lookup(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike ``cut_lineage``, this gives accurate size statistics and pruning."""
    spark = rows.sparkSession
    path = new_folder_path(spark, "lookup")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df.to(rows.schema.toNullable()) if partition_by else stored_df


def join_path(folder: str, *names: str) -> str:
    """Join path parts with slashes, leaving a scheme such as ``s3a://`` intact."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker for ``is_complete``, even if the cluster disables it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the Spark write to ``folder`` committed."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add a ``_SUCCESS`` marker to a directory that was not written by a single Spark job."""
    write_text(spark, join_path(folder, "_SUCCESS"), "")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file; fail if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path, False)) as stream:
        for offset in range(0, len(content), _CHUNK_BYTES):
            stream.write(content[offset : offset + _CHUNK_BYTES])


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small binary file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b""))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fail if it already exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_bytes(spark, path).decode()


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Count the row groups in a Parquet file from ``inputFiles``. A scan cannot split a row group."""
    jvm = spark._jvm
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with contextlib.closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def _plain_path(spark: SparkSession, path: str) -> PurePosixPath:
    return PurePosixPath(urlsplit(qualify_path(spark, path)).path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, supporting every scheme Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
