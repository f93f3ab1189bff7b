"""Read and write directories of XLSX workbooks as DataFrames. Each workbook is processed by a single task."""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadvalue import storage
from leadvalue.operators.columns import quote
from leadvalue.operators.ordering import number_rows_by_group
from leadvalue.session import add_package_to_worker_path
from leadvalue.sources import worksheet
from leadvalue.sources.text_tables import apply_types, nullify_missing_values

ROWS_PER_WORKBOOK = 50_000
_ROWS_PER_BATCH = 10_000
# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {
    scheme: scheme for scheme in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
} | {"s3a": "s3"}


def read_workbooks(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the first sheet of a workbook, or of every workbook under a directory, into one DataFrame.

    Each sheet's first row is its header. Columns are matched by name across workbooks, in any order.
    Columns in ``schema`` are required in every workbook and cast to their declared types; the rest are inferred.
    Cells with a date or time format are parsed as such, and kept as ISO strings if the column is undeclared.
    """
    add_package_to_worker_path(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="[!~]*.[xX][lL][sS][xX]", recursiveFileLookup=True
    )
    files_df = reader.load(path).select("path", "content")
    required_cols = [name.lower() for name in schema.names] if schema else []

    def parse_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            header = next(filter(None, worksheet.read_first_sheet(file["content"])), {})
            missing_cols = set(required_cols) - {
                name.lower() for name in header.values()
            }
            if missing_cols:
                raise ValueError(
                    f"{file['path']} lacks the columns {', '.join(sorted(missing_cols))}."
                )
            arrays = [
                pa.array(header.values(), pa.string()),
                pa.array(header.keys(), pa.int32()),
            ]
            yield pa.record_batch(arrays, names=["name", "position"])

    headers_df = (
        files_df.mapInArrow(parse_headers, "name string, position int")
        .groupBy("name")
        .min("position")
    )
    column_names = [
        name
        for name, _ in sorted(headers_df.collect(), key=lambda header: header[::-1])
    ] or required_cols
    if not column_names:
        raise FileNotFoundError(f"There is no workbook with a header at {path}.")

    def parse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            sheet = worksheet.read_first_sheet(content.as_py())
            position_by_name = {
                name: position
                for position, name in next(filter(None, sheet), {}).items()
            }
            while rows := list(itertools.islice(sheet, _ROWS_PER_BATCH)):
                columns = (
                    [row.get(position_by_name.get(name)) for row in rows]
                    for name in column_names
                )
                yield pa.record_batch(
                    [pa.array(cells, pa.string()) for cells in columns],
                    names=column_names,
                )

    raw_df = files_df.mapInArrow(
        parse_rows,
        StructType([StructField(name, StringType()) for name in column_names]),
    )
    string_cols = {
        field.name.lower() for field in schema or () if field.dataType == StringType()
    }
    return apply_types(
        nullify_missing_values(
            raw_df, [name for name in column_names if name.lower() in string_cols]
        ),
        schema,
    )


def write_workbooks(
    rows: DataFrame,
    path: str,
    *,
    one_per: str | None = None,
    sheets: Sequence[str] = ("Sheet1",),
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
    date_system: int = 1900,
) -> int:
    """Write a DataFrame to a new directory of workbooks and return the number of files written.

    Each file is written to a temporary path, then moved to a deterministic name based on its group and part.
    A retried or speculative task therefore overwrites its own output instead of duplicating or corrupting it.

    Args:
        one_per: Column to partition by. Each value gets one workbook, or several above ``rows_per_workbook`` rows.
        sheets: Names of the sheets to write. Each gets the same rows, e.g. an editable copy and a reference copy.
        date_system: The Excel date system, 1900 or 1904.
    """
    spark = rows.sparkSession
    column_names = rows.columns
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} already exists.")
    add_package_to_worker_path(spark)
    output_uri = to_arrow_uri(storage.qualify_path(spark, path))

    def write_workbook(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        group, part = (value.as_py() for value in key)
        slug = re.sub(r"[^A-Za-z0-9]+", "-", group or "").strip("-")[:60] or "rows"
        file_name = f"{slug}-{hashlib.sha1(repr(group).encode()).hexdigest()[:16]}-{part:05d}.xlsx"
        sheet_rows = [
            column_names,
            *zip(*(table[name].to_pylist() for name in column_names)),
        ]
        file_system, output_dir = arrow_fs.FileSystem.from_uri(output_uri)
        file_system.create_dir(output_dir)
        temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(
                worksheet.build_workbook(dict.fromkeys(sheets, sheet_rows), date_system)
            )
        file_system.move(temp_path, f"{output_dir}/{file_name}")
        return pa.table({"file_name": [file_name]})

    workbook_groups = _assign_workbooks(rows, one_per, rows_per_workbook).groupBy(
        "_group", "_part"
    )
    workbook_count = workbook_groups.applyInArrow(
        write_workbook, "file_name string"
    ).count()
    storage.mark_complete(spark, path)
    return workbook_count


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to the PyArrow URI that tasks write to, raising on unsupported schemes."""
    scheme, _, rest = hadoop_uri.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Workbooks cannot be written to {scheme}:, only to {', '.join(_ARROW_SCHEMES)}."
        )
    return f"{_ARROW_SCHEMES[scheme]}:{rest}"


def _assign_workbooks(rows: DataFrame, one_per: str | None, max_rows: int) -> DataFrame:
    """Add ``_group`` and ``_part`` columns that split each group into parts of at most ``max_rows`` rows."""
    group_key = F.col(quote(one_per)) if one_per else F.lit(None)
    # Materialized row IDs distinguish duplicate rows, so that they too can be distributed across tasks.
    indexed_df = storage.cut_lineage(
        rows.withColumns(
            {"_group": group_key.cast("string"), "_id": F.monotonically_increasing_id()}
        )
    )
    numbered_df = number_rows_by_group(indexed_df, ["_group"], ["_id"], "_place")
    return numbered_df.withColumn(
        "_part", F.expr(f"(_place - 1) DIV {max_rows:d}")
    ).drop("_id", "_place")
