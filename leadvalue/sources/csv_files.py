"""Read and write CSV files with a header row, using RFC 4180 quoting so that any text round-trips."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from leadvalue.operators.columns import apply_sql_template
from leadvalue.operators.sizing import input_bytes
from leadvalue.sources.text_tables import apply_types, nullify_missing_values
from leadvalue.storage import writer_with_success_marker

logger = logging.getLogger(__name__)

# By default, Spark escapes quotes with a backslash, treats NUL as an escape character, and trims values on write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Files that may contain multiline values are not splittable, so keep output files small.
ROWS_PER_FILE = 500_000
# Above this average file size, it is worth an extra scan to check whether the files are splittable.
LARGE_FILE_BYTES = 512 * 2**20
_BYTES_PER_TASK = 128 * 2**20


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files to a new directory, with nulls as empty fields and arrays and maps as JSON."""
    nested_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (ArrayType, MapType))
    ]
    serialized_df = (
        rows.withColumns(apply_sql_template(nested_cols, "to_json({0})"))
        if nested_cols
        else rows
    )
    writer_with_success_marker(serialized_df).options(
        **_DIALECT, **_MICROSECOND_TIMESTAMP_FORMATS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns, replacing common missing-value tokens with null.

    All files must have the same header. Large files are split across tasks unless they contain multiline
    values, detected by unbalanced quotes on a line. In that case, the data is repartitioned after the scan.
    """
    lines_df = spark.read.text(path)
    is_large = input_bytes(lines_df) > LARGE_FILE_BYTES * len(lines_df.inputFiles())
    can_split = (
        is_large
        and lines_df.filter(
            """(length(value) - length(replace(value, '"'))) % 2 = 1"""
        ).isEmpty()
    )
    df = spark.read.options(
        **_DIALECT, multiLine=not can_split, enforceSchema=False
    ).csv(path)
    if is_large and not can_split:
        logger.warning(
            "Values in %s span lines, so one task must parse each file. Deliver smaller files.",
            path,
        )
        df = df.repartition(
            max(
                spark.sparkContext.defaultParallelism,
                input_bytes(lines_df) // _BYTES_PER_TASK,
            )
        )
    return nullify_missing_values(df)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory. Inferring types for columns not in ``schema`` takes an extra scan."""
    return apply_types(read_csv_text(spark, path), schema)
