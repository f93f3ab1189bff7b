"""Working on Arrow batches inside tasks, where rows of uneven length are one flat array and its offsets."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from leadvalue.llm.scratch import ACTION_SETTINGS
from leadvalue.session import configured, add_package_to_worker_path

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 2**20
_SUM_CHUNK_SIZE = 2**13


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``work`` on the batches of each task. It yields lists of columns, which are converted to ``schema``."""
    add_package_to_worker_path(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def convert(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            typed = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_fields, strict=True)
            ]
            yield pa.record_batch(typed, schema=arrow_fields)

    return rows.mapInArrow(convert, fields)


def sum_partition_arrays(
    rows: DataFrame,
    work: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    dtype,
) -> np.ndarray:
    """Add up the arrays of a fixed shape that ``work`` computes for each task that has rows.

    The arrays are cut into parts that are summed on the executors, so one array is collected however many tasks ran.
    """

    def cut(batches: Batches):
        first = next(iter(batches), None)
        if first is not None:
            flat = (
                work(itertools.chain([first], batches))
                .astype(dtype, copy=False)
                .ravel()
            )
            for start in range(0, len(flat), _SUM_CHUNK_SIZE):
                if (part := flat[start : start + _SUM_CHUNK_SIZE]).any():
                    yield [[start], [part.tobytes()]]

    def add(batches: Batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, part in zip(batch["start"].to_pylist(), batch["part"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    part.as_buffer(), dtype
                )
        yield [list(sums), [part.tobytes() for part in sums.values()]]

    parts = map_batches(rows, cut, "start long, part binary").repartition("start")
    total = np.zeros(shape, dtype)
    with configured(rows.sparkSession, ACTION_SETTINGS):
        sums = map_batches(parts, add, "start long, part binary").collect()
    for start, part in sums:
        total.reshape(-1)[start : start + _SUM_CHUNK_SIZE] = np.frombuffer(part, dtype)
    return total


def split_batches(
    batches: Batches, *columns: str, most_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their binary ``columns`` hold about ``most_bytes``, or one long row more."""
    for batch in batches:
        sizes = sum(pc.binary_length(batch[name]).to_numpy() for name in columns)
        bounds = [
            *find_run_starts(lengths_to_offsets(sizes)[:-1] // most_bytes),
            len(sizes),
        ]
        yield from (
            batch.slice(start, stop - start)
            for start, stop in itertools.pairwise(bounds)
        )


def unpack_binary(
    values: pa.BinaryArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Read a binary column as one flat array of ``dtype`` and the offsets of its rows."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if offsets[-1] == 0:
        return np.zeros(0, dtype), offsets
    _, starts, data = values.buffers()
    first = np.frombuffer(
        starts, np.int64 if values.type == pa.large_binary() else np.int32
    )[values.offset]
    return (
        np.frombuffer(data[first : first + offsets[-1]], dtype),
        offsets // np.dtype(dtype).itemsize,
    )


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The reverse of ``unpack``."""
    buffers = [
        None,
        pa.py_buffer((offsets * flat.itemsize).astype(np.int32)),
        pa.py_buffer(flat.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts in a flat array, and at last where the array ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length`` one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def row_sums(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row, as a double that does not depend on the other rows."""
    sums = np.zeros(len(offsets) - 1)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(flat, offsets[:-1][filled], dtype=np.float64)
    return sums
