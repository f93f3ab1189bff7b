"""Feature vectors in Arrow batches: dense as arrays, or sparse as structs of ``size``, ``indices`` and ``values``."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class SparseEntries(NamedTuple):
    """A batch of sparse vectors as a matrix of this ``shape`` in coordinate (COO) format. Omitted entries are 0."""

    shape: tuple[int, int]
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> SparseEntries:
        """Extract the entries from a non-empty batch of sparse vectors."""
        indices = vectors.field("indices")
        values = vectors.field("values").flatten().to_numpy()
        row_indices = np.arange(len(vectors)).repeat(indices.value_lengths().to_numpy())
        return cls(
            (len(vectors), vectors.field("size")[0].as_py()),
            row_indices,
            indices.flatten().to_numpy(),
            values,
        )


def is_sparse(vectors: pa.Array) -> bool:
    """Return whether a batch uses the sparse representation."""
    return pa.types.is_struct(vectors.type)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a batch of equal-length vectors to a dense matrix."""
    if not is_sparse(vectors):
        return (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
    entries = SparseEntries.of(vectors)
    matrix = np.zeros(entries.shape)
    matrix[entries.rows, entries.features] = entries.values
    return matrix
