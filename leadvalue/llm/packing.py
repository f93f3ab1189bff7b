"""Pack tokenized documents into as few training sequences as possible, splitting only oversized documents.

Spark computes a histogram of chunk lengths, ``packing_plan`` converts it to patterns with repeat counts, and each
chunk is assigned a slot based on its rank by length. No task has to hold all chunks of a given length.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    pack,
    concat_ranges,
    split_batches,
)
from leadvalue.llm.columns import doc_id, utf8_bytes
from leadvalue.llm.packing_plan import PackingPlan, plan_patterns
from leadvalue.llm.scratch import store
from leadvalue.llm.tokenizing import encoder_for
from leadvalue.operators.ordering import add_exclusive_cumsum


def chunk_documents(
    docs_df: DataFrame, tokenizer_path: str, *, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of ``capacity`` tokens plus any remainder.

    A null or empty text produces one chunk containing only ``end_id``. Duplicate rows are chunked independently.

    Returns:
        ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``
        (little-endian unsigned 32-bit integers).
    """

    def tokenize_and_chunk(batches: Batches):
        for batch in split_batches(batches, "text"):
            ids, offsets = encoder_for(tokenizer_path).encode(batch["text"], end_id)
            n_chunks = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
            chunk_idx = concat_ranges(0, n_chunks)
            bounds = np.append(offsets[doc_idx] + chunk_idx * capacity, len(ids))
            yield [
                batch["doc_id"].take(doc_idx),
                chunk_idx,
                chunk_idx * capacity,
                np.diff(bounds),
                pack(ids, bounds),
            ]

    texts_df = docs_df.select(doc_id(), utf8_bytes().alias("text"))
    return map_batches(
        texts_df,
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame, *, capacity: int = 4096, max_chunks: int = 8
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` within the sequence, both 0-based and contiguous.

    Existing columns with these names are replaced and all others are preserved. Chunks of equal length are ordered
    by a hash of their id, so results are deterministic except among chunks with the same id, index and length.

    Args:
        chunks_df: Must contain ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Any other length
            raises an error.
        max_chunks: Maximum number of chunks per fitted pattern. Sequences packed from leftover chunks may have more.
    """
    row = F.struct("*").dropFields("sequence_id", "offset")
    stored_df = store(
        chunks_df.select(
            row.alias("row"), F.monotonically_increasing_id().alias("row_id")
        )
    )
    keys_df = stored_df.select(
        "row.length", F.xxhash64("row.doc_id", "row.piece").alias("draw"), "row_id"
    )
    slots_bc = chunks_df.sparkSession.sparkContext.broadcast(
        _Slots(plan_patterns(_length_histogram(keys_df, capacity), max_chunks))
    )

    def assign_slots(batches: Batches):
        for batch in batches:
            yield [batch["row_id"], *slots_bc.value.locate(batch["rank"].to_numpy())]

    ranked_df = add_exclusive_cumsum(keys_df, keys_df.columns, F.lit(1), "rank")
    slots_df = map_batches(
        ranked_df.select("row_id", "rank"),
        assign_slots,
        "row_id long, sequence_id long, offset long",
    )
    return stored_df.join(slots_df.hint("shuffle_hash"), "row_id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per sequence, with concatenated ``ids`` and per-chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.expr("struct(offset, doc_id, length, string(ids) AS ids)"))
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.array_join("pieces.ids", "").cast("binary").alias("ids"),
        )
    )


def _length_histogram(chunks_df: DataFrame, capacity: int) -> np.ndarray:
    counts = dict(
        chunks_df.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}."
        )
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


class _Slots:
    """The slots of a packing plan, sorted by length. The chunk with rank ``r`` is assigned to slot ``r``."""

    def __init__(self, plan: PackingPlan) -> None:
        runs, first_sequence_id = [], 0
        for pattern, repeats in sorted(plan.items(), reverse=True):
            offset = 0
            for length, group in itertools.groupby(pattern):
                run_size = len(list(group))
                runs.append((length, first_sequence_id, offset, run_size, repeats))
                offset += run_size * length
            first_sequence_id += repeats
        self._runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._first_ranks = lengths_to_offsets(self._runs[:, 3] * self._runs[:, 4])

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run_idx = np.searchsorted(self._first_ranks, ranks, side="right") - 1
        length, first_sequence_id, offset, run_size, _ = self._runs[run_idx].T
        repeat_idx, position = np.divmod(ranks - self._first_ranks[run_idx], run_size)
        return first_sequence_id + repeat_idx, offset + position * length
