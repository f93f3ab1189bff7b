"""Read and write compressed token id files, sorted by ascending ``doc_id`` and decodable in parallel.

A folder contains ``manifest.json`` and ``blocks/``. The manifest stores the frequency table shared by all blocks and
each shard's starting token offset. It is written last and serves as the completion marker. ``blocks/`` has one Parquet
file per shard. Each row is an independent rANS block of whole documents: their ids and lengths, the encoded stream,
and checkpoints with checksums.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue import storage
from leadvalue.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    pack,
    split_batches,
    sum_partition_arrays,
    unpack_binary,
)
from leadvalue.llm.columns import nested_literal, doc_id, utf8_bytes
from leadvalue.llm.rans import Checkpoint, RansCodec, scale_counts
from leadvalue.llm.scratch import ScratchSpace
from leadvalue.llm.tokenizing import encoder_for

_FORMAT = "leadvalue-rans-1"
_BLOCK_FIELDS = """start_in_shard long, n_ids long, doc_ids array<long>, lengths array<long>, stream binary,
                   checkpoints array<struct<n_ids: long, first_word: long, states: binary, crc32: long>>"""
# Rows are about a megabyte each, so the writer must check the row group size after every row.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    block_ids: int = 2**20,
    checkpoint_ids: int = 2**19,
) -> None:
    """Tokenize every document, append ``end_id`` and write the token ids to a new folder.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first. Rows with a duplicate
    ``doc_id`` are all written, ordered deterministically by content.

    Args:
        block_ids: Number of tokens at which a block is flushed.
        checkpoint_ids: Number of tokens between checkpoints in a block. Decoding can start at any checkpoint.
    """
    spark = docs.sparkSession
    vocab_size = max(encoder_for(tokenizer_path).n_ids, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)

    def tokenize(batches: Batches):
        for batch in split_batches(batches, "text"):
            ids, offsets = encoder_for(tokenizer_path).encode(batch["text"], end_id)
            yield [batch["doc_id"], pack(ids.astype(id_type), offsets)]

    def count_tokens(batches: Batches) -> np.ndarray:
        id_chunks = (
            unpack_binary(batch["ids"], id_type)[0]
            for batch in split_batches(batches, "ids")
        )
        return sum(
            (np.bincount(ids, minlength=vocab_size) for ids in id_chunks),
            np.zeros(vocab_size, np.int64),
        )

    with ScratchSpace(spark) as scratch:
        texts = docs.select(doc_id(), utf8_bytes().alias("text"))
        tie_breakers = {
            "content": F.xxhash64("ids"),
            "row_id": F.monotonically_increasing_id(),
        }
        tokens = scratch.store(
            map_batches(texts, tokenize, "doc_id long, ids binary").withColumns(
                tie_breakers
            )
        )
        frequencies = scale_counts(
            sum_partition_arrays(
                tokens.select("ids"), count_tokens, (vocab_size,), np.int64
            )
        )

        sort_keys = ["doc_id", *tie_breakers]
        sorted_tokens = (
            tokens.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "ids")
        )
        encode = functools.partial(
            _encode_shard, frequencies, id_type, block_ids, checkpoint_ids
        )
        blocks = map_batches(sorted_tokens, encode, _BLOCK_FIELDS).withColumn(
            "shard", F.spark_partition_id()
        )
        blocks.write.options(**_SMALL_ROW_GROUPS).parquet(
            storage.join_path(folder, "blocks"), compression="none"
        )

    shard_sizes = dict(
        _read_blocks(spark, folder).groupBy("shard").sum("n_ids").collect()
    )
    shard_starts = itertools.accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0) + 1)),
        initial=0,
    )
    manifest = {
        "format": _FORMAT,
        "end_id": end_id,
        "shard_starts": list(shard_starts),
        "frequencies": frequencies.tolist(),
    }
    storage.write_text(
        spark, storage.join_path(folder, "manifest.json"), json.dumps(manifest)
    )


def read_token_files(
    spark: SparkSession, folder: str, first: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Decode the documents whose starting token offset is in ``[first, stop)``. Defaults to all documents.

    Only the checkpoints needed for these documents are decoded. A checksum mismatch fails the job.

    Returns:
        ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and ``ids`` (little-endian
        unsigned 32-bit integers).
    """
    manifest = json.loads(
        storage.read_text(spark, storage.join_path(folder, "manifest.json"))
    )
    if manifest["format"] != _FORMAT:
        raise ValueError(f"{folder} has the unknown format {manifest['format']!r}.")
    block_start = nested_literal(manifest["shard_starts"], "array<long>")[
        F.col("shard")
    ] + F.col("start_in_shard")
    blocks = (
        _read_blocks(spark, folder)
        .withColumn("start", block_start)
        .filter(f"start < {stop} AND start + n_ids > {first}")
    )
    decode = functools.partial(
        _decode_blocks, np.array(manifest["frequencies"], np.int32), first, stop
    )
    return map_batches(
        blocks, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_FIELDS}, shard int").parquet(
        storage.join_path(folder, "blocks")
    )


def _encode_shard(
    frequencies: np.ndarray,
    id_type: np.dtype,
    block_ids: int,
    checkpoint_ids: int,
    batches: Batches,
):
    codec, start = RansCodec(frequencies), 0
    for block in _rebatch_into_blocks(batches, block_ids * id_type.itemsize):
        ids, offsets = unpack_binary(block["ids"], id_type)
        stream, checkpoints = codec.encode(ids, checkpoint_ids)
        yield [
            [start],
            [len(ids)],
            [block["doc_id"].to_pylist()],
            [np.diff(offsets)],
            [stream],
            [checkpoints],
        ]
        start += len(ids)


def _rebatch_into_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in split_batches(batches, "ids", most_bytes=max(block_bytes // 16, 1)):
        buffer.append(batch)
        if sum(batch["ids"].total_values_length for batch in buffer) >= block_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_blocks(frequencies: np.ndarray, first: int, stop: int, batches: Batches):
    codec = RansCodec(frequencies)
    for batch in split_batches(batches, "stream"):
        for block in batch.to_pylist():
            doc_offsets = block["start"] + lengths_to_offsets(block["lengths"])
            first_doc, stop_doc = np.searchsorted(doc_offsets[:-1], [first, stop])
            if first_doc == stop_doc:
                continue
            doc_offsets = doc_offsets[first_doc : stop_doc + 1]
            checkpoints = [Checkpoint(**fields) for fields in block["checkpoints"]]
            checkpoint_offsets = block["start"] + lengths_to_offsets(
                [checkpoint.n_ids for checkpoint in checkpoints]
            )
            needed_idx = range(
                np.searchsorted(checkpoint_offsets, doc_offsets[0], side="right") - 1,
                np.searchsorted(checkpoint_offsets, doc_offsets[-1]),
            )
            ids = np.concatenate(
                [
                    codec.decode(block["stream"], checkpoints[index])
                    for index in needed_idx
                ]
            )
            yield [
                block["doc_ids"][first_doc:stop_doc],
                doc_offsets[:-1],
                np.diff(doc_offsets),
                pack(ids, doc_offsets - checkpoint_offsets[needed_idx[0]]),
            ]
