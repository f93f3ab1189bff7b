"""Find repeated passages that have many words but fall below the byte threshold used in ``repeats``.

Such short passages are rare in prose, so each is emitted as a separate row and counted by its 128-bit hash.
"""

from __future__ import annotations

import functools

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.batches import Batches, map_batches, split_batches, unpack_binary
from leadvalue.llm.columns import content_hash, utf8_bytes
from leadvalue.llm.scratch import ScratchSpace


def find_repeated_passages(
    docs_df: DataFrame, n_words: int, below_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``digest``, ``start`` and ``stop`` for repeated ``n_words``-word passages shorter than ``below_bytes``.

    Words are delimited by ASCII whitespace. Passages may overlap but never cross document boundaries.
    """
    texts_df = docs_df.filter(F.length(utf8_bytes()) >= 2 * n_words - 1).select(
        content_hash().alias("digest"), utf8_bytes().alias("text")
    )
    schema = "digest binary, start long, stop long, high long, low long"
    passages_df = scratch.store(
        map_batches(
            texts_df, functools.partial(_hash_passages, n_words, below_bytes), schema
        )
    )
    duplicates_df = passages_df.groupBy("high", "low").count().filter("count > 1")
    return (
        passages_df.join(duplicates_df, ["high", "low"], "left_semi")
        .select("digest", "start", "stop")
        .distinct()
    )


def _hash_passages(n_words: int, below_bytes: int, batches: Batches):
    for batch in split_batches(batches, "text"):
        data, offsets = unpack_binary(batch["text"])
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])
        continues_word[offsets] = False
        stop = np.flatnonzero(in_word & ~continues_word[1:])[n_words - 1 :] + 1
        start = np.flatnonzero(in_word & ~continues_word[:-1])[: len(stop)]
        is_short = stop - start < below_bytes
        start, stop = start[is_short], stop[is_short]
        doc_idx = np.searchsorted(offsets, start, side="right") - 1
        start, stop, doc_idx = np.stack([start, stop, doc_idx])[
            :, stop <= offsets[doc_idx + 1]
        ]
        if len(doc_idx):
            passages = map(
                data.tobytes().__getitem__, map(slice, start.tolist(), stop.tolist())
            )
            hash_halves = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, passages)), np.int64
            ).reshape(-1, 2)
            yield [
                batch["digest"].take(doc_idx),
                start - offsets[doc_idx],
                stop - offsets[doc_idx],
                *hash_halves.T,
            ]
