"""Order MinHash (Marçais et al. 2019) over word shingles, a locality-sensitive hash for edit similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leadvalue.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts
from leadvalue.llm.words import EncodedWords, mix64

WORD_HASH = np.dtype("<u4")

_POSITION_MASK = np.uint64(2**32 - 1)
_SELECTED_SENTINEL = np.uint64(2**64 - 1)


def hash_words(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each word, ignoring ASCII case, and the per-text offsets."""
    words = EncodedWords.of(texts, lower_case=True)
    return words.hashes().astype(WORD_HASH)[words.codes], words.offsets


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and signature scheme for near-duplicate detection.

    Attributes:
        similarity: Minimum edit similarity between two shingle sequences, defined as
            ``1 - edit_distance / longer_length``.
        shingle_words: Number of words per shingle. A shorter or empty text produces a single shingle.
        minima: Number of shingles per signature. Higher values increase sensitivity to order and to edits.
        signatures: Number of signatures per text. Two texts are compared if any signature matches. With the
            defaults, the false negative rate is about 0.0002 at the threshold and below 1e-8 at similarity 0.9.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    minima: int = 3
    signatures: int = 24
    seed: int = 0

    def most_edits(self, n_shingles):
        """Return the maximum edit distance, before flooring, given the longer text's ``n_shingles`` (number or column)."""
        return (1 - self.similarity) * n_shingles + 1e-9

    def shingle(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the output of ``hash_words`` to 64-bit shingle hashes in text order, with per-text offsets."""
        n_words = np.diff(offsets)
        padding = np.maximum(self.shingle_words - n_words, 0)
        padded = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
        hashes = np.zeros(len(padded) - self.shingle_words + 1, np.uint64)
        for position in range(self.shingle_words):
            hashes = mix64(hashes + padded[position : position + len(hashes)])
        counts = n_words + padding - self.shingle_words + 1
        return hashes[
            concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts)
        ], lengths_to_offsets(counts)

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of signatures per text.

        Each shingle is labelled with its number of prior occurrences in the text. A signature selects the labelled
        shingles that rank lowest under one random permutation and hashes them in text order.
        """
        labelled = np.append(
            mix64(shingles + _count_prior_occurrences(shingles, offsets)), np.uint64(0)
        )
        positions = np.arange(len(shingles), dtype=np.uint64)
        pad_idx = len(shingles)
        multipliers = np.random.default_rng(self.seed).integers(
            0, 2**64, self.signatures, np.uint64
        ) | np.uint64(1)
        selected_positions = np.empty(
            (self.minima, len(offsets) - 1, self.signatures), np.int64
        )
        sort_keys = np.empty_like(labelled)
        for i, multiplier in enumerate(multipliers):
            np.multiply(labelled, multiplier, out=sort_keys)
            sort_keys &= ~_POSITION_MASK
            sort_keys[:-1] |= positions
            for argmins in selected_positions:
                argmins[:, i] = np.minimum(
                    np.minimum.reduceat(sort_keys[:-1], offsets[:-1]) & _POSITION_MASK,
                    pad_idx,
                )
                sort_keys[argmins[:, i]] = _SELECTED_SENTINEL
        signatures = multipliers
        for shingle_idx in np.sort(selected_positions, axis=0):
            signatures = mix64(signatures + labelled[shingle_idx])
        return signatures.view(np.int64)


def _count_prior_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    keys = shingles + np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
    )
    order = np.argsort(keys)
    equals_next = np.diff(keys[order]) == 0
    # Few shingles are duplicated within a text, and only those need the slower stable sort.
    dup_idx = np.sort(
        order[np.append(equals_next, False) | np.append(False, equals_next)]
    )
    dup_idx = dup_idx[np.argsort(keys[dup_idx], kind="stable")]
    prior_counts = np.zeros(len(shingles), np.uint64)
    prior_counts[dup_idx] = concat_ranges(
        0, np.diff(np.append(find_run_starts(keys[dup_idx]), len(dup_idx)))
    )
    return prior_counts
