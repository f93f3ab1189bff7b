"""Split texts into dictionary-encoded words, so each distinct word is processed once per batch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leadvalue.llm.batches import lengths_to_offsets, concat_ranges, unpack_binary

# 2**64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. The words of text ``i`` are ``spellings[codes[offsets[i]:offsets[i + 1]]]``."""

    spellings: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray, lower_case: bool = False) -> EncodedWords:
        """Split UTF-8 bytes on ASCII whitespace. ``lower_case`` only affects ASCII letters."""
        strings = texts.cast(pa.binary()).view(pa.string())
        parts = pc.ascii_split_whitespace(
            pc.ascii_lower(strings) if lower_case else strings
        )
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).view(pa.binary()).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    def as_bytes(self) -> np.ndarray:
        """Return the distinct words as Python ``bytes`` objects."""
        return self.spellings.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.as_bytes()),
            np.uint64,
            len(self.spellings),
        )

    def places(self) -> np.ndarray:
        """Return the index of each word within its text."""
        return concat_ranges(0, np.diff(self.offsets))


def suffix_sort_keys(words: pa.BinaryArray) -> np.ndarray:
    """Return each word's last eight bytes as an integer key that sorts words by their reversed bytes."""
    data, offsets = unpack_binary(words)
    unused_bits = (8 * np.maximum(8 - np.diff(offsets), 0)).astype(np.uint64)
    return (
        eight_grams(np.concatenate([np.zeros(8, np.uint8), data]))[offsets[1:]]
        >> unused_bits
        << unused_bits
    )


def eight_grams(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a uint64. ``data`` must have at least eight bytes."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so similar inputs produce unrelated outputs."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER
