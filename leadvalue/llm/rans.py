"""Static range asymmetric numeral system (rANS) codec (Duda 2013) with interleaved lanes (Giesen 2014).

Token ``i`` of a block is assigned to lane ``i % n_lanes``. Each lane has a 64-bit state and all lanes share one stream
of 32-bit words, so advancing every lane takes only a few vectorized operations.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

from leadvalue.llm.tokenizing import TOKEN_ID

PRECISION_BITS = 20
MAX_LANES = 1024

_STATE_LOWER_BOUND = 2**31
_WORD_BITS = np.uint64(32)
_MIN_IDS_PER_LANE = 128


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or its decoded ids fail checksum validation."""


class Checkpoint(NamedTuple):
    """Decoder state and checksum needed to decode and verify a segment of ``n_ids`` ids within a block."""

    n_ids: int
    first_word: int
    states: bytes
    crc32: int


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to frequencies that sum to ``2**PRECISION_BITS`` and are positive for every observed id."""
    is_observed = counts > 0
    free_slots = 2**PRECISION_BITS - np.count_nonzero(is_observed)
    if free_slots < 0:
        raise ValueError(f"Cannot code more than {2**PRECISION_BITS} different ids.")
    frequencies = is_observed + np.floor(
        counts / max(counts.sum(), 1) * free_slots
    ).astype(np.int64)
    frequencies[np.argmax(counts)] += 2**PRECISION_BITS - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks of token ids using a frequency table from ``scale_counts``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.uint64)
        self._below = np.cumsum(self._frequencies) - self._frequencies
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=TOKEN_ID), frequencies
        )

    def encode(
        self, ids: np.ndarray, checkpoint_interval: int
    ) -> tuple[bytes, list[Checkpoint]]:
        """Encode ``ids`` and return the word stream with one checkpoint per ``checkpoint_interval`` ids."""
        n_lanes = int(
            np.clip(
                min(len(ids), checkpoint_interval) // _MIN_IDS_PER_LANE, 1, MAX_LANES
            )
        )
        states = np.full(n_lanes, _STATE_LOWER_BOUND, "<u8")
        words: list[np.ndarray] = []
        n_words, snapshots = 0, []
        # rANS is last in, first out, so ids are encoded in reverse order.
        for start in reversed(range(0, len(ids), checkpoint_interval)):
            segment = ids[start : start + checkpoint_interval].astype(TOKEN_ID)
            frequencies = self._frequencies[segment]
            cumulative_freqs = self._below[segment]
            if not frequencies.all():
                raise ValueError("An id is missing from the frequency table.")
            renorm_limits = frequencies << np.uint64(63 - PRECISION_BITS)
            complements = 2**PRECISION_BITS - frequencies
            for offset in reversed(range(0, len(segment), n_lanes)):
                step = slice(offset, offset + n_lanes)
                active = states[: len(segment) - offset]
                (renorm_lanes,) = (active >= renorm_limits[step]).nonzero()
                words.append(active[renorm_lanes].astype("<u4"))
                n_words += len(renorm_lanes)
                active[renorm_lanes] >>= _WORD_BITS
                active += (
                    active // frequencies[step] * complements[step]
                    + cumulative_freqs[step]
                )
            snapshots.append(
                (len(segment), n_words, states.tobytes(), zlib.crc32(segment))
            )
        checkpoints = [
            Checkpoint(n_ids, n_words - n_emitted, *rest)
            for n_ids, n_emitted, *rest in reversed(snapshots)
        ]
        return b"".join(reversed(words)), checkpoints

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode the ids from one checkpoint to the next without reading the rest of the stream."""
        words = np.frombuffer(stream, "<u4")
        cursor = checkpoint.first_word
        states = np.frombuffer(checkpoint.states, "<u8").copy()
        ids = np.empty(checkpoint.n_ids, TOKEN_ID)
        for offset in range(0, len(ids), len(states)):
            active = states[: len(ids) - offset]
            slots = active & np.uint64(2**PRECISION_BITS - 1)
            ids[offset : offset + len(active)] = symbols = self._id_of_slot.take(
                slots.view(np.int64)
            ).astype(np.intp)
            active[:] = (
                self._frequencies[symbols] * (active >> np.uint64(PRECISION_BITS))
                + slots
                - self._below[symbols]
            )
            (renorm_lanes,) = (active < _STATE_LOWER_BOUND).nonzero()
            if cursor + len(renorm_lanes) > len(words):
                raise CorruptBlockError("A block ends before its last id.")
            active[renorm_lanes] = (
                active[renorm_lanes] << _WORD_BITS
                | words[cursor : cursor + len(renorm_lanes)]
            )
            cursor += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint.crc32:
            raise CorruptBlockError("A block does not match its checksum.")
        return ids
