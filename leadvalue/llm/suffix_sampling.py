"""Sample the suffixes that must be sorted to find long repeated substrings.

A *window* is a substring of ``length`` bytes. Its *anchor* is the position, among the first ``spread``, whose 8-gram
has the minimum hash (winnowing; Schleimer et al. 2003). Equal windows have anchors at the same offset, so sorting only
the suffixes at anchors misses no repeats. Adjacent windows tend to share an anchor, which keeps the sample small.

A *hop* goes from an anchor to the anchor of the window starting ``shortest_hop`` bytes later. Prefix doubling treats
each hop as one symbol. An anchor's *core* is the longest sequence of hops that its windows are guaranteed to contain.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from leadvalue.llm.batches import find_run_starts
from leadvalue.llm.words import eight_grams

MAX_HOPS = 8

_GRAM_BYTES = 8
_POSITIONS_PER_CHUNK = 2**15
_HIGH_32_MASK = np.uint64(2**64 - 2**32)
# Any large odd number works: the high 32 bits of the product depend on all eight input bytes.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Suffixes(NamedTuple):
    """Sampled suffixes, with positions relative to the start of the batch.

    Attributes:
        text: Index of the text containing each suffix.
        stops: Position reached after each number of hops, with one row per hop count starting at 0.
        n_hops: Number of hops in the core.
        first_window: Start position of the first window with this anchor.
        n_windows: Number of windows with this anchor; 0 if the suffix is only needed as part of other cores.
    """

    text: np.ndarray
    stops: np.ndarray
    n_hops: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray

    def distance(self, hops: np.ndarray) -> np.ndarray:
        """Return the distance in bytes covered by the given number of hops from each suffix."""
        return self.stops[hops, np.arange(len(hops))] - self.stops[0]


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes for repeats of at least ``length`` bytes."""

    length: int

    @property
    def spread(self) -> int:
        return (self.length - _GRAM_BYTES) // 3

    @property
    def shortest_hop(self) -> int:
        return self.spread // MAX_HOPS + 1

    def sample(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[Suffixes, list[tuple[int, int, int]]]:
        """Sample suffixes from the concatenated texts in ``data``, which must have at least ``length`` bytes.

        Returns:
            The suffixes, and a (text index, first window start, window count) tuple for each long periodic run.
            Windows repeat within a run, so only the suffixes in its first period need sorting.
        """
        anchors, window_starts = self._anchors(data)
        text_idx = np.searchsorted(offsets, anchors, side="right") - 1
        starts = np.maximum(window_starts, offsets[text_idx])
        stops = np.minimum(
            np.append(window_starts[1:], len(data)),
            offsets[text_idx + 1] - self.length + 1,
        )
        n_windows = np.maximum(stops - starts, 0)

        runs = []
        for first, last in self._periodic_runs(data, anchors, text_idx):
            run = slice(first, last)
            window_stop = anchors[last] - self.length + 1
            n_windows[run][
                (starts[run] >= anchors[first + 1]) & (stops[run] <= window_stop)
            ] = 0
            runs.append((text_idx[first], anchors[first], window_stop - anchors[first]))

        next_anchor_idx = (
            np.searchsorted(window_starts, anchors + self.shortest_hop, side="right")
            - 1
        )
        hop_chain = np.empty((MAX_HOPS + 1, len(anchors)), np.int64)
        hop_chain[0] = np.arange(len(anchors))
        for hop in range(MAX_HOPS):
            hop_chain[hop + 1] = next_anchor_idx[hop_chain[hop]]
        core_limits = np.minimum(
            anchors + self.length - self.spread + 1, offsets[text_idx + 1]
        )
        in_core = (
            anchors[hop_chain[:-1]] + self.shortest_hop + self.spread + _GRAM_BYTES - 1
            <= core_limits
        )

        is_needed = np.zeros(len(anchors), bool)
        is_needed[hop_chain[:-1][in_core & (n_windows > 0)]] = True
        columns = (text_idx, anchors[hop_chain], in_core.sum(axis=0), starts, n_windows)
        return Suffixes(*(column[..., is_needed] for column in columns)), runs

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all anchors and the start of the first window that selects each. Hash ties go to the leftmost."""
        grams, anchor_chunks = eight_grams(data), []
        positions = np.arange(_POSITIONS_PER_CHUNK + self.spread, dtype=np.uint64)
        for start in range(0, len(grams) - self.spread + 1, _POSITIONS_PER_CHUNK):
            chunk = grams[start : start + _POSITIONS_PER_CHUNK + self.spread - 1]
            rolling_min = (chunk * _HASH_MULTIPLIER) & _HIGH_32_MASK | positions[
                : len(chunk)
            ]
            width = 1
            while width < self.spread:
                step = min(width, self.spread - width)
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                width = width + step
            change_idx = find_run_starts(rolling_min)
            anchor_chunks.append(
                start
                + np.stack(
                    [
                        (rolling_min[change_idx] & ~_HIGH_32_MASK).astype(np.int64),
                        change_idx,
                    ]
                )
            )
        anchors, window_starts = np.concatenate(anchor_chunks, axis=1)
        distinct_idx = find_run_starts(anchors)
        return anchors[distinct_idx], window_starts[distinct_idx]

    def _periodic_runs(
        self, data: np.ndarray, anchors: np.ndarray, text_idx: np.ndarray
    ):
        """Yield the first and last index of each run of evenly spaced anchors whose windows repeat one period apart."""
        gaps = np.where(np.diff(text_idx) == 0, np.diff(anchors), 0)
        run_starts = find_run_starts(gaps)
        run_ends = np.append(run_starts[1:], len(gaps))[: len(run_starts)]
        is_long = (
            anchors[run_ends] - anchors[run_starts]
            >= self.length + 2 * gaps[run_starts]
        ) & (gaps[run_starts] > 0)
        for first, last in zip(run_starts[is_long], run_ends[is_long]):
            start = anchors[first]
            stop = anchors[last]
            period = gaps[first]
            if np.array_equal(data[start : stop - period], data[start + period : stop]):
                yield first, last
