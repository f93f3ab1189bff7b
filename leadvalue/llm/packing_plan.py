"""Build a sequence packing plan from a histogram of chunk lengths.

Implements non-negative least-squares histogram packing (Krell et al. 2021). Its cost depends only on the sequence
length, not on the number of documents.
"""

from __future__ import annotations

import bisect
from collections import Counter

import numpy as np

# Maps each pattern (its chunk lengths in descending order) to the number of sequences that use it.
PackingPlan = Counter[tuple[int, ...]]

_PATTERNS_PER_LENGTH_AND_SIZE = 4
_FIT_ROUNDS = 3
_GRADIENT_STEPS = 150


def plan_patterns(histogram: np.ndarray, max_chunks: int) -> PackingPlan:
    """Plan sequences of capacity ``len(histogram) - 1`` that hold exactly ``histogram[n]`` chunks of each length ``n``.

    Repeat counts are fitted and rounded for patterns that fill a sequence exactly. Chunks left after rounding are
    refitted with new patterns, and any that still remain are packed using best-fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    plan = PackingPlan()
    for round_idx in range(_FIT_ROUNDS):
        patterns = enumerate_patterns(
            remaining, max_chunks, np.random.default_rng(round_idx)
        )
        plan.update(
            _round_repeats(patterns, fit_repeats(patterns, remaining), remaining)
        )
    return plan + _pack_best_fit(remaining)


def enumerate_patterns(
    histogram: np.ndarray, max_chunks: int, rng: np.random.Generator
) -> np.ndarray:
    """Return patterns of observed lengths that fill a sequence exactly, one per zero-padded row.

    All patterns of one or two chunks are included. Larger patterns are too numerous to enumerate, so a few of each
    size are sampled per length. Their other chunks are drawn from the histogram, restricted to lengths that still fit.
    """
    capacity = len(histogram) - 1
    cumulative_counts = np.cumsum(histogram)
    first_lengths = np.repeat(np.flatnonzero(histogram), _PATTERNS_PER_LENGTH_AND_SIZE)
    partial = np.zeros((len(first_lengths), max_chunks), np.int64)
    completed = []
    for position in range(max_chunks):
        free_space = capacity - partial.sum(axis=1)
        partial[:, position] = free_space
        completed.append(partial[histogram[free_space] > 0])
        n_shorter = cumulative_counts[np.maximum(free_space - 1, 0)]
        sampled_lengths = np.searchsorted(
            cumulative_counts, rng.random(len(free_space)) * n_shorter, side="right"
        )
        partial[:, position] = sampled_lengths if position else first_lengths
        partial = partial[partial[:, position] < free_space]
    return np.unique(-np.sort(-np.concatenate(completed), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the weighted squared error between chunk usage and the histogram.

    Uses accelerated projected gradient descent on the sparse pattern matrix. Long chunks are weighted more heavily
    because leftover short chunks are easy to pack.
    """
    slot_lengths = np.ascontiguousarray(patterns.T)

    def count_chunks(repeats: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in slot_lengths
        )

    occurrences = count_chunks(np.ones(len(patterns)))
    weights = np.arange(len(histogram)) / np.maximum(occurrences, 1)
    step_sizes = 1 / (weights * occurrences)[slot_lengths].sum(axis=0)
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(_GRADIENT_STEPS):
        gradient = (weights * (count_chunks(lookahead) - histogram))[slot_lengths].sum(
            axis=0
        )
        previous, repeats = repeats, np.maximum(lookahead - step_sizes * gradient, 0)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> PackingPlan:
    """Round repeat counts, cap them by chunk availability and subtract the used chunks from ``remaining`` in place.

    Rounding error is carried over to the next pattern, which usually has the same longest chunk, so fractional
    counts are not lost.
    """
    plan = PackingPlan()
    rounded = np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)
    for index in sorted(np.flatnonzero(rounded), key=lambda index: -repeats[index]):
        pattern = tuple(length for length in patterns[index].tolist() if length)
        required = Counter(pattern)
        count = min(
            int(rounded[index]),
            *(
                int(remaining[length]) // n_chunks
                for length, n_chunks in required.items()
            ),
        )
        if count:
            plan[pattern] = count
            np.subtract.at(remaining, list(pattern), count)
    return plan


def _pack_best_fit(histogram: np.ndarray) -> PackingPlan:
    """Pack chunks using best-fit decreasing, grouping identical sequences so each length takes only a few steps."""
    capacity = len(histogram) - 1
    # Each group is (free space, pattern, sequence count). Start with enough empty sequences for every chunk.
    groups = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, pattern, count = groups.pop(
                bisect.bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(count, n_remaining // per_sequence)
            bisect.insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < count:
                bisect.insort(groups, (free_space, pattern, count - n_filled))
            n_remaining -= per_sequence * n_filled
    plan = PackingPlan()
    for _, pattern, count in groups:
        if pattern:
            plan[pattern] += count
    return plan
