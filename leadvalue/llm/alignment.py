"""Edit distance threshold checks using banded sequence alignment."""

from __future__ import annotations

import numpy as np

_COLUMNS_PER_CHUNK = 128
_INITIAL_BAND_WIDTH = 32


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the exact Levenshtein distance between two sequences is at most ``max_distance``.

    The band starts at the diagonal and widens until it contains a qualifying alignment or covers all candidates.
    """
    shorter, longer = sorted((left, right), key=len)
    slack = max_distance - (len(longer) - len(shorter))
    if np.count_nonzero(shorter != longer[: len(shorter)]) <= slack:
        return True
    if slack < 0 or _count_unmatched(longer, shorter) > max_distance:
        return False
    band = _INITIAL_BAND_WIDTH
    while banded_edit_distance(longer, shorter, min(band, slack // 2)) > max_distance:
        if band >= slack // 2:
            return False
        band *= 16
    return True


def banded_edit_distance(longer: np.ndarray, shorter: np.ndarray, band: int) -> int:
    """Return an alignment cost no higher than that of any alignment within ``band`` of the corner-to-corner diagonals.

    Each dynamic programming column is encoded as bit vectors of positive and negative vertical deltas (Myers 1999).
    """
    top = bottom = top_cost = v_pos = v_neg = 0
    for start in range(0, len(shorter), _COLUMNS_PER_CHUNK):
        columns = shorter[start : start + _COLUMNS_PER_CHUNK]
        new_top = max(start - band, 0)
        new_bottom = min(
            start + len(columns) + len(longer) - len(shorter) + band, len(longer)
        )
        v_pos |= (1 << (new_bottom - top)) - (1 << (bottom - top))
        dropped_mask = (1 << (new_top - top)) - 1
        top_cost += (
            (v_pos & dropped_mask).bit_count()
            - (v_neg & dropped_mask).bit_count()
            + len(columns)
        )
        v_pos = v_pos >> (new_top - top)
        v_neg = v_neg >> (new_top - top)
        top = new_top
        bottom = new_bottom

        row_mask = (1 << (bottom - top)) - 1
        for bits in np.packbits(
            columns[:, None] == longer[top:bottom], axis=1, bitorder="little"
        ):
            matches = int.from_bytes(bits, "little")
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
            h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
            h_neg = (v_pos & diag_zero) << 1
            v_pos = (h_neg | ~(diag_zero | h_pos)) & row_mask
            v_neg = h_pos & diag_zero & row_mask
    return top_cost + v_pos.bit_count() - v_neg.bit_count() + len(longer) - bottom


def _count_unmatched(items: np.ndarray, reference: np.ndarray) -> int:
    """Count the items absent from ``reference``; this is a lower bound on the edit distance."""
    reference = np.sort(reference)
    return np.count_nonzero(
        reference.take(np.searchsorted(reference, items), mode="clip") != items
    )
