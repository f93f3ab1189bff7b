"""A hashed maximum-entropy model of the next symbol, with a class-factored softmax (Goodman 2001; Mikolov et al. 2011).

Symbols are the leaves of a three-level tree (broad class, class, class member) with branching factor ``BRANCHES``.
Each internal node is a softmax whose logits are a fixed prior plus one weight row per context feature. The feature
and the tree node are hashed together to select the row, so the model size is fixed.
"""

from __future__ import annotations

import numpy as np

from leadvalue.llm.batches import find_run_starts

BRANCHES = 16
LEVELS = 3
N_SYMBOLS = BRANCHES**LEVELS
END_SYMBOL = N_SYMBOLS - 1

_TOKENS_PER_BATCH = 4096
_LOGIT_LIMIT = 30
_SEGMENT_LENGTH = 16
_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHES))
# Keeps the first updates of a rare feature small.
_DAMPING = 4
# 2**32 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def context_features(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return one row of feature ids per template, given each symbol's position in its text.

    The templates are the previous symbol (bigram), the classes of the previous two symbols (trigram), and the classes
    two and three positions back (skip-grams). Context before the start of a text is padded with ``END_SYMBOL``.
    """
    prev1, prev2, prev3 = (
        np.where(positions >= lag, np.roll(symbols, lag), END_SYMBOL)
        for lag in (1, 2, 3)
    )
    trigram = prev1 // BRANCHES * BRANCHES + prev2 // BRANCHES**2
    templates = np.stack([prev1, trigram, prev2 // BRANCHES, prev3 // BRANCHES])
    return (templates + N_SYMBOLS * np.arange(len(templates))[:, None]).astype(
        np.uint32
    )


class Maxent:
    """A maximum-entropy model. With all-zero weights, symbol probabilities are proportional to ``masses``."""

    def __init__(self, masses: np.ndarray, weights: np.ndarray) -> None:
        self.weights = _aligned_copy(weights)
        self._unused_bits = np.uint32(33 - len(weights).bit_length())
        branch_masses = [
            masses.reshape(BRANCHES**level, BRANCHES, -1).sum(axis=2)
            for level in range(LEVELS)
        ]
        self._priors = [
            np.log(mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)
            for mass in branch_masses
        ]

    def log10_probabilities(
        self, symbols: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each symbol given its context."""
        log_probs = np.zeros(len(symbols))
        for start in range(0, len(symbols), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            for level in range(LEVELS):
                _, exp_logits, totals, target_idx = self._choose(
                    level, symbols[batch], features[:, batch]
                )
                log_probs[batch] += np.log10(exp_logits.take(target_idx) / totals)
        return log_probs

    def _choose(
        self, level: int, symbols: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the softmax terms for one tree level.

        Returns:
            The weight row indices, the exponentiated logits, their row sums, and the flat index of each target branch.
        """
        node = symbols // BRANCHES ** (LEVELS - level)
        branch = symbols // BRANCHES ** (LEVELS - 1 - level) - node * BRANCHES
        keys = features * np.uint32(N_SYMBOLS) + (node + BRANCHES**level).astype(
            np.uint32
        )
        rows = (
            (keys ^ keys >> np.uint32(15)) * _HASH_MULTIPLIER >> self._unused_bits
        ).astype(np.intp)
        logits = self._priors[level].take(node, axis=0)
        for template_rows in rows:
            logits += self.weights.take(template_rows, axis=0)
        exp_logits = np.exp(
            logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits
        )
        return (
            rows,
            exp_logits,
            np.einsum("ij->i", exp_logits),
            np.arange(len(symbols)) * BRANCHES + branch,
        )


class AdaGradTrainer(Maxent):
    """A task-local copy of the model, trained with mini-batch AdaGrad."""

    def __init__(
        self,
        masses: np.ndarray,
        weights: np.ndarray,
        squared_gradients: np.ndarray,
        learning_rate: float,
    ) -> None:
        super().__init__(masses, weights)
        self._learning_rate = np.float32(learning_rate)
        self.squared_gradients = squared_gradients.copy()

    def learn(self, symbols: np.ndarray, features: np.ndarray) -> None:
        """Run one maximum-likelihood training pass. Mini-batches are strided across all texts to balance updates."""
        n_batches = -(-len(symbols) // _TOKENS_PER_BATCH)
        for offset in range(n_batches):
            batch = (
                symbols[offset::n_batches].copy(),
                features[:, offset::n_batches].copy(),
            )
            for level in range(LEVELS):
                rows, errors, totals, target_idx = self._choose(level, *batch)
                errors *= (1 / totals)[:, None]
                errors.reshape(-1)[target_idx] -= 1
                self._step(rows, errors)

    def _step(self, rows: np.ndarray, errors: np.ndarray) -> None:
        """Sum the token errors into one gradient per weight row and apply an AdaGrad update."""
        row_token_pairs = np.sort((rows << 32 | np.arange(len(errors))).ravel())
        starts = find_run_starts(row_token_pairs >> 32)
        unique_rows = row_token_pairs.take(starts) >> 32
        gradients = _segment_sums(errors, row_token_pairs & 0xFFFFFFFF, starts)
        squared_gradients = self.squared_gradients.take(unique_rows) + np.einsum(
            "ij,ij->i", gradients, gradients
        )
        self.squared_gradients.put(unique_rows, squared_gradients)
        gradients *= (-self._learning_rate / np.sqrt(squared_gradients + _DAMPING))[
            :, None
        ]
        gradients += self.weights.take(unique_rows, axis=0)
        self.weights.view(_ROW_DTYPE).put(unique_rows, gradients.view(_ROW_DTYPE))


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy. Rows are read at random, and each would otherwise span two cache lines."""
    buffer = np.empty(weights.nbytes + _ROW_DTYPE.itemsize, np.uint8)
    aligned = np.ndarray(
        weights.shape,
        np.float32,
        buffer,
        offset=-buffer.ctypes.data % _ROW_DTYPE.itemsize,
    )
    aligned[:] = weights
    return aligned


def _segment_sums(
    matrix: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute ``np.add.reduceat(matrix[order], starts)`` using prefix sums vectorised across blocks.

    NumPy's implementation processes one element at a time and takes three times as long.
    """
    padded = np.resize(order, (len(order) // _SEGMENT_LENGTH + 1, _SEGMENT_LENGTH))
    prefix_sums = matrix.take(padded.T, axis=0)
    for i in range(1, _SEGMENT_LENGTH):
        prefix_sums[i] += prefix_sums[i - 1]
    prefix_sums[:, 1:] += np.cumsum(prefix_sums[-1, :-1], axis=0)
    ends = np.append(starts[1:], len(order)) - 1
    block = ends // _SEGMENT_LENGTH
    sums = prefix_sums.reshape(-1, matrix.shape[1]).take(
        (ends - block * _SEGMENT_LENGTH) * len(padded) + block, axis=0
    )
    sums[1:] -= sums[:-1].copy()
    return sums
