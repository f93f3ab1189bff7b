"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

Tokens are ASCII-lowercased words plus one end token per text. Words are sorted by reversed spelling, which groups
them by language and part of speech. Each of the most frequent words (the landmarks) gets its own ``maxent`` symbol,
the rarer words between two landmarks share a symbol, and adjacent symbols form the classes. The model factorises as

    P(word | context) = P(broad class | context) P(class | broad class, context) P(symbol | class, context)
                        * (count of the word + 0.5) / (that sum over the symbol's words + 0.5 for an unknown word)

The counts cover every training word and stay in a DataFrame. Only the weights and most frequent words are broadcast.
"""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    split_batches,
    sum_partition_arrays,
)
from leadvalue.llm.columns import doc_id, utf8_bytes
from leadvalue.llm.maxent import (
    BRANCHES,
    END_SYMBOL,
    N_SYMBOLS,
    AdaGradTrainer,
    Maxent,
    context_features,
)
from leadvalue.llm.scratch import store
from leadvalue.llm.words import EncodedWords, suffix_sort_keys

_SMOOTHING_PSEUDOCOUNT = 0.5
_COUNT_BATCH_BYTES = 2**22
# Each training task returns a full weight matrix, so it should process this many tokens to amortise that cost.
_TOKENS_PER_TASK = 2**23
_UNUSED_SYMBOL_MASS = 1e-9


@dataclass(frozen=True)
class Vocabulary:
    """Word counts and symbol statistics of the training corpus.

    Attributes:
        frequent: The ``word`` and ``count`` of a bounded number of the most frequent words.
        rare: The ``word`` and ``count`` of all other words.
        n_tokens: Total training tokens, including end tokens; ``n_distinct`` counts the end token once.
        landmarks: The sorted suffix keys of the words that have their own symbol.
        masses: The smoothed count of each symbol.
    """

    frequent: pa.Table
    rare: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    landmarks: np.ndarray
    masses: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, as returned by ``train_language_model``."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every row. A null or empty text is scored as a single end token.

        Returns:
            ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability under
            a unigram model with add-0.5 smoothing) and ``score`` (log10 probability under this model).
        """
        vocab, spark = self.vocabulary, docs.sparkSession
        shared = spark.sparkContext.broadcast(
            (vocab.frequent, vocab.landmarks, vocab.masses, self.weights)
        )
        schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_shares double, others array<binary>"
        scored = map_batches(
            docs.select(doc_id(), utf8_bytes().alias("text")),
            functools.partial(_score_batches, shared),
            schema,
        )
        scored = store(scored.withColumn("row_id", F.monotonically_increasing_id()))
        shared.unpersist()

        # Words missing from the broadcast vocabulary were scored as unknown; join the rare-word counts to correct this.
        rare = scored.select("row_id", F.explode("others").alias("word")).join(
            vocab.rare.hint("shuffle_hash"), "word"
        )
        gain = F.sum(F.log10(F.col("count") / _SMOOTHING_PSEUDOCOUNT + 1))
        corrections = rare.groupBy("row_id").agg(
            F.count("*").alias("n_rare"), gain.alias("gain")
        )
        log_counts = (
            F.col("log_counts")
            + F.col("gain")
            + math.log10(vocab.n_texts + _SMOOTHING_PSEUDOCOUNT)
        )
        log_total = math.log10(
            vocab.n_tokens + _SMOOTHING_PSEUDOCOUNT * (vocab.n_distinct + 1)
        )
        corrected = scored.join(corrections, "row_id", "left").fillna(
            0, ["n_rare", "gain"]
        )
        return corrected.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("n_rare") + int(vocab.n_texts > 0)).alias(
                "n_known"
            ),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_shares")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    *,
    weight_bits: int = 18,
    n_rounds: int = 2,
    learning_rate: float = 0.25,
    most_frequent_words: int = 2**18,
) -> LanguageModel:
    """Build the vocabulary, then train for one epoch with iterative parameter mixing (McDonald et al. 2010).

    Rows are not deduplicated. Empty input gives a model with an empty vocabulary and all-zero weights.

    Args:
        weight_bits: The weight matrix has ``2**weight_bits`` rows.
        n_rounds: Number of mixing rounds, each on its own subset of the texts. In a round, every task takes gradient
            steps on its partition from the current weights, and the updates are averaged per weight row, weighted
            by their squared gradients.
        most_frequent_words: Maximum number of words to broadcast. Other words are looked up with a join.
    """
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_rounds)).alias("portion"),
        utf8_bytes().alias("text"),
    )
    vocab = _build_vocabulary(texts.select("text"), most_frequent_words)
    weights = np.zeros((2**weight_bits, BRANCHES), np.float32)
    squared_gradients = np.zeros(2**weight_bits, np.float32)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = parallelism * (
        1 + vocab.n_tokens // (n_rounds * parallelism * _TOKENS_PER_TASK)
    )
    for round_idx in range(n_rounds):
        shared = docs.sparkSession.sparkContext.broadcast(
            (vocab.landmarks, vocab.masses, weights, squared_gradients)
        )
        train_fn = functools.partial(_train_partition, shared, learning_rate)
        round_texts = (
            texts.filter(F.col("portion") == round_idx).select("text").coalesce(n_tasks)
        )
        totals = sum_partition_arrays(
            round_texts, train_fn, (len(weights), BRANCHES + 2), np.float32
        )
        shared.destroy()
        weighted_updates = totals[:, :-2]
        squared_gradient_delta = totals[:, -2]
        task_counts = totals[:, -1]
        weights = (
            weights
            + weighted_updates
            / np.where(squared_gradient_delta > 0, squared_gradient_delta, 1)[:, None]
        )
        squared_gradients = squared_gradients + squared_gradient_delta / np.maximum(
            task_counts, 1
        )
    return LanguageModel(vocab, weights)


def _build_vocabulary(texts: DataFrame, most_frequent_words: int) -> Vocabulary:
    partial_counts = map_batches(
        texts, _count_words_in_batches, "word binary, count long"
    )
    counts = store(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    bit_length = F.length(F.bin("count")).alias("bits")
    bins = (
        counts.groupBy(bit_length)
        .agg(F.count("*").alias("words"), F.sum("count").alias("tokens"))
        .collect()
    )
    bits = next(
        n
        for n in itertools.count()
        if sum(row.words for row in bins if row.bits > n) <= most_frequent_words
    )
    is_frequent = F.col("count") >= 2**bits
    frequent = (
        counts.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    landmarks = np.unique(
        suffix_sort_keys(frequent["word"][: (N_SYMBOLS - 2) // 2].combine_chunks())
    )

    def sum_symbol_masses(batches: Batches) -> np.ndarray:
        encoded = (
            (
                _encode_symbols(batch["word"], landmarks),
                batch["count"].to_numpy() + _SMOOTHING_PSEUDOCOUNT,
            )
            for batch in batches
        )
        return sum(
            np.bincount(symbols, smoothed_counts, N_SYMBOLS)
            for symbols, smoothed_counts in encoded
        )

    n_texts = texts.count()
    masses = sum_partition_arrays(counts, sum_symbol_masses, (N_SYMBOLS,), np.float64)
    masses += np.where(
        np.arange(N_SYMBOLS) <= 2 * len(landmarks),
        _SMOOTHING_PSEUDOCOUNT,
        _UNUSED_SYMBOL_MASS,
    )
    masses[END_SYMBOL] = n_texts + _SMOOTHING_PSEUDOCOUNT
    n_tokens = sum(row.tokens for row in bins) + n_texts
    n_distinct = sum(row.words for row in bins) + (n_texts > 0)
    return Vocabulary(
        frequent,
        counts.filter(~is_frequent),
        n_texts,
        n_tokens,
        n_distinct,
        landmarks,
        masses,
    )


def _count_words_in_batches(batches: Batches):
    for batch in split_batches(batches, "text", most_bytes=_COUNT_BATCH_BYTES):
        words = EncodedWords.of(batch["text"], lower_case=True)
        yield [words.spellings, np.bincount(words.codes)]


def _encode_symbols(words: pa.BinaryArray, landmarks: np.ndarray) -> np.ndarray:
    """Map words to symbol ids: odd ids for landmarks, even ids for the ranges between them."""
    keys = suffix_sort_keys(words)
    positions = np.searchsorted(landmarks, keys)
    return 2 * positions + (
        (np.append(landmarks, np.uint64(0))[positions] == keys)
        & (positions < len(landmarks))
    )


def _build_symbols_and_features(
    words: EncodedWords, landmarks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols of all texts, including end tokens, and the context features of each symbol."""
    symbols = np.insert(
        _encode_symbols(words.spellings, landmarks).astype(np.int32)[words.codes],
        words.offsets[1:],
        END_SYMBOL,
    )
    return symbols, context_features(
        symbols, concat_ranges(0, np.diff(words.offsets) + 1)
    )


def _train_partition(
    shared: Broadcast, learning_rate: float, batches: Batches
) -> np.ndarray:
    """Train on one partition and return the statistics needed for parameter mixing.

    For each weight row, the result holds the update scaled by the increase in squared gradients, that increase,
    and a flag for whether it is positive.
    """
    landmarks, masses, weights, squared_gradients = shared.value
    trainer = AdaGradTrainer(masses, weights, squared_gradients, learning_rate)
    for batch in split_batches(batches, "text"):
        trainer.learn(
            *_build_symbols_and_features(
                EncodedWords.of(batch["text"], lower_case=True), landmarks
            )
        )
    delta = trainer.squared_gradients - squared_gradients
    return np.column_stack(
        [(trainer.weights - weights) * delta[:, None], delta, delta > 0]
    )


def _score_batches(shared: Broadcast, batches: Batches):
    frequent, landmarks, masses, weights = shared.value
    model = Maxent(masses, weights)
    log_masses = np.log10(masses)
    get_counts = functools.cache(
        lambda: dict(
            zip(frequent["word"].to_numpy(), frequent["count"].to_numpy().tolist())
        )
    )
    for batch in split_batches(batches, "text"):
        words = EncodedWords.of(batch["text"], lower_case=True)
        symbols, features = _build_symbols_and_features(words, landmarks)
        n_tokens = np.diff(words.offsets) + 1
        log_shares = row_sums(
            model.log10_probabilities(symbols, features) - log_masses[symbols],
            lengths_to_offsets(n_tokens),
        )

        counts = np.fromiter(
            map(get_counts().get, words.as_bytes(), itertools.repeat(0)), np.int64
        )
        log_counts = row_sums(
            np.log10(counts + _SMOOTHING_PSEUDOCOUNT)[words.codes], words.offsets
        )
        is_unmatched = counts[words.codes] == 0
        offsets = lengths_to_offsets(is_unmatched)[words.offsets]
        unmatched = pa.ListArray.from_arrays(
            offsets.astype(np.int32), words.spellings.take(words.codes[is_unmatched])
        )
        yield [
            batch["doc_id"],
            n_tokens,
            n_tokens - 1 - np.diff(offsets),
            log_counts,
            log_shares,
            unmatched,
        ]
