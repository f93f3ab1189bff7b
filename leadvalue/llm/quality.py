"""Select high-quality documents using importance resampling (Xie et al. 2023).

Two bag-of-n-grams models over hashed features are fitted, one to the documents labelled good and one to the whole
corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top ``k`` gives a weighted sample of ``k`` documents without replacement.

The features are unigrams and bigrams of words and of word *shapes*, which encode letter case, digits, trailing
punctuation and whether a word repeats the previous one. Shapes generalize to words absent from the labelled data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.batches import (
    Batches,
    map_batches,
    row_sums,
    split_batches,
    sum_partition_arrays,
    unpack_binary,
)
from leadvalue.llm.columns import content_hash, doc_id, utf8_bytes
from leadvalue.llm.scratch import ScratchSpace, store
from leadvalue.llm.words import EncodedWords, mix64
from leadvalue.operators.ordering import add_exclusive_cumsum

_BYTE_SHAPE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE[ord("a") : ord("z") + 1] = _BYTE_SHAPE[128:] = ord("a")
_BYTE_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for document weighting and sampling.

    Attributes:
        size: Number of documents to sample. Defaults to the number above the threshold that best separates
            documents labelled good from those labelled bad.
        most_labels: Maximum number of labelled ids to use, since they are broadcast. Larger label sets are sampled
            by hash. The corpus model is always fitted on all documents.
        bucket_bits: Features are hashed into ``2**bucket_bits`` buckets.
        smoothing: Additive smoothing constant. Features with a corpus count far below it have little effect.
        evidence_words: Log weights of longer texts are normalized to this word count. Every word contributes, but
            length alone cannot produce an extreme weight.
    """

    size: int | None = None
    most_labels: int = 200_000
    bucket_bits: int = 18
    smoothing: float = 100
    evidence_words: int = 128
    seed: int = 0


def classify_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight``, Gumbel-perturbed ``sampling_key`` and ``keep`` flag.

    Rows with the same id and text count as one document and get the same result. Ties are broken by the smaller id.
    Null texts and texts without words have a null weight and are never kept. Learning a threshold requires both good
    and bad labels to match a document; otherwise the sample size defaults to all documents with words.

    Args:
        labels_df: Must contain ``doc_id`` and ``quality`` (1 for good, 0 for bad). Rows with a null are ignored, and
            an id with conflicting labels is treated as bad.
    """
    resampled_df = _resample_documents(docs_df, labels_df, config)
    joined_df = docs_df.select(doc_id(), _document_key().alias("identity")).join(
        resampled_df, "identity", "left"
    )
    return joined_df.select(
        "doc_id",
        "log_weight",
        "sampling_key",
        F.coalesce("keep", F.lit(False)).alias("keep"),
    )


def filter_by_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows that ``classify_quality`` flags as ``keep``, preserving all columns."""
    selected_df = (
        _resample_documents(docs_df, labels_df, config)
        .filter("keep")
        .select("identity")
    )
    keyed_df = docs_df.select(
        _document_key().alias("identity"), F.struct("*").alias("row")
    )
    return keyed_df.join(
        selected_df.hint("shuffle_hash"), "identity", "left_semi"
    ).select("row.*")


def _document_key() -> Column:
    return F.concat(content_hash(), utf8_bytes("doc_id"))


def _resample_documents(
    docs_df: DataFrame, labels_df: DataFrame, config: ResamplingConfig
) -> DataFrame:
    with ScratchSpace(docs_df.sparkSession) as scratch:
        valid_labels_df = labels_df.select(
            doc_id(), (F.col("quality").cast("double") > 0).alias("good")
        ).dropna()
        doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
            F.every("good").alias("good")
        )
        # Pre-filter by hash so the task that applies the limit does not read many more labels than it returns.
        id_hash = F.pmod(
            F.xxhash64(F.lit(config.seed), "doc_id"),
            F.lit(max(doc_labels_df.count(), 1)),
        )
        sample_df = (
            doc_labels_df.filter(id_hash < config.most_labels)
            .orderBy(id_hash, "doc_id")
            .limit(config.most_labels)
        )
        texts_df = docs_df.select(
            doc_id(), _document_key().alias("identity"), utf8_bytes().alias("text")
        )
        texts_df = texts_df.join(
            F.broadcast(scratch.store(sample_df)), "doc_id", "left"
        )

        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "identity"), 12) + 0.5
        ) / 2**52
        weighted_df = _compute_log_weights(
            texts_df, _fit_log_ratios(texts_df, config), config
        ).distinct()
        scored_df = scratch.store(
            weighted_df.withColumn(
                "sampling_key", F.col("log_weight") - F.log(-F.log(uniform))
            )
        )
        size = _calibrate_sample_size(scored_df) if config.size is None else config.size
        sort_cols = ["descending", "doc_id", "identity"]
        ranked_df = add_exclusive_cumsum(
            scored_df.withColumn("descending", -F.col("sampling_key")),
            sort_cols,
            F.lit(1),
            "rank",
        )
        return store(
            ranked_df.select(
                "identity",
                "log_weight",
                "sampling_key",
                (F.col("rank") < size).alias("keep"),
            )
        )


def _fit_log_ratios(texts_df: DataFrame, config: ResamplingConfig) -> np.ndarray:
    """Return each feature bucket's log probability ratio between good documents and the whole corpus."""
    shape = (2, 2**config.bucket_bits)

    def count_features(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in split_batches(batches, "text"):
            words = EncodedWords.of(batch["text"])
            is_good = np.repeat(
                batch["good"].fill_null(False).to_numpy(zero_copy_only=False),
                np.diff(words.offsets),
            )
            np.add.at(
                counts.reshape(-1),
                (
                    _hash_features(words, config.bucket_bits) + is_good * shape[1]
                ).ravel(),
                1,
            )
        return counts

    non_target, target = sum_partition_arrays(
        texts_df.select("text", "good"), count_features, shape, np.int64
    )
    if not target.any():
        return np.zeros(shape[1])
    corpus = non_target + target
    return np.log(target * (corpus.sum() / target.sum()) + config.smoothing) - np.log(
        corpus + config.smoothing
    )


def _compute_log_weights(
    texts_df: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig
) -> DataFrame:
    log_ratios_bc = texts_df.sparkSession.sparkContext.broadcast(
        log_ratios.astype(np.float32)
    )

    def score_batches(batches: Batches):
        for batch in split_batches(batches, "text"):
            words = EncodedWords.of(batch["text"])
            n_words = np.diff(words.offsets)
            total = row_sums(
                log_ratios_bc.value[_hash_features(words, config.bucket_bits)].sum(
                    axis=0
                ),
                words.offsets,
            )
            log_weight = (
                total
                * config.evidence_words
                / np.maximum(n_words, config.evidence_words)
            )
            yield [
                *batch.select(["doc_id", "identity", "good"])
                .filter(n_words > 0)
                .columns,
                log_weight[n_words > 0],
            ]

    return map_batches(
        texts_df,
        score_batches,
        "doc_id long, identity binary, good boolean, log_weight double",
    )


def _calibrate_sample_size(scored_df: DataFrame) -> int:
    """Count the documents above the threshold that minimizes classification errors on the labelled documents.

    The number of labels is capped, so they can be collected to the driver.
    """
    labelled_df = (
        scored_df.filter("good IS NOT NULL")
        .groupBy("doc_id", "good")
        .agg(F.min("sampling_key").alias("key"))
    )
    keys, is_good = (
        column.to_numpy()
        for column in labelled_df.select("key", "good").toArrow().sort_by("key").columns
    )
    if is_good.all() or not is_good.any():
        return scored_df.count()
    error_reduction = np.concatenate([[0], np.cumsum(np.where(is_good, -1, 1))[:-1]])
    thresholds = np.concatenate([[-np.inf], (keys[:-1] + keys[1:]) / 2])
    return scored_df.filter(
        F.col("sampling_key") > float(thresholds[np.argmax(error_reduction)])
    ).count()


def _hash_features(words: EncodedWords, bucket_bits: int) -> np.ndarray:
    """Return per-word bucket indices in four rows: word unigrams, word bigrams, shape unigrams and shape bigrams."""
    data, offsets = unpack_binary(words.spellings)
    shapes = _BYTE_SHAPE[data[offsets[:-1]]]
    for from_end in (3, 2, 1):
        shapes = (
            shapes << np.uint64(8)
            | _BYTE_SHAPE[data[np.maximum(offsets[1:] - from_end, offsets[:-1])]]
        )

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.append(np.uint64(0), values)
        shifted[words.offsets] = 0
        return shifted[:-1]

    hashes = words.hashes()[words.codes]
    shapes = mix64(shapes[words.codes] << np.uint64(1) | (hashes == lag(hashes)))
    features = [
        ngram
        for unigram in (hashes, shapes)
        for ngram in (unigram, mix64(unigram + np.uint64(3) * lag(unigram)))
    ]
    return (np.stack(features) >> np.uint64(64 - bucket_bits)).view(np.int64)
