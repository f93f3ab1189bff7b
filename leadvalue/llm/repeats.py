"""Remove long repeated substrings using a sparse suffix array built by distributed prefix doubling.

1. ``suffix_sampling`` selects the suffixes to sort. Their initial rank is a 128-bit hash of their first hop.
2. Each suffix is paired with the rank of the suffix 1, 2, then 4 hops ahead. Spark sorts and reranks the pairs. A
   suffix drops out once its rank is unique or covers its whole core, since a repeat need not extend past the core.
3. Windows with equal cores match if the bytes flanking the cores also match. Comparing the flanks gives
   byte-exact repeat boundaries.

Texts are keyed by digest, so exact duplicates are sorted once, as a single row with a count.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.batches import Batches, map_batches, split_batches, unpack_binary
from leadvalue.llm.columns import content_hash, doc_id, utf8_bytes, with_text
from leadvalue.llm.flanks import find_unique_windows
from leadvalue.llm.passages import find_repeated_passages
from leadvalue.llm.scratch import ScratchSpace, store
from leadvalue.llm.suffix_sampling import MAX_HOPS, SuffixSampler

_DOUBLING_ROUNDS = MAX_HOPS.bit_length() - 1
# Packing three small integers into one long shrinks the largest shuffles by a third.
_FIELD_BITS = 20
_SUFFIX_FIELDS = "digest binary, position long, shape long, offsets long, rank long, next_rank long, periodic long"


def find_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Find all bytes covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Substrings may overlap but never cross document boundaries. Every occurrence is marked, including the first, so a
    duplicate row of at least that size is fully covered. Null and shorter texts have no spans.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, ``spans`` (the maximal covered ranges, as ``start`` and
        ``stop`` UTF-8 byte offsets) and ``kept`` (the remaining bytes).
    """
    docs_with_spans = _with_spans(docs, F.struct(doc_id(), "text"), min_bytes)
    remaining_bytes = F.coalesce(_remove_spans(as_text=False), utf8_bytes("row.text"))
    n_bytes = F.length(utf8_bytes("row.text")).cast("long")
    return docs_with_spans.select(
        "row.doc_id", n_bytes.alias("n_bytes"), "spans", remaining_bytes.alias("kept")
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Return ``docs`` with the ``find_repeats`` spans removed from ``text`` and ``n_chars`` recomputed.

    If ``min_words`` is set, exactly repeated passages of that many words are also removed, regardless of byte length.
    Characters partially covered by a span are removed, and documents that become empty are dropped.
    """
    cleaned_docs = _with_spans(docs, F.struct("*"), min_bytes, min_words).withColumn(
        "kept", _remove_spans(as_text=True)
    )
    return with_text(
        cleaned_docs.filter("kept IS DISTINCT FROM ''"), F.coalesce("kept", "row.text")
    )


def _with_spans(
    docs: DataFrame, row_struct: Column, min_bytes: int, min_words: int | None = None
) -> DataFrame:
    if not 16 <= min_bytes < 2**_FIELD_BITS:
        raise ValueError(f"min_bytes must be from 16 to {2**_FIELD_BITS - 1}.")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1.")
    texts = docs.filter(F.length(utf8_bytes()) >= min_bytes).select(
        content_hash().alias("digest"), utf8_bytes().alias("text")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sampled = scratch.store(
            map_batches(
                texts,
                functools.partial(_sample_suffixes, SuffixSampler(min_bytes)),
                _SUFFIX_FIELDS,
            )
        )
        periodic_runs = sampled.filter("periodic > 0").selectExpr(
            "digest", "position AS start", "periodic AS n_windows"
        )
        cores = _find_shared_cores(
            sampled.filter("periodic = 0").drop("periodic"), scratch
        )
        unique_windows = find_unique_windows(texts, cores, min_bytes, scratch)
        candidates = cores.select(*periodic_runs.columns).union(periodic_runs)
        votes = candidates.withColumn("vote", F.lit(1)).unionByName(
            unique_windows.withColumn("vote", F.lit(-1))
        )
        intervals = votes.selectExpr(
            "digest",
            "array(start, n_windows, vote) AS vote",
            "NULL::array<long> AS passage",
        )
        if min_words:
            passages = find_repeated_passages(docs, min_words, min_bytes, scratch)
            intervals = intervals.union(
                passages.selectExpr("digest", "NULL", "array(start, stop)")
            )
        intervals_by_text = intervals.groupBy("digest").agg(
            *(F.collect_list(name).alias(name) for name in ("vote", "passage"))
        )
        merge_spans = functools.partial(_merge_spans, min_bytes)
        spans = store(
            map_batches(
                intervals_by_text,
                merge_spans,
                "digest binary, spans array<struct<start: long, stop: long>>",
            )
        )
    joined = docs.select(content_hash().alias("digest"), row_struct.alias("row")).join(
        spans.hint("shuffle_hash"), "digest", "left"
    )
    return joined.select("row", F.coalesce("spans", F.array()).alias("spans"))


def _sample_suffixes(sampler: SuffixSampler, batches: Batches):
    for batch in split_batches(batches, "text"):
        data, text_starts = unpack_binary(batch["text"])
        suffixes, periodic_runs = sampler.sample(data, text_starts)
        positions = suffixes.stops[0]
        raw_bytes = data.tobytes()
        first_hops = map(
            raw_bytes.__getitem__,
            map(slice, positions.tolist(), suffixes.stops[1].tolist()),
        )
        hash_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, first_hops)), np.int64
        ).reshape(-1, 2)
        # The last doubling step overlaps the previous one to avoid running past the end of the core.
        offsets = [
            suffixes.distance(np.clip(suffixes.n_hops - 2**level, 0, 2**level))
            for level in range(_DOUBLING_ROUNDS)
        ]
        shape = [
            positions - suffixes.first_window,
            suffixes.n_windows,
            suffixes.distance(suffixes.n_hops),
        ]
        key_columns = [
            batch["digest"].take(suffixes.text),
            positions - text_starts[suffixes.text],
        ]
        yield [
            *key_columns,
            _pack_bit_fields(shape),
            _pack_bit_fields(offsets),
            *hash_halves.T,
            np.zeros_like(positions),
        ]
        if periodic_runs:
            text_idx, starts, n_windows = np.array(periodic_runs).T
            yield [
                batch["digest"].take(text_idx),
                starts - text_starts[text_idx],
                *np.zeros((4, len(periodic_runs)), int),
                n_windows,
            ]


def _find_shared_cores(suffixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Use prefix doubling to find anchors with a repeated core, assigning a ``core`` id to each distinct string."""
    ranked = _rerank(suffixes.withColumn("copies", F.lit(1)), ["rank", "next_rank"])
    ranked = scratch.store(
        ranked.groupBy(*ranked.drop("copies").columns).agg(F.count("*").alias("copies"))
    )
    finished = []
    for level in itertools.count():
        finished.append(
            ranked.filter("offsets = 0").withColumn(
                "core", F.col("rank") * (_DOUBLING_ROUNDS + 1) + level
            )
        )
        active = ranked.filter("offsets > 0")
        if active.isEmpty():
            break
        offset = _extract_bit_field("offsets", 0)
        step_columns = {
            "offset": offset,
            "next": F.col("position") + offset,
            "offsets": F.shiftright("offsets", _FIELD_BITS),
        }
        next_ranks = ranked.selectExpr(
            "digest", "position AS next", "rank AS next_rank"
        )
        # If the paired suffix was already dropped as unique, this one is unique too, so the inner join can drop it.
        pairs = scratch.store(
            active.withColumns(step_columns)
            .join(next_ranks, ["digest", "next"])
            .drop("next")
        )
        ranked = scratch.store(_rerank(pairs, ["rank", "next_rank", "offset"]))
        scratch.release(pairs)

    head, n_windows, core_bytes = (
        _extract_bit_field("shape", index) for index in range(3)
    )
    shape_columns = {
        "start": F.col("position") - head,
        "head": head,
        "n_windows": n_windows,
        "core_bytes": core_bytes,
    }
    anchors = functools.reduce(DataFrame.unionByName, finished).withColumns(
        shape_columns
    )
    return anchors.filter("n_windows > 0").select("digest", "core", *shape_columns)


def _rerank(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` with their rank in sorted order, dropping rows whose keys are unique.

    Keys are aggregated before sorting to avoid skew: even a string shared by a third of the corpus sorts as one row.
    """
    duplicate_keys = (
        pairs.groupBy(*keys)
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
        .select(*keys)
    )
    ranks = duplicate_keys.orderBy(*keys).withColumn(
        "new_rank", F.monotonically_increasing_id()
    )
    return pairs.join(ranks, keys).drop(*keys).withColumnRenamed("new_rank", "rank")


def _merge_spans(min_bytes: int, batches: Batches):
    """Merge repeated passages and windows with a positive vote total into maximal spans."""
    for batch in batches:
        merged_spans = []
        for votes, passages in zip(batch["vote"], batch["passage"]):
            start, n_windows, vote = votes.values.flatten().to_numpy().reshape(-1, 3).T
            bounds, bound_idx = np.unique(
                np.concatenate([start, start + n_windows]), return_inverse=True
            )
            is_repeated = (
                np.cumsum(np.bincount(bound_idx, np.concatenate([vote, -vote])))[:-1]
                > 0
            )
            windows = np.stack(
                [bounds[:-1][is_repeated], bounds[1:][is_repeated] + min_bytes - 1]
            )
            # Sorting starts and stops independently preserves the union of the intervals.
            starts, stops = np.sort(
                np.hstack(
                    [windows, passages.values.flatten().to_numpy().reshape(-1, 2).T]
                )
            )
            has_gap = starts[1:] > stops[:-1]
            merged_spans.append(
                list(
                    zip(
                        [*starts[:1], *starts[1:][has_gap]],
                        [*stops[:-1][has_gap], *stops[-1:]],
                    )
                )
            )
        yield [batch["digest"], merged_spans]


def _remove_spans(as_text: bool) -> Column:
    """Return ``row.text`` with its ``spans`` removed. Texts without spans yield null and never leave the JVM."""

    def iter_uncovered_segments(text: bytes, spans: list[dict]) -> Iterator[bytes]:
        bounds = [
            0,
            *(bound for span in spans for bound in (span["start"], span["stop"])),
            len(text),
        ]
        for start, stop in zip(bounds[::2], bounds[1::2]):
            yield (
                text[start:stop].decode(errors="ignore").encode()
                if as_text
                else text[start:stop]
            )

    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned = (
            (
                b"".join(iter_uncovered_segments(text.as_py(), spans.as_py()))
                if len(spans)
                else None
            )
            for text, spans in zip(texts, span_lists)
        )
        return pa.array(cleaned, pa.binary())

    # Mark the UDF nondeterministic, or a filter on its result duplicates the call and adds a Python worker per task.
    remaining_bytes = F.arrow_udf(strip_spans, "binary").asNondeterministic()(
        F.when(F.size("spans") > 0, utf8_bytes("row.text")), "spans"
    )
    return remaining_bytes.cast("string") if as_text else remaining_bytes


def _pack_bit_fields(fields: list[np.ndarray]) -> np.ndarray:
    return sum(field << (_FIELD_BITS * index) for index, field in enumerate(fields))


def _extract_bit_field(column_name: str, index: int) -> Column:
    return F.shiftright(column_name, _FIELD_BITS * index).bitwiseAND(2**_FIELD_BITS - 1)
