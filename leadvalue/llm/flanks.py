"""Find the windows around a shared core that occur exactly once; see ``suffix_sampling`` for terminology.

An anchor's *flank* is the text spanned by its windows with the core removed; its first ``head`` bytes precede the core.
Within a repeated span, all occurrences of a core have the same flank, so only the span boundaries need to be compared.
"""

from __future__ import annotations

import functools
import itertools
import operator
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.batches import Batches, map_batches, split_batches, unpack_binary
from leadvalue.llm.scratch import ScratchSpace

# Maximum windows per core to count in one task (about 50 MB). Hot cores above this are exploded to one row per window.
_MOST_WINDOWS_TOGETHER = 2**19


def find_unique_windows(
    texts: DataFrame, cores: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``digest``, ``start`` and ``n_windows`` for each run of unique windows around ``cores``."""
    anchor = F.array("core", "start", "head", "n_windows", "core_bytes")
    anchors_by_text = scratch.store(
        cores.groupBy("digest").agg(F.collect_list(anchor).alias("anchors"))
    )
    schema = "core long, head long, n_windows long, flank binary, digest_high long, digest_low long, start long"
    flanks = map_batches(
        texts.join(anchors_by_text, "digest"),
        functools.partial(_extract_flanks, length),
        schema,
    )
    deduped = scratch.store(
        _sum_copies(
            flanks.withColumn("copies", F.lit(1)),
            ["core", "head", "n_windows", "flank"],
        )
    )

    is_hot = F.sum("n_windows") > _MOST_WINDOWS_TOGETHER
    stats = deduped.groupBy("core").agg(
        is_hot.alias("is_hot"), F.expr("count(*) > 1 OR min(copies) = 1 AS has_edge")
    )
    candidates = scratch.store(
        deduped.join(scratch.store(stats.where("has_edge").drop("has_edge")), "core")
    )
    scratch.release(anchors_by_text, deduped)

    non_hot = (
        candidates.where("NOT is_hot").repartition("core").sortWithinPartitions("core")
    )
    unique_runs = map_batches(
        non_hot,
        _compare_flanks,
        "digest_high long, digest_low long, start long, n_windows long",
    )
    unique_hot_windows = _count_windows(candidates.where("is_hot"))
    digest_expr = "unhex(lpad(hex(digest_high), 16, '0') || lpad(hex(digest_low), 16, '0')) AS digest"
    return unique_runs.unionByName(unique_hot_windows).selectExpr(
        digest_expr, "start", "n_windows"
    )


def _sum_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum ``copies`` by ``keys``. The location columns are only valid, and only needed, when the sum is 1."""
    location_aggs = [
        F.min(name).alias(name) for name in ("digest_high", "digest_low", "start")
    ]
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *location_aggs)


def _extract_flanks(length: int, batches: Batches):
    for batch in split_batches(batches, "text"):
        data, text_starts = unpack_binary(batch["text"])
        text_idx = np.repeat(
            np.arange(len(batch)), batch["anchors"].value_lengths().to_numpy()
        )
        core, start, head, n_windows, core_bytes = (
            batch["anchors"].flatten().flatten().to_numpy().reshape(-1, 5).T
        )
        bounds = (
            text_starts[text_idx]
            + start
            + np.stack([0 * head, head, head + core_bytes, n_windows + length - 1])
        )
        raw = data.tobytes()
        flanks = [
            raw[begin:core_start] + raw[core_end:end]
            for begin, core_start, core_end, end in zip(*bounds.tolist())
        ]
        # Split the digest into two longs so it fits a hash aggregate buffer; binary would force a sort aggregate.
        digest_halves = (
            unpack_binary(batch["digest"], ">i8")[0]
            .astype(np.int64)
            .reshape(-1, 2)[text_idx]
        )
        yield [core, head, n_windows, flanks, *digest_halves.T, start]


def _count_windows(flanks: DataFrame) -> DataFrame:
    """Return the windows that occur once. Exploding to one row per window spreads a hot core across tasks."""
    exploded = flanks.repartition("core", "flank").selectExpr(
        "*", "explode(sequence(0, int(n_windows) - 1)) AS shift"
    )
    window_bytes = F.expr(
        "substring(flank, shift + 1, length(flank) - int(n_windows) + 1)"
    )
    window_key = ["core", F.col("head") - F.col("shift"), window_bytes]
    hashes = {"high": F.xxhash64(*window_key), "low": F.xxhash64(F.lit(1), *window_key)}
    counts = _sum_copies(
        exploded.withColumns({**hashes, "start": F.col("start") + F.col("shift")}),
        list(hashes),
    )
    return counts.where("copies = 1").selectExpr(
        "digest_high", "digest_low", "start", "1L AS n_windows"
    )


def _compare_flanks(batches: Batches):
    slices = split_batches(batches, "flank")
    rows = itertools.chain.from_iterable(
        batch.to_pandas().itertuples(index=False) for batch in slices
    )
    groups = itertools.groupby(rows, operator.attrgetter("core"))
    runs = (run for _, group in groups for run in _find_unique_runs(list(group)))
    while chunk := list(itertools.islice(runs, 10_000)):
        yield list(zip(*chunk))


def _find_unique_runs(flanks: list) -> Iterator[tuple[int, int, int, int]]:
    """Yield the runs of windows that occur exactly once across all flanks of a core."""
    hashes_by_flank = [
        _hash_windows(row.flank, row.head, row.n_windows) for row in flanks
    ]
    counts = Counter(itertools.chain.from_iterable(hashes_by_flank))
    for row, hashes in zip(flanks, hashes_by_flank):
        if row.copies == 1:
            for run in re.finditer(
                b"\1+", bytes([counts[window_hash] == 1 for window_hash in hashes])
            ):
                yield row.digest_high, row.digest_low, row.start + run.start(), len(
                    run[0]
                )


def _hash_windows(flank: bytes, head: int, n_windows: int) -> list[bytes]:
    """Return a 128-bit hash of each window's non-core bytes, seeded with the core's offset in the window."""
    size = len(flank) - n_windows + 1
    return [
        xxhash.xxh3_128_digest(flank[shift : shift + size], head - shift)
        for shift in range(n_windows)
    ]
