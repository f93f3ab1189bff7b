"""Mix sources according to target weights, using only DataFrame functions.

Documents get pseudo-random hash keys and are range-sorted within their source. A distributed prefix sum of their sizes
then gives the cutoff for each source's token budget. A source smaller than its budget is repeated over multiple epochs.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.columns import nested_literal, with_text, word_count
from leadvalue.operators.ordering import add_exclusive_cumsum
from leadvalue.storage import cut_lineage

MAX_SOURCES = 100_000

_PLAN_COLUMNS = ("size", "source_size", "target", "taken")
_WORD_WITH_LEADING_SPACE = r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+"

Source = str | None


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a weighted mixture of sources.

    Attributes:
        weights: A mapping from source to weight, where missing sources default to 0; or a function that returns the
            weights for the observed sources, which it receives sorted by code point with null last.
        total: The size of the mixture, as a multiple of the corpus size.
        most_epochs: Caps each source at this multiple of its size; the excess is redistributed to the others by weight.
        seed: Random seed for the document order within each source.
    """

    weights: Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]
    total: float = 1
    most_epochs: float = 1
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Allocate the total budget exactly across sources. It falls short only if every weighted source is capped."""
        names = sorted(sizes, key=lambda name: (name is None, name))
        raw_weights = (
            self.weights(names)
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in names]
        )
        if min([self.total, self.most_epochs, *raw_weights]) < 0:
            raise ValueError("Weights, total and epochs cannot be negative.")
        weights = {
            name: Fraction(weight)
            for name, weight in zip(names, raw_weights, strict=True)
            if weight
        }
        targets = dict.fromkeys(names, Fraction(0))
        budget_left = Fraction(self.total) * sum(sizes.values())
        weight_left = sum(weights.values())
        for name in sorted(weights, key=lambda name: sizes[name] / weights[name]):
            targets[name] = min(
                budget_left * weights[name] / weight_left,
                Fraction(self.most_epochs) * sizes[name],
            )
            budget_left = budget_left - targets[name]
            weight_left = weight_left - weights[name]
        return targets


def plan_mixture(df: DataFrame, size: Column, config: MixtureConfig) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its sampled token count, ``taken``.

    Per source, ``taken`` sums to the rounded target, so one document per source may be partially sampled. Null is
    treated as a regular source, a null size counts as 0, and duplicate rows are separate documents. Existing columns
    with any of the four names are overwritten. The result is deterministic regardless of input partitioning.

    Args:
        df: Input with a ``source`` column. More than ``MAX_SOURCES`` distinct values raise an error.
        size: The token count of each row.
    """
    sized = cut_lineage(
        df.select(
            F.struct("*").dropFields(*_PLAN_COLUMNS).alias("row"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(config.seed), F.to_json(F.struct("*"))).alias("key"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    budgets = F.broadcast(_compute_source_budgets(sized, config))
    with_budgets = sized.join(budgets, F.col("source").eqNullSafe(F.col("name"))).drop(
        "row", "source", "name"
    )
    with_cumsum = add_exclusive_cumsum(
        with_budgets, ["source_start", "key", "row_id"], F.col("size"), "before"
    )
    taken = """IF(size = 0, 0, size * (budget DIV source_size)
                              + least(size, greatest(0, budget % source_size - (before - source_start))))"""
    plan = with_cumsum.select(
        "row_id", "source_size", "target", F.expr(taken).alias("taken")
    )
    return sized.join(plan.hint("shuffle_hash"), "row_id").select(
        "row.*", *_PLAN_COLUMNS
    )


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build the mixture, sized in words: one row per sampled document and epoch, with the columns of ``docs``.

    The document that exhausts a budget is truncated after its last sampled word. Documents with no words are dropped.
    """
    wrapped = docs.select("source", F.struct("*").alias("row"))
    plan = plan_mixture(wrapped, word_count("row.text"), config).filter("taken > 0")
    epochs = plan.select(
        "row",
        "size",
        F.explode(F.expr("sequence(taken, 1L, -size)")).alias("words_left"),
    )
    words = F.regexp_extract_all("row.text", F.lit(_WORD_WITH_LEADING_SPACE), 0)
    truncated = F.array_join(F.slice(words, 1, F.col("words_left").cast("int")), "")
    return with_text(
        epochs,
        F.when(F.col("words_left") < F.col("size"), truncated).otherwise(
            F.col("row.text")
        ),
    )


def _compute_source_budgets(df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one budget row per source; ``source_start`` is the total token count of all preceding sources."""
    sizes = dict(df.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"Cannot weigh more than {MAX_SOURCES} sources; group them first."
        )
    targets = config.targets(sizes)
    starts = itertools.accumulate((sizes[name] for name in targets), initial=0)
    records = [
        dict(
            name=name,
            source_start=start,
            source_size=sizes[name],
            target=float(target),
            budget=round(target),
        )
        for (name, target), start in zip(targets.items(), starts)
    ]
    fields = "name: string, source_start: long, source_size: long, target: double, budget: long"
    return df.sparkSession.range(0, 1, 1, 1).select(
        F.inline(nested_literal(records, f"array<struct<{fields}>>"))
    )
