"""Train a model on labelled rows: encode features, repartition, and fit boosted trees for the mean and variance."""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadvalue.models.bin_edges import fit_binning
from leadvalue.models.boosting import Binning, BoostingResult, BoostingTask, boost
from leadvalue.models.features import (
    VECTOR,
    CategoryEncoder,
    Encoder,
    IndicatorEncoder,
    Signature,
)
from leadvalue.models.growing import rows_per_task
from leadvalue.models.model import LtvModel, predict_selected_forest
from leadvalue.models.recipe import ABSOLUTE, MEAN_VARIANCE_LOSS, SQUARED_LOSS, Recipe
from leadvalue.operators.columns import column, quote
from leadvalue.operators.encoding import NUM_FOLDS
from leadvalue.operators.splits import SPLIT, TRAIN, filter_split
from leadvalue.session import run_concurrently
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources.schemas import LABEL
from leadvalue.storage import cut_lineage

ROW_HASH = "_row_hash"
# The split used for early stopping. If it is empty, one fold of the training data is used instead.
VALIDATION = "validation"

_FOLD = "_fold"
_TARGET = "_target"

# Even small tables get several partitions. The count is independent of cluster size, so the model is too.
_DEFAULT_BLOCK_COUNT = 8
_MIN_BLOCK_ROWS = 2_000
# Keeps the variance positive even if the mean model fits every label exactly.
_MIN_ERROR_LEVEL = 1e-12


class NoTrainingRowsError(ValueError):
    """Raised when the training data is empty."""


@dataclasses.dataclass(frozen=True)
class LabelSummary:
    """Summary statistics of the training labels; ``middle_half`` is the interquartile range."""

    name: str
    n_rows: int
    mean: float
    deviation: float
    median: float
    middle_half: float

    @classmethod
    def of(cls, rows: DataFrame, name: str) -> LabelSummary:
        """Compute label statistics in one pass. The input must be non-empty and every label must be finite."""
        label = column(name).cast("double")
        # Rounding to 1% steps bounds the number of distinct values and, unlike a quantile sketch, is order-independent.
        rounded = F.coalesce(
            F.signum(label) * F.exp(F.rint(100 * F.log(F.abs(label))) / 100), label
        )
        quartiles_expr = F.percentile(rounded, [0.25, 0.5, 0.75])
        stats_df = rows.agg(
            F.count("*"),
            F.count(label),
            F.avg(label),
            F.stddev_pop(label),
            quartiles_expr,
        )
        n_rows, n_labelled, mean, stddev, quartiles = stats_df.first()
        if not n_rows:
            raise NoTrainingRowsError("There are no rows to train on.")
        if n_labelled < n_rows or not math.isfinite(mean):
            raise ValueError(f"Every training row needs a finite '{name}'.")
        return cls(
            name, n_rows, mean, stddev, quartiles[1], quartiles[2] - quartiles[0]
        )

    def target(self, recipe: Recipe) -> Column:
        """Return the standardized label: centered on the best constant prediction and scaled by its spread."""
        center, scale = self.origin_and_unit(recipe)
        return (column(self.name) - center) / scale

    def origin_and_unit(self, recipe: Recipe) -> tuple[float, float]:
        """Return the center and scale that ``target`` uses to standardize the label."""
        center, scale = (
            (self.median, self.middle_half)
            if recipe.loss == ABSOLUTE
            else (self.mean, self.deviation)
        )
        return (
            _round_for_determinism(center),
            _round_for_determinism(scale or self.deviation) or 1.0,
        )


@dataclasses.dataclass(frozen=True)
class TrainingSet:
    """A dataset that is encoded and materialized once, then reused to train and evaluate models.

    Attributes:
        stored: The encoder's ``look_up`` output for all rows, partitioned and sorted by a hash of the key columns.
        n_validation: The number of rows in the ``VALIDATION`` split.
    """

    encoder: Encoder
    binning: Binning
    stored: DataFrame
    label: LabelSummary
    n_validation: int
    seed: int

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        recipe: Recipe,
        settings: Settings = DEFAULTS,
        label: str = LABEL,
    ) -> TrainingSet:
        """Fit the feature encoder on the training split of ``rows`` and apply it to all splits.

        Args:
            rows: The ``keys`` that identify a row, ``split`` and the label; all other columns are features.
                This DataFrame is scanned three times, so materialize it first.
        """
        passthrough_cols = [*keys, SPLIT, label]
        feature_cols = [name for name in rows.columns if name not in passthrough_cols]
        signature = Signature.of(
            rows, feature_cols, settings.force_categorical, recipe.numeric_fill
        )
        summary = LabelSummary.of(filter_split(rows, TRAIN), label)

        row_hash = F.xxhash64(*map(quote, keys), F.lit(settings.seed))
        rows = rows.withColumns(
            {ROW_HASH: row_hash, _FOLD: F.pmod(row_hash, F.lit(NUM_FOLDS)).cast("int")}
        )
        train_df = filter_split(rows, TRAIN)
        if recipe.one_hot and signature.categorical:
            encoder = IndicatorEncoder.fit(signature, train_df)
        else:
            # For absolute loss, encode each level by its fraction of labels above the median, which is robust to outliers.
            target = (
                F.signum(summary.target(recipe))
                if recipe.loss == ABSOLUTE
                else summary.target(recipe)
            )
            train_df = train_df.withColumn(_TARGET, target)
            encoder = CategoryEncoder.fit(
                signature, train_df, _TARGET, _FOLD, recipe.mean_encoded
            )

        encoded_df = encoder.look_up(rows, [*passthrough_cols, ROW_HASH, _FOLD], _FOLD)
        partitioned_df = encoded_df.repartition(
            _block_count(summary.n_rows, encoder.width, recipe), ROW_HASH
        )
        materialized_df = cut_lineage(partitioned_df.sortWithinPartitions(ROW_HASH))
        vectors_df = encoder.assemble(
            filter_split(materialized_df, TRAIN), out_of_fold=True
        )
        binning = fit_binning(vectors_df, VECTOR, encoder.width, encoder.coded_elements)
        return cls(
            encoder,
            binning,
            materialized_df,
            summary,
            filter_split(materialized_df, VALIDATION).count(),
            settings.seed,
        )

    @functools.cached_property
    def encoded(self) -> DataFrame:
        """The keys, split, label and feature vector of every row, encoded for scoring."""
        return self.encoder.assemble(self.stored).drop(ROW_HASH, _FOLD)

    @functools.cached_property
    def vectors(self) -> DataFrame:
        """The training split with out-of-fold feature vectors for fitting."""
        return self.encoder.assemble(filter_split(self.stored, TRAIN), out_of_fold=True)

    def fit(self, recipe: Recipe) -> LtvModel:
        """Fit a model on all training rows."""
        jobs = [
            functools.partial(fit_fn, recipe)
            for fit_fn in (self.boost_mean, self._fit_variance)
        ]
        load_model, variance_fields = run_concurrently(self.stored.sparkSession, jobs)
        return dataclasses.replace(load_model(), **variance_fields)

    def fit_mean(self, recipe: Recipe, weight: Column | None = None) -> LtvModel:
        """Fit the trees that produce ``prediction``, with an optional sample ``weight`` for each row of ``vectors``."""
        return self.boost_mean(recipe, weight)()

    def boost_mean(
        self, recipe: Recipe, weight: Column | None = None
    ) -> Callable[[], LtvModel]:
        """Like ``fit_mean``, but return a single-use model loader. The trees stay on disk until it is called."""
        df, is_holdout = self.vectors, F.col(_FOLD) == 0
        if self.n_validation:
            df = df.unionByName(
                self.encoder.assemble(filter_split(self.stored, VALIDATION))
            )
            is_holdout = F.col(SPLIT) == VALIDATION
        weight = F.when(
            F.col(SPLIT) == TRAIN, 1 if weight is None else weight
        ).otherwise(0)
        result, (center, scale) = self._boost_label(
            df, recipe, weight, is_holdout
        ), self.label.origin_and_unit(recipe)
        return lambda: LtvModel(
            recipe, self.encoder, center, result.take_forest(unit=scale)
        )

    def add_variance(self, model: LtvModel) -> LtvModel:
        """Add variance trees to a model from ``fit_mean`` if its loss requires them."""
        return dataclasses.replace(model, **self._fit_variance(model.recipe))

    def _fit_variance(self, recipe: Recipe) -> dict[str, object]:
        """Fit variance trees to squared out-of-fold residuals from two-fold cross-fitting."""
        if recipe.loss != MEAN_VARIANCE_LOSS:
            return {}

        center, scale = self.label.origin_and_unit(recipe)
        cross_fit_fold = F.shiftright(ROW_HASH, 32).bitwiseAND(1)
        jobs = [
            functools.partial(
                self._boost_label,
                self.vectors,
                recipe,
                F.lit(1),
                cross_fit_fold == fold_id,
            )
            for fold_id in (0, 1)
        ]
        forests = (
            result.take_forest(final=False, unit=scale)
            for result in run_concurrently(self.stored.sparkSession, jobs)
        )
        residual = (
            column(self.label.name)
            - center
            - predict_selected_forest(self.vectors, forests, cross_fit_fold)
        )
        # Scoring both folds in one pass preserves partitioning and row order without a shuffle.
        squared_errors_df = cut_lineage(
            self.vectors.select(_FOLD, VECTOR, (residual**2).alias(_TARGET))
        )
        mse = max(
            _round_for_determinism(squared_errors_df.agg(F.avg(_TARGET)).first()[0]),
            _MIN_ERROR_LEVEL,
        )
        task = BoostingTask(
            F.col(VECTOR), F.col(_TARGET) / mse - 1, F.lit(1), F.col(_FOLD) == 0
        )
        variance_config = recipe.replace(
            loss=SQUARED_LOSS,
            depth=recipe.variance_depth,
            min_leaf_rows=recipe.variance_leaf_rows,
        )
        trees = boost(
            squared_errors_df,
            task,
            self.binning,
            variance_config.replace(min_gain=0),
            self.seed,
        ).take_forest()
        return {"variance_trees": trees, "variance_unit": mse}

    def _boost_label(
        self, rows: DataFrame, recipe: Recipe, weight: Column, is_holdout: Column
    ) -> BoostingResult:
        """Run ``boost`` on the standardized label."""
        _, scale = self.label.origin_and_unit(recipe)
        task = BoostingTask(
            F.col(VECTOR), self.label.target(recipe), weight, is_holdout
        )
        return boost(
            rows,
            task,
            self.binning,
            recipe.replace(min_gain=recipe.min_gain / scale**2),
            self.seed,
        )


def _round_for_determinism(value: float) -> float:
    """Round to 7 significant digits. Summation error depends on row order and could decide a tie between tree splits."""
    return float(f"{value:.7g}")


def _block_count(n_rows: int, n_features: int, recipe: Recipe) -> int:
    min_partitions = math.ceil(n_rows / rows_per_task(n_features, recipe))
    return max(min_partitions, min(n_rows // _MIN_BLOCK_ROWS, _DEFAULT_BLOCK_COUNT))
