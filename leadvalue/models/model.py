"""Scoring, explanation and persistence for a fitted model."""

from __future__ import annotations

import dataclasses
import functools
import itertools
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from leadvalue import storage
from leadvalue.models.alternatives import sums_by_bin
from leadvalue.models.attribution import VALUES, Attributions
from leadvalue.models.boosting import Binning
from leadvalue.models.explaining import explain_rows_balanced
from leadvalue.models.features import (
    VECTOR,
    CategoryEncoder,
    Encoder,
    IndicatorEncoder,
    Signature,
)
from leadvalue.models.forest import Forest, Scorer
from leadvalue.models.recipe import Recipe
from leadvalue.models.vectors import to_matrix
from leadvalue.operators.columns import column, quote, string_array_sql
from leadvalue.session import add_package_to_worker_path

PREDICTION = "prediction"
VARIANCE = "variance"

# Boosted predictions can be negative, so each row's variance is floored at this fraction of the mean variance.
_VARIANCE_FLOOR = 0.05
_METADATA_FILE = "model.json"
_ENCODERS = {
    encoder.__name__: encoder for encoder in (CategoryEncoder, IndicatorEncoder)
}


@dataclasses.dataclass(frozen=True)
class LtvModel:
    """Gradient-boosted trees and their fitted feature encoder.

    Attributes:
        mean_trees: Forest that predicts the label minus ``label_origin``.
        variance_trees: Forest that predicts the fraction by which a row's variance exceeds ``variance_unit``.
            Only set if the loss models variance.
        choices: Levels seen in training for each categorical feature the business controls, such as the carrier.
    """

    recipe: Recipe
    encoder: Encoder
    label_origin: float
    mean_trees: Forest
    variance_unit: float | None = None
    variance_trees: Forest | None = None
    choices: Mapping[str, Sequence[str]] = dataclasses.field(default_factory=dict)

    @property
    def output_schema(self) -> StructType:
        """The schema of the columns that ``predict`` appends."""
        names = [PREDICTION, VARIANCE] if self.variance_trees else [PREDICTION]
        return StructType([StructField(name, DoubleType()) for name in names])

    @property
    def parameters(self) -> dict[str, object]:
        """The hyperparameters and the number of trees actually fitted."""
        tree_counts = {
            "trees_grown": len(self.mean_trees),
            "variance_trees_grown": len(self.variance_trees or ()),
        }
        return self.recipe.as_dict() | tree_counts

    def predict(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Append ``prediction``, and ``variance`` if the model predicts it. Supports streaming DataFrames.

        Both depend only on the row's features. Input that does not match the model's signature is rejected.
        ``keep`` lists the input columns to return and defaults to all of them.
        """
        return self.predict_encoded(self.encode(df, keep))

    def predict_alternatives(
        self,
        df: DataFrame,
        col_name: str,
        levels: Sequence[str] | Column,
        keep: Sequence[str],
    ) -> DataFrame:
        """Score each row once per level, substituting the level into ``col_name``, which is included in the output.

        Each row is encoded and traverses the trees only once, before the explode. ``levels`` may also be an array
        expression over the ``keep`` columns.
        """
        self.require_category(col_name)
        level_col = F.explode(
            levels if isinstance(levels, Column) else F.expr(string_array_sql(levels))
        )
        features_df, (feature, value, max_value) = self.encoder.look_up(
            df, keep
        ), self.encoder.category(col_name)
        bin_scores, level_scores = {}, {}
        for name in self._forest_names:
            temp_col = f"_sums_of_{name}"
            bin_scores[temp_col], thresholds = _predict_per_bin(
                features_df,
                self.encoder.vector(),
                getattr(self, name),
                feature,
                max_value,
            )
            level_scores[temp_col] = F.col(temp_col)[_bin_index(value, thresholds)]
        exploded_df = self.encoder.substitute(
            features_df.withColumns(bin_scores).withColumn(col_name, level_col),
            col_name,
        )
        encoded_df = self.encoder.assemble(exploded_df.withColumns(level_scores))
        return encoded_df.withColumns(
            self._outputs(lambda name: F.col(f"_sums_of_{name}"))
        ).drop(VECTOR, *bin_scores)

    def require_category(self, name: str) -> None:
        """Raise ``ValueError`` unless ``predict_alternatives`` can vary this feature."""
        if name not in self.encoder.signature.categorical or not isinstance(
            self.encoder, CategoryEncoder
        ):
            raise ValueError(f"The model does not split on the category '{name}'.")

    def without_variance(self) -> LtvModel:
        """Return a copy without the variance forest, for callers that only need ``prediction``."""
        return dataclasses.replace(self, variance_unit=None, variance_trees=None)

    def encode(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Return the ``keep`` columns (all by default) with the feature vector appended."""
        return self.encoder.assemble(
            self.encoder.look_up(df, df.columns if keep is None else keep)
        )

    def predict_encoded(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, but for a DataFrame already transformed by ``encode``."""
        return df.withColumns(
            self._outputs(lambda name: predict_forest(df, getattr(self, name)))
        ).drop(VECTOR)

    @property
    def _forest_names(self) -> list[str]:
        return [
            name for name in ("mean_trees", "variance_trees") if getattr(self, name)
        ]

    def _outputs(self, get_raw_score: Callable[[str], Column]) -> dict[str, Column]:
        outputs = {PREDICTION: get_raw_score("mean_trees") + self.label_origin}
        if self.variance_trees:
            relative_variance = 1 + get_raw_score("variance_trees")
            outputs[VARIANCE] = (
                F.greatest(relative_variance, F.lit(_VARIANCE_FLOOR))
                * self.variance_unit
            )
        return outputs

    def rmse_per_tree(self, df: DataFrame, label: str) -> list[float]:
        """Return the RMSE on encoded, labelled data after each boosting iteration; all NaN if ``df`` is empty."""
        add_package_to_worker_path(df.sparkSession)
        forest_bc = df.sparkSession.sparkContext.broadcast(self.mean_trees.checked())

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            forest = forest_bc.value
            for batch in batches:
                target, leaves_per_tree = batch["target"].to_numpy(), forest.leaves(
                    to_matrix(batch["vector"])
                )
                predictions = itertools.accumulate(
                    forest.value[leaves] for leaves in leaves_per_tree
                )
                errors = [
                    np.sum((target - prediction) ** 2) for prediction in predictions
                ]
                yield pa.record_batch(
                    {
                        "tree": range(len(forest)),
                        "n": [len(batch)] * len(forest),
                        "error": errors,
                    }
                )

        targets_df = df.select(
            F.col(VECTOR).alias("vector"),
            (column(label) - self.label_origin).alias("target"),
        )
        errors_by_tree = targets_df.mapInArrow(
            sum_squared_errors, "tree long, n long, error double"
        ).groupBy("tree")
        rmse_by_tree = dict(
            errors_by_tree.agg(F.sqrt(F.sum("error") / F.sum("n"))).collect()
        )
        return [
            rmse_by_tree.get(tree_id, np.nan) for tree_id in range(len(self.mean_trees))
        ]

    def explain_encoded(
        self,
        encoded_df: DataFrame,
        keep: Sequence[str] = (),
        at_least: int | None = None,
    ) -> Attributions:
        """Decompose each encoded row's prediction into a Shapley value per named feature vector element.

        Args:
            keep: Columns to pass through to the output.
            at_least: Drop elements that no tree uses, whose values are all 0, as long as at least this many remain.
                This keeps the result narrow for vectors with thousands of one-hot indicators.
        """
        used = set(self.mean_trees.feature[~self.mean_trees.is_leaf].tolist())
        unused = (index for index in range(self.encoder.width) if index not in used)
        selected = [
            *used,
            *itertools.islice(
                unused, None if at_least is None else max(at_least - len(used), 0)
            ),
        ]
        names, indices = map(
            list, zip(*sorted(zip(self.encoder.element_names(selected), selected)))
        )

        vectors_df = encoded_df.select(*map(quote, keep), VECTOR)
        n_features = self.encoder.width
        binning, trees = Binning.behind(self.mean_trees)

        def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
            return np.pad(
                binning.bins_of(batch[VECTOR]),
                [(0, 0), (0, n_features - len(binning.edges))],
            )

        explained_df = explain_rows_balanced(
            vectors_df, n_features, trees, self.label_origin, bin_batch, indices
        )
        values = self.encoder.element_values(indices)
        return Attributions(
            explained_df.withColumn(VECTOR, values).withColumnRenamed(VECTOR, VALUES),
            names,
        )

    def save(self, path: str) -> None:
        """Save the trees, the fitted encodings and the input and output schemas to a new directory."""
        spark = SparkSession.active()
        signature = self.encoder.signature
        forest_names = self._forest_names
        for name in forest_names:
            storage.write_bytes(
                spark,
                storage.join_path(path, f"{name}.npz"),
                getattr(self, name).to_bytes(),
            )
        if self.encoder.table is not None:
            self.encoder.table.write.parquet(storage.join_path(path, "levels"))

        metadata = {
            "input_schema": signature.schema.jsonValue(),
            "output_schema": self.output_schema.jsonValue(),
            "categorical": signature.categorical,
            "recipe": self.recipe.as_dict(),
            "encoder": {
                "kind": type(self.encoder).__name__,
                "state": self.encoder.state(),
            },
            "fitted": {
                name: getattr(self, name)
                for name in ("label_origin", "variance_unit", "choices")
            },
            "forests": forest_names,
            "has_levels": self.encoder.table is not None,
        }
        storage.write_text(
            spark,
            storage.join_path(path, _METADATA_FILE),
            json.dumps(metadata, indent=2),
        )
        storage.mark_complete(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LtvModel:
        """Load a model using only the files written by ``save``."""
        if not storage.is_complete(spark, path):
            raise FileNotFoundError(f"There is no complete model at {path}.")
        metadata = json.loads(
            storage.read_text(spark, storage.join_path(path, _METADATA_FILE))
        )
        files = {
            name: storage.join_path(path, f"{name}.npz") for name in metadata["forests"]
        }
        forests = {
            name: Forest.from_bytes(storage.read_bytes(spark, file))
            for name, file in files.items()
        }
        levels_df = (
            spark.read.parquet(storage.join_path(path, "levels"))
            if metadata["has_levels"]
            else None
        )

        config = Recipe(**metadata["recipe"])
        schema = StructType.fromJson(metadata["input_schema"])
        signature = Signature(schema, metadata["categorical"], config.numeric_fill)
        encoder = _ENCODERS[metadata["encoder"]["kind"]].restore(
            signature, metadata["encoder"]["state"], levels_df
        )
        return cls(config, encoder, **forests, **metadata["fitted"])


def predict_forest(encoded_df: DataFrame, forest: Forest) -> Column:
    """Return a column with the forest's prediction for each encoded row. Each Arrow batch is binned once."""
    predict = _shipped(encoded_df.sparkSession, forest)

    def predict_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(predict(vectors))

    return F.arrow_udf(predict_batch, "double")(VECTOR)


def predict_selected_forest(
    encoded_df: DataFrame, forests: Iterable[Forest], forest_index: Column
) -> Column:
    """Like ``predict_forest``, but score each row using only the forest at its ``forest_index`` in ``forests``."""
    predictors = list(
        map(functools.partial(_shipped, encoded_df.sparkSession), forests)
    )

    def predict_batch(vectors: pa.Array, forest_indices: pa.Array) -> pa.Array:
        scores = np.zeros(len(vectors))
        indices = forest_indices.to_numpy()
        for index in np.unique(indices):
            row_indices = np.flatnonzero(indices == index)
            scores[row_indices] = predictors[index](vectors.take(row_indices))
        return pa.array(scores)

    return F.arrow_udf(predict_batch, "double")(VECTOR, forest_index)


def _shipped(spark: SparkSession, forest: Forest) -> Callable[[pa.Array], np.ndarray]:
    """Broadcast a forest and return a function that scores a batch of feature vectors on an executor."""
    add_package_to_worker_path(spark)
    binning, trees = Binning.behind(forest.checked())
    scorer_bc = spark.sparkContext.broadcast((binning, Scorer.of(trees)))

    def predict(vectors: pa.Array) -> np.ndarray:
        binning, scorer = scorer_bc.value
        return scorer.predict(binning.bins_of(vectors))

    return predict


def _predict_per_bin(
    df: DataFrame, vector: Column, forest: Forest, feature: int, max_value: float
) -> tuple[Column, list]:
    """Return an array column of forest predictions per bin of a feature up to ``max_value``, and the bin thresholds."""
    add_package_to_worker_path(df.sparkSession)
    binned = Binning.behind(forest.checked())
    binned_bc = df.sparkSession.sparkContext.broadcast(binned)
    edges = binned[0].edges[feature : feature + 1]
    thresholds = edges[edges < max_value].tolist()
    n_bins = len(thresholds) + 1

    def predict_batch_per_bin(vectors: pa.Array) -> pa.Array:
        binning, trees = binned_bc.value
        scores = sums_by_bin(trees, binning.bins_of(vectors), feature, n_bins)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype="int32") * n_bins, scores.ravel()
        )

    return F.arrow_udf(predict_batch_per_bin, "array<double>")(vector), thresholds


def _bin_index(value: Column, thresholds: Sequence[float]) -> Column:
    """Return the bin index of a value: the number of ascending ``thresholds`` strictly below it."""
    return (
        F.array_position(F.sort_array(F.array(value, *map(F.lit, thresholds))), value)
        - 1
    )
