"""Encode feature columns as vectors for tree models.

Encoding has two steps. ``look_up`` joins the fitted lookup tables and produces a few compact columns
suitable for persisting. ``assemble`` builds each row's feature vector from those columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from leadvalue.functions.numbers import parse_decimal
from leadvalue.functions.text import MISSING_TEXT, SPELLED_AS_NUMBER, zip_from_number
from leadvalue.models.splits import BINS
from leadvalue.models.vectors import to_matrix
from leadvalue.operators.columns import (
    categorical_columns,
    column,
    numeric_columns,
    quote,
    select_columns,
    string_array_sql,
)
from leadvalue.operators.encoding import Levels, TargetEncoding

VECTOR = "_vector"

_NUMBERS = "_numbers"
_CATEGORIES = "_categories"
_OUT_OF_FOLD_CATEGORIES = "_out_of_fold_categories"


@dataclass(frozen=True)
class Signature:
    """A model's input schema, sorted by column name, and its imputation settings.

    Categorical columns tagged ``SPELLED_AS_NUMBER`` during training are normalized the same way during scoring.
    """

    schema: StructType
    categorical: Sequence[str]
    numeric_fill: float

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        feature_cols: Sequence[str],
        force_categorical: Sequence[str],
        numeric_fill: float,
    ) -> Signature:
        """Infer the signature, treating names that contain a ``force_categorical`` substring as categorical."""
        features_df = select_columns(rows, sorted(feature_cols))
        categorical_cols = categorical_columns(features_df, force_categorical)
        unsupported_cols = sorted(
            set(feature_cols) - {*categorical_cols, *numeric_columns(features_df)}
        )
        if unsupported_cols:
            raise ValueError(
                f"Features must be numbers, text or booleans, unlike {', '.join(unsupported_cols)}."
            )
        if not feature_cols:
            raise ValueError("A model needs at least one feature.")
        field_metadata = (
            {SPELLED_AS_NUMBER: True} if SPELLED_AS_NUMBER in field.metadata else {}
            for field in features_df.schema
        )
        fields = [
            StructField(field.name, field.dataType, True, metadata)
            for field, metadata in zip(features_df.schema, field_metadata)
        ]
        return cls(StructType(fields), categorical_cols, numeric_fill)

    @property
    def numeric(self) -> list[str]:
        """The names of the non-categorical features."""
        return [name for name in self.schema.names if name not in self.categorical]

    @property
    def slots(self) -> list[str]:
        """Temporary column names for the categorical features, so scoring leaves the input columns unchanged."""
        return [f"_category_{index}" for index in range(len(self.categorical))]

    def check(self, rows: DataFrame) -> None:
        """Validate that every feature is present with the expected type, ignoring column order and extra columns."""
        actual_types = dict(rows.dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise ValueError(
                f"The input does not fit the model: {'; '.join(mismatches)}."
            )

    def pack(
        self, rows: DataFrame, keep: Sequence[str], fill_categories: bool
    ) -> DataFrame:
        """Validate the input and select ``keep``, an array of imputed numeric features, and categoricals as strings.

        Imputing with a single lambda instead of one expression per feature keeps the generated code small
        enough for the JVM to compile.
        """
        self.check(rows)
        impute_sql = f"value -> IF(abs(value) < double('inf'), value, {float(self.numeric_fill)!r}D)"
        return rows.select(
            *map(quote, keep),
            F.expr(
                f"transform({_double_array_sql(map(quote, self.numeric))}, {impute_sql}) AS {_NUMBERS}"
            ),
            *(
                self.level(name, fill_categories).alias(temp_col)
                for name, temp_col in zip(self.categorical, self.slots)
            ),
        )

    def level(self, name: str, fill_nulls: bool = True) -> Column:
        """Cast a categorical feature to string, applying the same normalization as in training."""
        text = column(name).cast("string")
        if SPELLED_AS_NUMBER in self.schema[name].metadata:
            text = zip_from_number(parse_decimal(text))
        return F.coalesce(text, F.lit(MISSING_TEXT)) if fill_nulls else text


@dataclass(frozen=True)
class CategoryEncoder:
    """Encodes each feature as one vector element, with numeric features before categorical ones.

    Categorical features with fewer than ``BINS`` levels are index-encoded, and trees can split on any subset of levels.
    Higher-cardinality features, and any listed in the training config, are target-encoded with a smoothed mean. As a
    result, no level seen in training has to share code 0 with unseen levels.

    Attributes:
        vocabularies: The levels of each index-encoded feature, keyed by temporary column name.
        targets: The mean label per level, or None if no feature is target-encoded.
    """

    signature: Signature
    vocabularies: Mapping[str, Sequence[str]]
    targets: TargetEncoding | None

    @classmethod
    def fit(
        cls,
        signature: Signature,
        rows: DataFrame,
        label_col: str,
        fold_col: str,
        force_target_encoding: Sequence[str],
    ) -> CategoryEncoder:
        """Fit the encoder on training rows whose ``label_col`` is already standardized."""
        if not signature.categorical:
            return cls(signature, {}, None)
        packed_df = signature.pack(rows, [label_col, fold_col], fill_categories=True)
        target_encoding = TargetEncoding.fit(
            packed_df, signature.slots, label_col, fold_col
        )
        col_pairs = zip(signature.categorical, signature.slots)
        candidate_cols = (
            temp_col
            for name, temp_col in col_pairs
            if not any(substring in name.lower() for substring in force_target_encoding)
        )
        indexed_cols = [
            temp_col
            for temp_col in candidate_cols
            if target_encoding.sizes[temp_col] < BINS
        ]
        return cls(
            signature,
            target_encoding.commonest_levels(indexed_cols, BINS - 1),
            target_encoding if indexed_cols != signature.slots else None,
        )

    @property
    def table(self) -> DataFrame | None:
        """The fitted lookup table, whose size grows with the data."""
        return self.targets and self.targets.table

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return len(self.signature.schema)

    @property
    def coded_elements(self) -> list[int]:
        """The vector positions of the index-encoded features."""
        return [
            len(self.signature.numeric) + self.signature.slots.index(temp_col)
            for temp_col in self.vocabularies
        ]

    def element_names(self, indices: Sequence[int]) -> list[str]:
        """Return the feature names for the given vector indices."""
        names = [*self.signature.numeric, *self.signature.categorical]
        return [names[index] for index in indices]

    def element_values(self, indices: Sequence[int]) -> Column:
        """Return the vector elements at the given indices as an array column."""
        return F.expr(
            f"transform(array({', '.join(map(str, indices))}), index -> {VECTOR}[index])"
        )

    def look_up(
        self, rows: DataFrame, keep: Sequence[str], fold_col: str | None = None
    ) -> DataFrame:
        """Return the ``keep`` columns and encoded features, plus out-of-fold encodings if ``fold_col`` names a kept column."""
        packed_df = self.signature.pack(rows, keep, fill_categories=True)
        if self.targets:
            packed_df = self.targets.look_up(packed_df, skip=list(self.vocabularies))
        fold_by_output = (
            {_CATEGORIES: None, _OUT_OF_FOLD_CATEGORIES: fold_col}
            if fold_col
            else {_CATEGORIES: None}
        )
        array_exprs = (
            f"{_double_array_sql(self._elements(holdout_fold))} AS {name}"
            for name, holdout_fold in fold_by_output.items()
        )
        return packed_df.selectExpr(*map(quote, keep), _NUMBERS, *array_exprs)

    def substitute(self, encoded_df: DataFrame, name: str) -> DataFrame:
        """Re-encode one categorical feature in the output of ``look_up``, using the values in column ``name``."""
        position = self.signature.categorical.index(name)
        temp_col = self.signature.slots[position]
        df = encoded_df.withColumn(temp_col, self.signature.level(name))
        if temp_col not in self.vocabularies:
            df = self.targets.look_up(
                df,
                skip=[
                    other_col
                    for other_col in self.signature.slots
                    if other_col != temp_col
                ],
            )
        element_exprs = (
            sql if index == position else f"{_CATEGORIES}[{index}]"
            for index, sql in enumerate(self._elements(None))
        )
        return select_columns(
            df.withColumn(_CATEGORIES, F.expr(_double_array_sql(element_exprs))),
            encoded_df.columns,
        )

    def assemble(self, encoded_df: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Replace the columns added by ``look_up`` with the vector. Train with ``out_of_fold`` to avoid target leakage."""
        return encoded_df.withColumn(VECTOR, self.vector(out_of_fold)).drop(
            _NUMBERS, _CATEGORIES, _OUT_OF_FOLD_CATEGORIES
        )

    def vector(self, out_of_fold: bool = False) -> Column:
        """Build the feature vector expression from the columns added by ``look_up``."""
        return F.concat(
            _NUMBERS, _OUT_OF_FOLD_CATEGORIES if out_of_fold else _CATEGORIES
        )

    def category(self, name: str) -> tuple[int, Column, float]:
        """Return a categorical feature's vector index, its encoded value from ``look_up``, and that value's upper bound."""
        position = self.signature.categorical.index(name)
        levels = self.vocabularies.get(self.signature.slots[position])
        upper_bound = np.inf if levels is None else len(levels)
        return (
            len(self.signature.numeric) + position,
            F.col(_CATEGORIES)[position],
            upper_bound,
        )

    def state(self) -> dict[str, Any]:
        """Return the fitted state, excluding ``table``, as a JSON-serializable dict."""
        target_state = self.targets and {
            name: value for name, value in vars(self.targets).items() if name != "table"
        }
        return {"vocabularies": self.vocabularies, "targets": target_state}

    @classmethod
    def restore(
        cls, signature: Signature, state: Mapping[str, Any], lookup_df: DataFrame | None
    ) -> CategoryEncoder:
        """Restore an encoder from its saved state and lookup table."""
        return cls(
            signature,
            state["vocabularies"],
            state["targets"] and TargetEncoding(lookup_df, **state["targets"]),
        )

    def _elements(self, fold_col: str | None) -> Iterable[str]:
        for temp_col in self.signature.slots:
            if temp_col in self.vocabularies:
                yield f"array_position({string_array_sql(self.vocabularies[temp_col])}, {temp_col})"
            else:
                # Quantize to millionths to remove floating-point summation noise, which depends on row order.
                yield f"rint(1e6 * {self.targets.encoded(temp_col, fold_col, shared_prior=True)})"


@dataclass(frozen=True)
class IndicatorEncoder:
    """Builds a sparse vector of numeric features followed by one-hot encoded categorical features.

    Nulls and levels not seen in training are encoded as all zeros.
    """

    signature: Signature
    levels: Levels
    coded_elements = ()

    @classmethod
    def fit(cls, signature: Signature, rows: DataFrame) -> IndicatorEncoder:
        """Fit the encoder on training rows."""
        return cls(
            signature,
            Levels.fit(
                signature.pack(rows, [], fill_categories=False), signature.slots
            ),
        )

    @property
    def table(self) -> DataFrame:
        """The fitted lookup table, whose size grows with the data."""
        return self.levels.table

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return len(self.signature.numeric) + sum(self.levels.sizes.values())

    def element_names(self, indices: Sequence[int]) -> list[str]:
        """Return the feature names for the given vector indices. One-hot features are named ``<column>_<level>``."""
        names = dict(enumerate(self.signature.numeric))
        indicators_df = self.table.select(
            (F.col("index") + len(names)).alias("element"), "position", "level"
        )
        for element, position, level in indicators_df.filter(
            F.col("element").isin(list(indices))
        ).collect():
            names[element] = f"{self.signature.categorical[position]}_{level}"
        return [names[index] for index in indices]

    def element_values(self, indices: Sequence[int]) -> Column:
        """Return the vector elements at the given indices as an array column."""

        def select_elements(vectors: pa.Array) -> pa.Array:
            offsets = np.arange(len(vectors) + 1, dtype="int32") * len(indices)
            return pa.ListArray.from_arrays(
                offsets, to_matrix(vectors).take(indices, axis=1).ravel()
            )

        return F.arrow_udf(select_elements, "array<double>")(VECTOR)

    def look_up(
        self, rows: DataFrame, keep: Sequence[str], fold_col: str | None = None
    ) -> DataFrame:
        """Return the ``keep`` columns and encoded features. One-hot encoding uses no labels, so ``fold_col`` is ignored."""
        cardinalities = {
            temp_col: size for temp_col, size in self.levels.sizes.items() if size
        }
        code_cols, one_hot_cols = (
            [f"{temp_col}_{suffix}" for temp_col in cardinalities]
            for suffix in ("code", "indicators")
        )
        encoded_df = self.levels.add_codes(
            self.signature.pack(rows, keep, fill_categories=False)
        ).select(
            *map(quote, keep),
            _as_vector(F.col(_NUMBERS), _NUMBERS, len(self.signature.numeric)),
            *(
                _as_nominal(code_col, size + 1)
                for code_col, size in zip(code_cols, cardinalities.values())
            ),
        )
        if cardinalities:
            # The last code represents null and unseen values; dropping it encodes them as all zeros.
            encoded_df = (
                OneHotEncoder(
                    inputCols=code_cols, outputCols=one_hot_cols, dropLast=True
                )
                .fit(encoded_df)
                .transform(encoded_df)
            )
        assembler = VectorAssembler(
            inputCols=[_NUMBERS, *one_hot_cols], outputCol=VECTOR
        )
        return assembler.transform(encoded_df).drop(_NUMBERS, *code_cols, *one_hot_cols)

    def assemble(self, encoded_df: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Convert the MLlib vector from ``look_up`` to a plain struct in sparse format, with few or no explicit zeros."""
        vector = F.unwrap_udt(VECTOR)
        size = F.lit(self.width)
        # MLlib stores vectors with few zeros in dense format, which has no indices.
        indices = F.coalesce(vector["indices"], F.sequence(F.lit(0), size - 1))
        fields = (
            size.alias("size"),
            indices.alias("indices"),
            vector["values"].alias("values"),
        )
        return encoded_df.withColumn(VECTOR, F.struct(*fields))

    def state(self) -> dict[str, Any]:
        """Return the fitted state, excluding ``table``, as a JSON-serializable dict."""
        return {"sizes": self.levels.sizes}

    @classmethod
    def restore(
        cls, signature: Signature, state: Mapping[str, Any], lookup_df: DataFrame
    ) -> IndicatorEncoder:
        """Restore an encoder from its saved state and lookup table."""
        return cls(signature, Levels(lookup_df, state["sizes"]))


Encoder = CategoryEncoder | IndicatorEncoder


def _double_array_sql(expressions: Iterable[str]) -> str:
    return f"CAST(array({', '.join(f'double({expression})' for expression in expressions)}) AS ARRAY<DOUBLE>)"


def _as_nominal(name: str, n_codes: int) -> Column:
    """Attach nominal attribute metadata to a column of category codes, as MLlib's indexers do."""
    return (
        F.col(name)
        .cast("double")
        .alias(name, metadata={"ml_attr": {"type": "nominal", "num_vals": n_codes}})
    )


def _as_vector(values: Column, name: str, size: int) -> Column:
    """Convert an array to a vector with size metadata, so MLlib does not need to read a row to infer it."""
    return array_to_vector(values).alias(
        name, metadata={"ml_attr": {"num_attrs": size}}
    )
