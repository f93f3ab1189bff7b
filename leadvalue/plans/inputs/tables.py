"""Helpers for the common model input schema: keys, ``split``, features and the label."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.operators.columns import (
    find_columns_containing,
    drop_columns,
    select_columns,
)
from leadvalue.operators.splits import SPLIT, TEST, TRAIN, hash_split, filter_split
from leadvalue.plans.families import POST_SALE
from leadvalue.session import run_concurrently
from leadvalue.settings import Settings
from leadvalue.sources.schemas import LABEL

Saved = TypeVar("Saved")


def feature_names(df: DataFrame, key_cols: Sequence[str]) -> list[str]:
    """Return all column names except the keys, the split and the label."""
    return [name for name in df.columns if name not in {*key_cols, SPLIT, LABEL}]


def drop_unwanted(df: DataFrame, excluded_cols: Sequence[str]) -> DataFrame:
    """Drop ``excluded_cols``, which must exist, and all post-sale columns."""
    return drop_columns(df, [*excluded_cols, *find_columns_containing(df, POST_SALE)])


def to_model_input(
    df: DataFrame, key_col: str, excluded_cols: Sequence[str], settings: Settings
) -> DataFrame:
    """Filter to labelled rows, drop excluded and post-sale columns, and assign the train/test split."""
    if settings.label_fill is not None:
        df = df.fillna({LABEL: settings.label_fill})
    labelled_df = drop_unwanted(df, excluded_cols).filter(F.isnotnull(LABEL))
    labelled_df = labelled_df.withColumn(
        SPLIT, hash_split(F.col(key_col), settings.test_share, settings.seed)
    )
    return select_columns(
        labelled_df, [key_col, SPLIT, *feature_names(labelled_df, [key_col]), LABEL]
    )


def save_splits(
    save_fn: Callable[[str, DataFrame], Saved], name: str, df: DataFrame
) -> list[Saved]:
    """Save the splits of ``df`` as ``<name>_train`` and ``<name>_test`` using the workspace method ``save_fn``."""
    tasks = [
        functools.partial(
            save_fn, f"{name}_{split}", filter_split(df, split).drop(SPLIT)
        )
        for split in (TRAIN, TEST)
    ]
    return run_concurrently(df.sparkSession, tasks)


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union separately stored train and test sets into one DataFrame with a ``split`` column."""
    return train_df.withColumn(SPLIT, F.lit(TRAIN)).unionByName(
        test_df.withColumn(SPLIT, F.lit(TEST))
    )
