"""Hyperparameters for a gradient-boosted model."""

from __future__ import annotations

import dataclasses
from typing import Any

from leadvalue.settings import Settings

SQUARED_LOSS = "squared"
ABSOLUTE = "absolute"
MEAN_VARIANCE_LOSS = "mean_variance"
LOSSES = (SQUARED_LOSS, ABSOLUTE, MEAN_VARIANCE_LOSS)


@dataclasses.dataclass(frozen=True)
class Recipe:
    """Training hyperparameters, all of which are recorded in the run log.

    Attributes:
        trees: Number of trees, unless early stopping ends training sooner.
        depth: Maximum tree depth, in splits from root to leaf.
        learning_rate: Fraction of the residual that each tree corrects. If the rates of all trees sum to less than 1,
            the first tree uses a rate of 1, so that even a very small model is useful.
        loss: ``squared`` predicts the mean and ``absolute`` the median. ``mean_variance`` predicts both the
            mean and the variance of the label.
        max_leaves: Maximum number of leaves per tree.
        min_gain: Minimum reduction in label variance required for a split.
        min_leaf_rows: Minimum number of training rows per leaf, estimated from the rows sampled for split selection.
        patience: Stop early after this many consecutive trees fail to reduce the validation error, and discard them.
            0 disables early stopping.
        block_rows: Approximate maximum number of training rows per block. A task holds a few blocks.
            Each tree's splits and leaf values are computed from all blocks.
        split_share: Fraction of the non-validation rows that each tree randomly samples for split selection.
        variance_depth: Maximum depth of the variance trees. Squared errors are much noisier than labels.
        variance_leaf_rows: ``min_leaf_rows`` for the variance trees.
        numeric_fill: Fill value for missing numeric features.
        mean_encoded: Categorical features whose names contain one of these substrings are target-encoded with the
            mean label per level, as are those with more than 31 levels. Trees split the remaining categorical
            features into any two subsets of their levels.
        one_hot: One-hot encode all categorical features instead.
    """

    trees: int = 500
    depth: int = 11
    learning_rate: float = 0.1
    loss: str = SQUARED_LOSS
    max_leaves: int | None = None
    min_gain: float = 0.0
    min_leaf_rows: int = 30
    patience: int = 10
    block_rows: int = 250_000
    split_share: float = 0.7
    variance_depth: int = 3
    variance_leaf_rows: int = 150
    numeric_fill: float = -99.0
    mean_encoded: tuple[str, ...] = (
        "zip",
        "city",
        "county",
        "fips",
        "state",
        "area_code",
    )
    one_hot: bool = False

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(
                f"Unknown loss '{self.loss}'; choose from {', '.join(LOSSES)}."
            )
        if (
            min(
                self.trees,
                self.depth,
                self.min_leaf_rows,
                self.block_rows,
                (self.max_leaves or 2) - 1,
            )
            < 1
        ):
            raise ValueError(
                "A model needs at least one tree, one split and one row per leaf."
            )
        for name in ("learning_rate", "split_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must lie in (0, 1], not {getattr(self, name)}."
                )

    def replace(self, **overrides: Any) -> Recipe:
        """Return a copy with the given parameters overridden. Unknown names raise ``ValueError``."""
        unknown = sorted(overrides.keys() - self.as_dict().keys())
        if unknown:
            raise ValueError(f"Unknown model parameters: {', '.join(unknown)}.")
        return dataclasses.replace(self, **overrides)

    def under(self, settings: Settings) -> Recipe:
        """Return a copy with the user's overrides from ``settings.model_params`` applied."""
        return self.replace(**settings.model_params)

    def as_dict(self) -> dict[str, Any]:
        """Return the parameters as a dictionary."""
        return dataclasses.asdict(self)
