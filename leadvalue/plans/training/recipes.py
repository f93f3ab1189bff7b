"""Hyperparameter configurations for each model."""

from leadvalue.models.recipe import ABSOLUTE, MEAN_VARIANCE_LOSS, Recipe

BLENDED = Recipe(trees=500, depth=11, learning_rate=0.1)
BLENDED_WITH_VARIANCE = Recipe(
    trees=540, depth=12, learning_rate=0.01, loss=MEAN_VARIANCE_LOSS
)
BLENDED_CURVE = Recipe(trees=10, depth=12, learning_rate=0.6, patience=0)
REAL = Recipe(trees=500, depth=12, learning_rate=0.01, loss=MEAN_VARIANCE_LOSS)
ABSOLUTE_LOSS = Recipe(trees=500, depth=12, learning_rate=0.02, loss=ABSOLUTE)
NUMERIC = Recipe(trees=100, depth=10, learning_rate=0.1, numeric_fill=0.0)
LEAF_LIMITED = Recipe(
    trees=100, depth=10, learning_rate=0.01, max_leaves=64, numeric_fill=0.0
)
ONE_HOT = Recipe(trees=100, depth=6, learning_rate=0.3, one_hot=True)
COMPACT = Recipe(trees=1000, depth=3, learning_rate=0.2, loss=MEAN_VARIANCE_LOSS)
LEADS = Recipe(trees=500, depth=12, learning_rate=0.01)
SALES = Recipe(trees=540, depth=12, learning_rate=0.01, loss=MEAN_VARIANCE_LOSS)

# Base configurations for training on a prepared table.
RECIPES = {
    "blended": BLENDED,
    "mean_variance": REAL,
    "absolute_loss": ABSOLUTE_LOSS,
    "numeric": NUMERIC,
    "leaf_limited": LEAF_LIMITED,
    "one_hot": ONE_HOT,
}
