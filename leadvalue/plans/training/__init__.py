"""Training jobs: individual models, hyperparameter search and model comparison."""
