"""Fit, score, evaluate and explain gradient-boosted regression trees with MLlib."""
