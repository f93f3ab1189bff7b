"""Train and test tables for the models."""
