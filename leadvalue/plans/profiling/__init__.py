"""Data profiling jobs to run before modelling."""
