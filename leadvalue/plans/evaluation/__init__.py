"""Model evaluation: baselines for comparison, and lift and calibration reports."""
