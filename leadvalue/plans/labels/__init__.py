"""Real lifetime-value labels, and the training table that joins them to the features."""
