"""General-purpose DataFrame operators.

All operators are designed for skewed data. They aggregate before shuffling, never process an entire group in
one task, and only collect results whose size is bounded by the schema or the number of partitions.
"""
