"""Structured Streaming jobs that update tables incrementally as files arrive.

They reuse the batch transformations, so batch and streaming produce the same rows. Late data is never
dropped, which rules out watermarks: state is retained for every key, in RocksDB.
"""
