"""Tests for reading and writing large files, such as serialized tree ensembles."""

from __future__ import annotations

import random
import tracemalloc

from leadvalue import storage


def test_large_file_round_trip_has_bounded_peak_memory(spark, tmp_path):
    content = random.Random(0).randbytes(3 * 2**20 + 5)
    path = str(tmp_path / "trees")
    tracemalloc.start()
    storage.write_bytes(spark, path, content)
    _, peak_after_write = tracemalloc.get_traced_memory()
    actual = storage.read_bytes(spark, path)
    _, peak_after_read = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == content
    assert peak_after_write < len(content) and peak_after_read < 3 * len(content)
