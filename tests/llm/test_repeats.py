from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from leadvalue.llm.repeats import find_repeats, remove_repeats
from tests.helpers import rows_of
from tests.helpers import executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_random_text


def find_repeats_brute_force(records, length: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    window_counts = Counter(
        text[i : i + length] for _, text in texts for i in range(len(text) - length + 1)
    )
    results = Counter()
    for doc_id, text in texts:
        keep_mask = [True] * len(text)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                keep_mask[i : i + length] = [False] * length
        n_spans = sum(not is_kept for is_kept, _ in itertools.groupby(keep_mask))
        results[
            doc_id, len(text), n_spans, bytes(itertools.compress(text, keep_mask))
        ] += 1
    return results


def build_edge_cases(length: int) -> list[tuple]:
    rng = random.Random(length)

    def random_string(size: int, alphabet: str = "abcdefgh ") -> str:
        return "".join(rng.choices(alphabet, k=size))

    texts = (
        [random_string(length - 1)] * 2
        + [random_string(length)] * 2
        + [generate_random_text(rng, 200)] * 3
    )
    for size in [*range(length - 2, length + 3), 2 * length] * 4:
        passage = random_string(size)
        texts += [
            f"{random_string(rng.randint(0, length))}<{passage}>",
            f"[{passage}]{random_string(rng.randint(0, length))}",
        ]
    frequent_passage = random_string(2 * length)
    for _ in range(150):
        substring = frequent_passage[
            rng.randint(0, length // 8) : rng.randint(length - 5, length + length // 4)
        ]
        texts.append(
            random_string(length // 2, "ab")
            + substring
            + random_string(length // 2, "ab")
        )
    for period in (1, 2, 3, 7, length // 4, length // 2, length):
        for size in (length, length + period - 1, length + period, 3 * length):
            texts.append(
                random_string(9)
                + (random_string(period, "ijklmnopqrstuvwxyz") * size)[:size]
                + random_string(rng.randint(0, 30))
            )
    original = generate_random_text(rng, 600)
    texts += [
        "".join("#" if rng.random() < 0.7 / length else char for char in original)
        for _ in range(6)
    ]
    texts += [
        random_string(3000, "ab"),
        generate_random_text(rng, 20_000) + original[:length],
        "z" * 100_000,
        "z" * length,
    ]
    return [*enumerate(texts), (4, texts[4]), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("length", [16, 50, 400])
def test_spans_match_brute_force(spark, length, monkeypatch):
    monkeypatch.setattr("leadvalue.llm.flanks._MOST_WINDOWS_TOGETHER", 4 * length)
    records = build_edge_cases(length)
    rows = find_repeats(create_documents(spark, records), length).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in rows
    )
    assert actual == find_repeats_brute_force(records, length)


def test_removal_by_words_or_bytes_matches_brute_force(spark):
    def iter_windows(text: bytes):
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        yield from (
            ("words", first[0], last[1])
            for first, last in zip(word_spans, word_spans[3:])
        )
        yield from (("bytes", i, i + 50) for i in range(len(text) - 49))

    records = build_edge_cases(50)
    expected = Counter()
    texts = [(text or "").encode() for _, text in records]
    window_counts = Counter(
        (unit, text[start:stop])
        for text in texts
        for unit, start, stop in iter_windows(text)
    )
    for (doc_id, original), text in zip(records, texts):
        repeats = (
            range(start, stop)
            for unit, start, stop in iter_windows(text)
            if window_counts[unit, text[start:stop]] > 1
        )
        removed_offsets = set(itertools.chain.from_iterable(repeats))
        runs = itertools.groupby(range(len(text)), removed_offsets.__contains__)
        remaining_text = "".join(
            bytes(text[i] for i in run).decode(errors="ignore")
            for is_removed, run in runs
            if not is_removed
        )
        if remaining_text or not removed_offsets:
            expected[doc_id, remaining_text or original] += 1
    rows = remove_repeats(create_documents(spark, records), 50, min_words=4).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == expected


def test_removal_preserves_valid_utf8_and_schema(spark):
    passage = "the same long passage, word for word"
    # "é" and "è" share their first byte, so the repeat ends inside a character.
    records = [
        (1, f"a{passage}é1"),
        (2, f"b{passage}è2"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "ok"),
    ]
    docs = create_documents(spark, records, "doc_id long, text string, n_chars long")
    deduped_df = remove_repeats(docs, 20)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(1, "a1", 2), (2, "b2", 2), (4, None, None), (5, "", 0), (6, "ok", 2)]
    assert rows_of(deduped_df.select("doc_id", "text", "n_chars")) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(create_documents(spark, [])).collect() == []


def test_removal_evaluates_python_udf_once(spark):
    shared_passage = "a passage that both texts hold"
    deduped_df = remove_repeats(
        create_documents(
            spark, [(1, shared_passage), (2, f"{shared_passage}, and more")]
        ),
        16,
    )
    assert (
        executed_plan(deduped_df).split("Initial Plan")[0].count("ArrowEvalPython") == 1
    )
    assert [(row.doc_id, row.text) for row in deduped_df.collect()] == [
        (2, ", and more")
    ]
