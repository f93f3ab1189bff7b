"""Detect licences by matching the sentences of their notices (German, Manabe and Inoue 2010).

Each text is split into sentences, each sentence is normalised and mapped to the ids of the known patterns it contains,
and the id sequence is matched against ordered rules. Everything runs as column expressions in a single scan.
"""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.columns import doc_id
from leadvalue.llm.license_rules import (
    LEGAL_KEYWORDS,
    NOTICE_KEYWORDS,
    PREAMBLE,
    RULES,
    SENTENCES,
    USAGE_CATEGORIES,
    LicenseRule,
)

UNKNOWN_SENTENCE = "unknown"
ORDINARY_TEXT = "text"

_COMMENT_MARKS_AND_BULLETS = r"(?m)^[ \t/*#;%!<>-]*+(?:\(?(?:\d|[a-z])[.)][ \t])?"
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\binc\.)(?<!\bltd\.)[\"')]*\s|\n\s*\n"
_NORMALISATIONS = (
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(?:\b|(?<=gpl))(?:version|v)[.\s]*+(?=\d)", " "),
    (r"(?<=\d)\.0\b|(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
)
_NOT_NEGATED = "(?<! not)(?<! not be)(?<! never)(?<! no longer)(?<!n t)"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect licence notices anywhere in the text of each row.

    Negated sentences ("not licensed under ...") do not match. Null and empty texts are ``unmarked``,
    and rows are not deduplicated.

    Returns:
        ``doc_id``; ``licenses``, sorted; ``usage``, the most restrictive of their ``USAGE_CATEGORIES``, or ``unknown``
        if legal sentences match no rule; and ``sentence_ids``, the legal sentences in text order, as evidence.
    """
    texts = docs.select(
        doc_id(), F.lower(F.col("text").cast("string")).alias("lowered")
    )
    lowered = F.col("lowered")
    raw_sentences = F.split(
        F.regexp_replace(lowered, _COMMENT_MARKS_AND_BULLETS, ""), _SENTENCE_END
    )
    normalised = F.filter(
        F.transform(raw_sentences, _normalise),
        lambda sentence: sentence.rlike(r"\p{L}"),
    )
    sentence_ids = F.flatten(
        F.transform(normalised, lambda sentence: _match_sentences(sentence, sentences))
    )
    id_sequence = F.when(
        _contains_any(lowered, NOTICE_KEYWORDS), sentence_ids
    ).otherwise(F.array())
    # Wrap each step in explode(array(...)) so it is evaluated once, however often the next step references it.
    with_ids = texts.select("doc_id", F.explode(F.array(id_sequence)).alias("ids"))
    matched = with_ids.select(
        "doc_id",
        F.array_remove("ids", ORDINARY_TEXT).alias("sentence_ids"),
        F.explode(F.array(_match_rules(F.col("ids"), rules))).alias("found"),
    )
    fallback_usage = F.when(F.size("sentence_ids") > 0, "unknown").otherwise("unmarked")
    usage = F.coalesce(
        F.get(F.lit(list(USAGE_CATEGORIES)), F.array_max("found.strictness")),
        fallback_usage,
    )
    licenses = F.array_sort(F.array_distinct("found.license"))
    return matched.select(
        "doc_id", licenses.alias("licenses"), usage.alias("usage"), "sentence_ids"
    )


def _contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return functools.reduce(operator.or_, map(text.contains, substrings))


def _normalise(sentence: Column) -> Column:
    """Normalise a lower-case sentence to space-separated words, with a leading and a trailing space."""
    for pattern, replacement in _NORMALISATIONS:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.concat(F.lit(" "), F.trim(sentence), F.lit(" "))


def _match_sentences(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of the patterns found in a sentence, in text order. Several can match if lines lack full stops."""
    matches = [
        F.struct(
            F.regexp_instr(sentence, F.lit(f"{_NOT_NEGATED} {pattern} ")).alias(
                "place"
            ),
            F.lit(name).alias("id"),
        )
        for name, pattern in patterns.items()
    ]
    matched_ids = F.array_sort(
        F.filter(F.array(*matches), lambda entry: entry["place"] > 0)
    )["id"]
    fallback_ids = F.array(
        F.when(_contains_any(sentence, LEGAL_KEYWORDS), UNKNOWN_SENTENCE).otherwise(
            ORDINARY_TEXT
        )
    )
    has_keyword = _contains_any(sentence, [*NOTICE_KEYWORDS, "software"])
    candidates = F.array(
        F.when(has_keyword, matched_ids).otherwise(F.array()), fallback_ids
    )
    return F.filter(candidates, lambda ids: F.size(ids) > 0)[0]


def _match_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the licence and strictness of each rule match.

    The id sequence is encoded as ``<a><b>``, and each match is replaced with its rule's index as ``#index#``.
    """
    encoded = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    for index, rule in enumerate(rules):
        encoded = F.regexp_replace(
            encoded,
            f"(?:{_build_rule_pattern(PREAMBLE)})?{_build_rule_pattern(rule.sentences)}",
            f"#{index}#",
        )
    rule_indices = F.when(
        F.size(ids) > 0, F.regexp_extract_all(encoded, F.lit(r"#(\d+)#"))
    ).otherwise(F.array())
    rule_lookup = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(USAGE_CATEGORIES.index(rule.usage)).alias("strictness"),
            )
            for rule in rules
        )
    )
    return F.transform(rule_indices, lambda rule_idx: rule_lookup[rule_idx.cast("int")])


def _build_rule_pattern(sentences: str) -> str:
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in sentences.split()
    )
