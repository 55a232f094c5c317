"""Detect and redact credentials in text without a shuffle.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regular expression runs only at its keyword
matches, anchored at their start offsets. Each match must then pass the rule's length and checksum validation.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from spendsift.llm.batches import map_texts
from spendsift.llm.secret_rules import SECRET_RULES, SecretRule

MASK = "[REDACTED]"

# Keyword matching ignores case and maps every hexadecimal digit to "0", so a run of hex digits can be a keyword too.
_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(string.hexdigits.encode(), b"0" * 22))
)

_SPAN_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int32()),
    ("end", pa.int32()),
    ("value_start", pa.int32()),
]


class SecretMatch(NamedTuple):
    """A match from ``start`` to ``end`` (exclusive), in code points. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(
    spark: SparkSession, text: Column | str, rules: Sequence[SecretRule] = SECRET_RULES
) -> Column:
    """Scan each text in full and return an array of :class:`SecretMatch`, sorted by start offset, then rule order.

    Matches of one kind are leftmost and non-overlapping; a match that fails validation still consumes its span.
    Matches of different kinds may overlap. A null or empty text returns an empty array.
    """
    scanner = _Scanner(rules)

    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text) for text in texts.to_pylist()],
            pa.list_(pa.struct(_SPAN_FIELDS)),
        )

    return map_texts(
        spark,
        text,
        scan_texts,
        "array<struct<kind string, start int, end int, value_start int>>",
    )


def redact_secrets(
    spark: SparkSession,
    text: Column | str,
    rules: Sequence[SecretRule] = SECRET_RULES,
    mask: str = MASK,
) -> Column:
    """Replace the secrets in each text with ``mask``, returning null if the text is null or has no secrets.

    The variable name in an assignment is preserved, and overlapping secrets are replaced by a single mask.
    """
    scanner = _Scanner(rules)

    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_secrets(text, scanner.scan(text), mask)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return map_texts(spark, text, redact_texts, "string")


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        if not rules or not all(rule.keywords and all(rule.keywords) for rule in rules):
            raise ValueError("Give at least one rule, and every rule a keyword.")
        self.rules = tuple(rules)
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rules_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[_normalize_for_keywords(keyword)].add(rule_id)
        self.keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rules_by_keyword.items():
            self.keywords.add_word(keyword, (len(keyword), rule_ids))
        self.keywords.make_automaton()

    def scan(self, text: str) -> list[SecretMatch]:
        hits = self.keywords.iter(_normalize_for_keywords(text))
        candidates = sorted(
            (last + 1 - length, rule_id)
            for last, (length, rule_ids) in hits
            for rule_id in rule_ids
        )
        secrets = []
        last_match_ends = [0] * len(self.rules)
        for start, rule_id in candidates:
            if start < last_match_ends[rule_id] or not (
                match := self.patterns[rule_id].match(text, start)
            ):
                continue
            last_match_ends[rule_id] = match.end()
            rule = self.rules[rule_id]
            value_group = match.re.groupindex.get("value", 0)
            if len(match[value_group]) >= rule.min_length and rule.is_valid(
                match[value_group]
            ):
                secrets.append(
                    SecretMatch(rule.kind, start, match.end(), match.start(value_group))
                )
        return secrets


def _normalize_for_keywords(text: str) -> str:
    """Normalize ``text`` for keyword matching, emitting one character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


def _mask_secrets(text: str, secrets: list[SecretMatch], mask: str) -> str | None:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if secrets else None
