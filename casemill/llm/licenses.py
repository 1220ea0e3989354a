"""Detect license notices with ordered signature rules, in a single pass and without a shuffle.

A keyword prefilter selects the rules to evaluate for each text, so most texts need no regex matching at all.
Signatures overlap by design: "lesser general public license version 3" also matches two less specific names.
Overlapping detections are resolved by priority and containment.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.llm.batches import map_last_column
from casemill.llm.expressions import NON_ALPHANUMERIC, sanitize_text
from casemill.llm.license_rules import RULES, LicenseRule

_NON_ALPHANUMERIC_TO_SPACE = bytes.maketrans(
    NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC)
)
_DETECTION_TYPE = "struct<start: int, end: int, rule: int, label: string, confidence: double, suppressed: boolean>"


class Detection(NamedTuple):
    """A match of the rule at index ``rule``, spanning word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    rule: int
    label: str | None
    confidence: float
    suppressed: bool


class SignatureScanner:
    """Applies an ordered list of rules to one text at a time."""

    def __init__(self, rules: Sequence[LicenseRule] = RULES):
        self._rules = rules
        self._compiled: dict[int, re.Pattern] = {}
        self._woken_by = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._woken_by[keyword.encode()].append(rule_idx)
        self._keywords = frozenset(self._woken_by)

    def __call__(self, text: str) -> tuple[int, list[Detection]]:
        """Return the word count of ``text`` and its detections, sorted by position."""
        words = text.encode().lower().translate(_NON_ALPHANUMERIC_TO_SPACE).split()
        candidates = {
            idx
            for keyword in self._keywords.intersection(words)
            for idx in self._woken_by[keyword]
        }
        normalized = b" ".join([b"", *words, b""]) if candidates else b""
        raw_matches = [
            (*match.span(), idx)
            for idx in candidates
            for match in self._pattern(idx).finditer(normalized)
        ]
        if not raw_matches:
            return len(words), []
        matches = np.array(raw_matches)
        matches[:, :2] = np.searchsorted(
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")),
            matches[:, :2],
        )
        return len(words), sorted(self._resolve(matches.tolist()))

    def _pattern(self, rule_idx: int) -> re.Pattern:
        if rule_idx not in self._compiled:
            self._compiled[rule_idx] = re.compile(
                f" (?:{self._rules[rule_idx].pattern})(?= )".encode()
            )
        return self._compiled[rule_idx]

    def _resolve(self, matches: list[list[int]]) -> list[Detection]:
        """Resolve overlaps by priority, length and rule order. Only unsuppressed matches can suppress later ones."""
        matches.sort(
            key=lambda match: (
                -self._rules[match[2]].priority,
                match[0] - match[1],
                match[2],
            )
        )
        spans_by_word, detections = defaultdict(list), []
        for start, end, rule_idx in matches:
            rule = self._rules[rule_idx]
            overlaps = {
                span
                for word_idx in range(start, end)
                for span in spans_by_word.get(word_idx, ())
            }
            suppressed = any(
                priority > rule.priority or (lo <= start and end <= hi)
                for priority, lo, hi in overlaps
            )
            for word_idx in () if suppressed else range(start, end):
                spans_by_word[word_idx].append((rule.priority, start, end))
            detections.append(
                Detection(start, end, rule_idx, rule.label, rule.confidence, suppressed)
            )
        return detections


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_words``, ``detections``, ``labels`` and ``score`` for each input row.

    A :class:`Detection` is suppressed if it overlaps an unsuppressed detection of higher priority or is contained in
    any unsuppressed detection. ``labels`` holds the sorted, distinct labels of the unsuppressed detections, and
    ``score`` is their maximum confidence, or 0 if there are none. Words are delimited by ASCII punctuation, control
    characters and spaces, and are indexed from 0. Null text has no words. Ids may be null or duplicated.
    """
    texts_df = docs.select(id_column, sanitize_text(text_column).alias("_text"))
    scanned_df = map_last_column(
        texts_df,
        SignatureScanner(rules),
        f"n_words bigint, detections array<{_DETECTION_TYPE}>",
    )
    unsuppressed = F.filter(
        "detections",
        lambda detection: ~detection["suppressed"] & detection["label"].isNotNull(),
    )
    score = F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0))
    return scanned_df.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "score": score,
        }
    )
