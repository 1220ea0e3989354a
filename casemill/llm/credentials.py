"""Detect credentials and distinguish likely live ones from examples by their number of distinct owners in the corpus.

A key shared by hundreds of unrelated owners was copied from documentation; a key with a single owner is probably
real. The scan emits only hashes of the values, so it never shuffles or persists a plaintext secret.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.batches import map_last_column
from casemill.llm.expressions import replace_spans, sanitize_text
from casemill.llm.tables import row_key, stored, join_findings
from casemill.operators.joins import lookup_join

EXAMPLE = "example"
SHARED = "shared"
WEAK = "weak"
LIVE = "live"


class Detector(NamedTuple):
    """Detection rule for one kind of credential.

    The value is the pattern's last capture group, or the whole match, and must have at least ``min_length`` characters.
    ``hints`` is a case-insensitive prefilter: if set, the pattern only runs on texts containing at least one of them.
    """

    kind: str
    pattern: str
    hints: tuple[bytes, ...] = ()
    min_length: int = 1


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        (b"passw", b"secret", b"token", b"apikey", b"api_key"),
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", (b"akia",), 20),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector(
        "forge",
        r"\b(?:gh[pos]_|github_pat_|glpat-)[\w-]{20,}",
        (b"ghp_", b"gho_", b"ghs_", b"_pat_", b"glpat-"),
    ),
    Detector("chat", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", (b"xox",)),
    Detector("payment", r"\b[sr]k_live_[A-Za-z0-9]{16,}", (b"k_live_",)),
    Detector("cloud", r"\bAIza[\w-]{35}", (b"aiza",)),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", (b".eyj",)),
    Detector(
        "bearer",
        r"(?i)\bauthorization: *(?:bearer|basic) +([\w.~+/=-]{16,})",
        (b"authorization:",),
    ),
    Detector("url", r"://[^\s:/@]+:([^\s:/@]{3,})@", (b"://",)),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\sA-Za-z0-9+/=]{32,})-----END",
        (b"private key-----",),
    ),
)

_CANDIDATES_SCHEMA = (
    "found array<struct<start: int, rank: int, end: int, kind: string, digest: binary, entropy: double, "
    "match_start: int>>"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns and the thresholds used to classify a detected value.

    A value is an ``example`` if it appears under at least ``example_owners`` owners and ``example_repositories``
    repositories. Otherwise it is ``weak`` if below ``min_entropy`` bits per character, ``shared`` if it has multiple
    owners, or else ``live``. Null owners count as one owner, and an owner's null repositories as one repository.
    """

    owner_column: str = "source"
    repository_column: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10
    min_entropy: float = 3.0

    def verdict(self) -> Column:
        """Return an expression that classifies a value by its ``owners``, ``repositories`` and ``entropy``."""
        is_example = (F.col("owners") >= self.example_owners) & (
            F.col("repositories") >= self.example_repositories
        )
        is_weak = F.col("entropy") < self.min_entropy
        return (
            F.when(is_example, EXAMPLE)
            .when(is_weak, WEAK)
            .when(F.col("owners") > 1, SHARED)
            .otherwise(LIVE)
        )


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and detected ``secrets`` for every row, sorted by start offset and then ``DETECTORS`` order.

    Each secret has the ``start`` and exclusive ``end`` of its value in code points, its ``kind``, the number of
    ``owners`` and ``repositories`` containing the value across ``docs``, its ``verdict``, and ``match_start``, the
    offset of the full match including any prefix such as a variable name. Matches of the same kind are leftmost and
    non-overlapping; different kinds may overlap. Null text has no secrets. Each row is scanned on its own text, even
    if its id is null or duplicated, and duplicate rows do not inflate the owner or repository counts.
    """
    scanned = _scan_candidates(docs, ownership, id_column, text_column)
    joined = scanned.select("key").join(
        _classify_secrets_by_key(scanned, ownership), "key", "left"
    )
    return joined.select(
        F.col("key.id").alias(id_column),
        F.coalesce("secrets", F.array()).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Redact every value that :func:`scan_secrets` detects in ``docs``, except examples. Null text stays null."""
    classified = _classify_secrets_by_key(
        _scan_candidates(docs, ownership, id_column, text_column), ownership
    )
    spans = classified.select(
        "key",
        F.filter("secrets", lambda secret: secret["verdict"] != EXAMPLE).alias("spans"),
    )
    joined = join_findings(docs, row_key(id_column, text_column), spans)
    redacted = replace_spans(F.col("row")[text_column], F.col("spans"), replacement)
    return joined.select(
        F.inline(F.array(F.col("row").withField(text_column, redacted)))
    )


def _scan_candidates(
    docs: DataFrame, ownership: OwnershipConfig, id_column: str, text_column: str
) -> DataFrame:
    patterns = [re.compile(detector.pattern, re.ASCII) for detector in DETECTORS]

    def find_candidates(text: str) -> tuple:
        candidates, lowercased = [], text.encode().lower()
        for rank, (detector, pattern) in enumerate(zip(DETECTORS, patterns)):
            if detector.hints and not any(
                hint in lowercased for hint in detector.hints
            ):
                continue
            for match in pattern.finditer(text):
                value, (start, end) = match[pattern.groups], match.span(pattern.groups)
                if len(value) >= detector.min_length:
                    digest = hashlib.sha256(value.encode()).digest()
                    candidates.append(
                        (
                            start,
                            rank,
                            end,
                            detector.kind,
                            digest,
                            _entropy(value),
                            match.start(),
                        )
                    )
        return (candidates,)

    columns = [
        row_key(id_column, text_column),
        ownership.owner_column,
        ownership.repository_column,
    ]
    texts = docs.select(*columns, sanitize_text(text_column)).toDF(
        "key", "owner", "repository", "text"
    )
    return stored(map_last_column(texts, find_candidates, _CANDIDATES_SCHEMA))


def _classify_secrets_by_key(
    scanned: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    candidates = scanned.select("key", "owner", "repository", F.inline("found"))
    # Each step partially aggregates before its shuffle, so a very common value does not cause skew.
    by_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    digest_counts = by_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )
    with_counts = lookup_join(
        candidates.drop("owner", "repository").distinct(), digest_counts, "digest"
    )
    verdict = ownership.verdict().alias("verdict")
    secret = F.struct(
        "start", "end", "kind", "owners", "repositories", verdict, "match_start"
    )
    sorted_secrets = F.sort_array(
        F.collect_list(F.struct("start", "rank", secret.alias("secret")))
    )
    return stored(
        with_counts.groupBy("key").agg(sorted_secrets["secret"].alias("secrets"))
    )


def _entropy(value: str) -> float:
    return sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )
