"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

DOCS_SCHEMA = "doc_id bigint, text string"

# Null, empty and whitespace-only text, non-ASCII whitespace, mixed-case non-ASCII letters, and repetitive text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "non\u00a0breaking\u2003and\u0085other\x1cspaces \x00nul",
    "ÉCOLE École école ΟΔΟΣ İstanbul \u212a 😀 漢字、かな。",
    "la " * 300,
    "x" * 5000,
]

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(seed, length):
    """Generate deterministic random words whose shingles do not overlap with those of other seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghß", k=rng.randint(2, 19))) for _ in range(length)
    ]


def replace_words(words, positions, prefix="changed"):
    """Return a copy of ``words`` with the words at the given positions replaced."""
    return [
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def make_doc_rows(texts, first=1):
    return [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in enumerate(texts, first)
    ]


def tokenize_whitespace(text, lower=True):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


def tokenize_alphanumeric(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def runs(words, width):
    """Return all n-grams of ``width`` words. A shorter, non-empty input yields a single n-gram of all its words."""
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def jaccard(left, right):
    left = set(runs(left, 5))
    right = set(runs(right, 5))
    return len(left & right) / len(left | right)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_groups(rows, threshold_percent):
    """Return each document's ID, distinct shingle count, component ID and keep flag, by all-pairs comparison."""
    shingles = {
        doc_id: set(runs(tokenize_whitespace(text), 5)) for doc_id, text in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in components(shingles, edges).items()
    ]


def compute_ngram_overlap(text, items, width=10):
    """Return the word count, the number of words covered by benchmark n-grams, and the matching item IDs."""
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        windows = set(runs(tokenize_alphanumeric(item_text), width))
        window_size = min(width, len(tokenize_alphanumeric(item_text)))
        for start in range(len(words)):
            if tuple(words[start : start + window_size]) in windows:
                hit_positions.update(range(start, start + window_size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
