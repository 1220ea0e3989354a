"""Build a suffix array over the concatenated tokens of many pages and find substrings repeated across pages."""

from __future__ import annotations

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``tokens`` by their first ``depth`` tokens, using prefix doubling.

    Also returns each sorted suffix's interval id; suffixes in the same interval share their first ``depth`` tokens.
    A longer repeat is a chain of such intervals, so ``depth`` need not exceed the minimum repeat length.
    """
    keys, prefix_length = tokens, 1
    while True:
        suffixes = np.argsort(keys)
        sorted_keys = keys[suffixes]
        intervals = np.cumsum(np.diff(sorted_keys, prepend=sorted_keys[:1]) != 0)
        if prefix_length >= min(depth, len(tokens)):
            return suffixes, intervals
        ranks = np.empty_like(intervals)
        ranks[suffixes] = intervals + 1
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        prefix_length += step


def find_shared_substrings(
    tokens: np.ndarray, page_sizes: np.ndarray, length: int, min_pages: int
) -> np.ndarray:
    """Return one start offset for each substring of ``length`` tokens found in at least ``min_pages`` distinct pages."""
    suffixes, intervals = build_suffix_array(tokens, length)
    is_repeat = np.bincount(intervals)[intervals] >= min_pages
    suffixes = suffixes[is_repeat]
    intervals = intervals[is_repeat]
    page_ends = np.cumsum(page_sizes)
    page_idx = np.searchsorted(page_ends, suffixes, side="right")
    within_page = suffixes + length <= page_ends[page_idx]
    pairs, occurrence_idx = np.unique(
        (intervals << 32 | page_idx)[within_page], return_index=True
    )
    _, first_pair_idx, page_counts = np.unique(
        pairs >> 32, return_index=True, return_counts=True
    )
    return suffixes[within_page][
        occurrence_idx[first_pair_idx[page_counts >= min_pages]]
    ]
