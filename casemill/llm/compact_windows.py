"""Compact windows: group the contiguous subsequences of a text by min-hash using a Cartesian tree.

The root is the token with the lowest hash, which is the min-hash of every subsequence containing it. All other
subsequences lie entirely to its left or right and are partitioned recursively. A node (``left``, ``centre``,
``right``) therefore represents every subsequence within those bounds that contains ``centre``. Subtrees shorter than
the minimum subsequence length are pruned, leaving about two nodes per ``min_length`` tokens.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from casemill.llm.hashing import HashSequences, places

# Break ties with an invertible hash of the token position, so the tree stays shallow even for repetitive text.
_POSITION_MASK = (1 << 32) - 1
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


class CompactWindows(NamedTuple):
    """Tree nodes for a batch of texts. Positions are relative to the start of each ``text``; ``right`` is exclusive."""

    text: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def build_compact_windows(hashes: HashSequences, min_length: int) -> CompactWindows:
    """Return the nodes spanning at least ``min_length`` tokens, building all trees together, level by level."""
    lengths = np.diff(hashes.bounds)
    tie_break = (places(lengths).view(np.uint64) * _HASH_MULTIPLIER) & _POSITION_MASK
    priorities = np.append(hashes.values >> 32 << 32 | tie_break, np.uint64(0))
    spans = np.stack([np.arange(len(lengths)), np.zeros_like(lengths), lengths])
    levels = [np.empty((4, 0), np.int64)]
    while (spans := spans[:, spans[2] - spans[1] >= min_length]).size:
        text_index, left, right = spans
        min_priority = np.minimum.reduceat(
            priorities, (spans[1:] + hashes.bounds[text_index]).T.ravel()
        )[::2]
        centre = ((min_priority * _HASH_MULTIPLIER_INVERSE) & _POSITION_MASK).view(
            np.int64
        )
        levels.append(np.stack([text_index, left, centre, right]))
        spans = np.repeat(spans, 2, axis=1)
        spans[2, ::2], spans[1, 1::2] = centre, centre + 1
    return CompactWindows(*np.concatenate(levels, axis=1))
