"""SuperMinHash signatures (Ertl, 2017) and LSH banding.

Each element permutes the signature slots and generates a value between j and j + 1 for the slot at rank j. Each slot
keeps its minimum value. As in MinHash, two sets match on a slot with probability equal to their Jaccard similarity, but
one element rarely supplies the minimum for two slots, which reduces the variance by up to half. A set terminates early
once no later rank can lower any of its slots, so the cost is about one step per element rather than one per element
and slot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from casemill.llm.hashing import splitmix64

_RANK_SHIFT = 48
_ELEMENTS_PER_BATCH = 1 << 18


def compute_signatures(hash_sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Return a signature of ``num_slots`` values per hash set. Each value packs a rank above a 48-bit fraction."""
    signatures = np.full(
        (len(hash_sets), num_slots), np.iinfo(np.uint64).max, np.uint64
    )
    elements = np.concatenate(hash_sets)
    set_ids = np.repeat(
        np.arange(len(hash_sets)), [len(hashes) for hashes in hash_sets]
    )
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        _update_signatures(signatures, elements[batch], set_ids[batch])
    return signatures


def required_band_count(
    similarity: float, rows_per_band: int, max_miss_rate: float
) -> int:
    """Return the number of bands needed to keep the false negative rate at ``similarity`` within ``max_miss_rate``."""
    return (
        1
        if similarity >= 1
        else math.ceil(
            math.log(max_miss_rate) / math.log1p(-(similarity**rows_per_band))
        )
    )


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one LSH key per signature and band. Keys from different bands match only on a hash collision."""
    slot_hashes = splitmix64(
        splitmix64(signatures) + np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return (
        slot_hashes.reshape(len(signatures), -1, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update ``signatures`` in place with a vectorised Fisher-Yates shuffle per element, stopping early per set."""
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    for rank in range(num_slots):
        random_bits = splitmix64(elements, rank)
        swap_idx = (
            offsets
            + rank
            + (((random_bits & 0xFFFF) * (num_slots - rank)) >> 16).view(np.int64)
        )
        slots = permutations[swap_idx]
        permutations[swap_idx] = permutations[offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + slots,
            (random_bits >> 16) | (rank << _RANK_SHIFT),
        )
        is_active = (signatures.max(axis=1) >> _RANK_SHIFT > rank)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]
        if not len(elements):
            return
