"""Vectorized 64-bit hashing of words and word shingles for batches of texts, using NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

GOLDEN_GAMMA = 0x9E3779B97F4A7C15


class HashSequences(NamedTuple):
    """Ragged array with one hash sequence per text: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def split(self) -> list[np.ndarray]:
        """Return one array of hashes per text."""
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash ``values`` with SplitMix64. Each ``seed`` selects a different bijective hash function."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, for concatenated segments of the given ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on short, per-text arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def is_in(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` in ``lookup_values``. Several times faster than ``np.isin`` on short arrays."""
    if not len(lookup_values):
        return np.zeros(len(values), bool)
    sorted_lookup = np.sort(lookup_values)
    return sorted_lookup.take(sorted_lookup.searchsorted(values), mode="clip") == values


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def hash_words(texts: Sequence[bytes]) -> HashSequences:
    """Hash the words of UTF-8 texts, splitting on ASCII whitespace and lowercasing ASCII letters."""
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    space_mask = is_space(np.frombuffer(joined, np.uint8))
    starts, ends = (
        (np.flatnonzero(space_mask[1:] != space_mask[:-1]) + 1).reshape(-1, 2).T
    )
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return splitmix64(
            uint64_view[start] << (8 * np.maximum(start + 8 - end, 0)).view(np.uint64)
        )

    lengths = ends - starts
    hashes = splitmix64(hash_block(starts, ends) + lengths.view(np.uint64))
    long_words = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_block_counts)
    offset = 8 * places(extra_block_counts) + 8
    np.add.at(
        hashes,
        word_idx,
        splitmix64(
            hash_block(starts[word_idx] + offset, ends[word_idx])
            - offset.view(np.uint64)
        ),
    )
    return HashSequences(
        hashes,
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])),
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` values by recursively combining its halves."""
    if width == 1:
        return values
    half_width = width // 2
    half_hashes = rolling_hashes(values, half_width)
    combined = (
        half_hashes[:-half_width] * np.uint64(pow(GOLDEN_GAMMA, half_width, 2**64))
        + half_hashes[half_width:]
    )
    return (
        combined[:-1] * np.uint64(GOLDEN_GAMMA) + values[width - 1 :]
        if width % 2
        else combined
    )


def hash_shingles(texts: Sequence[bytes], width: int) -> HashSequences:
    """Hash each text's ``width``-word shingles in order. A shorter text yields one shingle, an empty text none."""
    return shingle_word_hashes(hash_words(texts), width)


def shingle_word_hashes(word_hashes: HashSequences, width: int) -> HashSequences:
    """Compute :func:`hash_shingles` from precomputed word hashes."""
    word_counts = np.diff(word_hashes.bounds)
    # Zero-pad after each text so that a short text's only shingle does not extend into the next text.
    padding = width * np.arange(len(word_counts))
    padded = np.zeros(
        len(word_hashes.values) + width * (len(word_counts) + 1), np.uint64
    )
    padded[np.arange(len(word_hashes.values)) + np.repeat(padding, word_counts)] = (
        word_hashes.values
    )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = np.repeat(word_hashes.bounds[:-1] + padding, shingle_counts) + places(
        shingle_counts
    )
    return HashSequences(
        rolling_hashes(padded, width)[starts],
        np.concatenate([[0], np.cumsum(shingle_counts)]),
    )
