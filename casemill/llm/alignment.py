"""Align a span of query text against many candidate sources at once.

Each query shingle is matched to a position in every source that contains it. Matches that are consecutive on both
sides form a segment. Passages are assembled from segments, which are far fewer than the shingles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np

from casemill.llm.hashing import distinct

if TYPE_CHECKING:
    from casemill.llm.passages import RepetitionConfig

# Target number of shingle lookups per batch, which bounds the size of the intermediate arrays.
_LOOKUP_BATCH_SIZE = 1 << 14


class SourceShingles:
    """Searchable index over concatenated runs of source shingles.

    ``values[origins[i] + w]`` is the shingle that starts at word ``w`` of the document that run ``i`` came from.
    """

    def __init__(self, runs: Sequence[np.ndarray], word_offsets: Sequence[int]):
        sizes = [len(run) for run in runs]
        self.values = np.concatenate(runs)
        self.bounds = np.cumsum([0, *sizes])
        self.origins = self.bounds[:-1] - word_offsets
        self.owners = np.arange(len(runs)).repeat(sizes)
        order = self.values.argsort()
        sorted_values = self.values[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = sorted_values[1:] != sorted_values[:-1]
        # Pack the shingle ID and position into one key so that a single binary search finds the nearest occurrences.
        keys = np.sort((is_first.cumsum() - 1) << 32 | order)
        self._vocabulary = sorted_values[is_first]
        self._keys = np.concatenate([[-1], keys, [1 << 62]])
        order = keys & 0xFFFFFFFF
        is_duplicate = ~is_first[1:] & (
            self.owners[order[1:]] == self.owners[order[:-1]]
        )
        self._repeats = _prefix_counts(order[1:][is_duplicate], len(order))

    def passages(
        self,
        query: np.ndarray,
        offset: int,
        span: tuple[int, int],
        candidates: np.ndarray,
        config: RepetitionConfig,
    ) -> Iterator[tuple]:
        """Yield ``(start, end, run, source_start, source_end, similarity)`` for each matching passage of ``query``.

        Positions are word offsets, and ``query`` starts at word ``offset``. Each column of ``candidates`` holds a run
        index, the expected start and end of ``span`` in that run, and the start and end of the search window.
        """
        if not len(self.values):
            return
        shingle_ids = self._vocabulary.searchsorted(query)
        hits = (self._vocabulary.take(shingle_ids, mode="clip") == query).nonzero()[0]
        if not len(hits):
            return
        sorted_query = np.sort(query)
        duplicates = sorted_query[1:][sorted_query[1:] == sorted_query[:-1]]
        is_duplicate = (
            duplicates.take(duplicates.searchsorted(query), mode="clip") == query
            if len(duplicates)
            else []
        )
        dup_counts = _prefix_counts(is_duplicate, len(query))
        keys = shingle_ids[hits, None] << 32
        span_pos = (
            np.minimum(np.maximum(hits[:, None] + offset, span[0]), span[1]) - span[0]
        )
        batch_size = max(1, _LOOKUP_BATCH_SIZE // len(hits))
        overlap = config.shingle_words - 1
        for batch_start in range(0, candidates.shape[1], batch_size):
            runs, start, end, low, high = candidates[
                :, batch_start : batch_start + batch_size
            ]
            origins = self.origins[runs]
            low = np.maximum(origins + low, self.bounds[runs])
            high = np.minimum(origins + high - overlap, self.bounds[runs + 1])
            expected = (
                np.rint((end - start) / (span[1] - span[0]) * span_pos + start).astype(
                    np.int64
                )
                + origins
            )
            cand_idx, hit_idx, src_pos = self._counterparts(keys, expected, low, high)
            runs, origins = runs.tolist(), origins.tolist()
            for i, query_span, src_span, similarity in self._alike(
                query, dup_counts, cand_idx, hits[hit_idx], src_pos, config
            ):
                source = (
                    runs[i],
                    src_span[0] - origins[i],
                    src_span[1] + overlap - origins[i],
                )
                yield offset + query_span[0], offset + query_span[
                    1
                ] + overlap, *source, similarity

    def _counterparts(
        self, keys: np.ndarray, expected: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple:
        """Find each shingle's occurrence nearest to ``expected`` within each candidate's ``[low, high)`` window.

        Return the candidate indices, shingle indices and source positions of the matches.
        """
        target = np.minimum(np.maximum(expected, low), high - 1)
        insert_idx = self._keys.searchsorted(keys + target)
        next_pos = self._keys[insert_idx] - keys
        prev_pos = self._keys[insert_idx - 1] - keys
        has_next = next_pos < high
        has_prev = prev_pos >= low
        nearest = np.where(
            has_next & (~has_prev | (next_pos - target <= target - prev_pos)),
            next_pos,
            prev_pos,
        )
        cand_idx, shingle_idx = (has_next | has_prev).T.nonzero()
        return cand_idx, shingle_idx, nearest[shingle_idx, cand_idx]

    def _alike(
        self,
        query: np.ndarray,
        dup_counts: np.ndarray,
        cand_idx: np.ndarray,
        query_pos: np.ndarray,
        src_pos: np.ndarray,
        config: RepetitionConfig,
    ) -> Iterator[tuple]:
        """Yield the candidate index, query and source shingle ranges, and Jaccard similarity of each passage.

        A sequence of segments below the similarity threshold is split at its widest gap, so an exact match is never
        split.
        """
        min_shingles = config.min_shingles
        threshold_pct = config.percent
        gap_limit = config.max_gap_words + config.shingle_words
        is_boundary = np.ones(len(query_pos) + 1, bool)
        is_boundary[1:-1] = (
            (query_pos[1:] - query_pos[:-1] != 1)
            | (src_pos[1:] - src_pos[:-1] != 1)
            | (cand_idx[1:] != cand_idx[:-1])
        )
        bounds = is_boundary.nonzero()[0]
        firsts, lasts = bounds[:-1], bounds[1:] - 1
        starts, ends, src_starts, src_ends = (
            query_pos[firsts],
            query_pos[lasts] + 1,
            src_pos[firsts],
            src_pos[lasts] + 1,
        )
        gaps = np.maximum(
            starts[1:] - ends[:-1], np.abs(src_starts[1:] - src_ends[:-1])
        ).tolist()
        starts, ends, src_starts, src_ends, bounds = (
            arr.tolist() for arr in (starts, ends, src_starts, src_ends, bounds)
        )

        def score_passage(first: int, stop: int) -> tuple | None:
            start, end = starts[first], ends[stop - 1]
            if end - start < min_shingles:
                return None
            src_start = min(src_starts[first:stop])
            src_end = max(src_ends[first:stop])
            query_size = end - start
            src_size = src_end - src_start
            shared = bounds[stop] - bounds[first]
            if dup_counts[start] != dup_counts[end]:
                query_size = len(distinct(query[start:end]))
                shared = len(distinct(query[query_pos[bounds[first] : bounds[stop]]]))
            if self._repeats[src_start] != self._repeats[src_end]:
                src_size = len(distinct(self.values[src_start:src_end]))
            union = query_size + src_size - shared
            return (
                ((start, end), (src_start, src_end), shared / union)
                if 100 * shared >= threshold_pct * union
                else None
            )

        for candidate, segment_range in enumerate(
            pairwise([0, *np.bincount(cand_idx[firsts]).cumsum().tolist()])
        ):
            stack = [segment_range]
            while stack:
                first, stop = stack.pop()
                if first == stop or ends[stop - 1] - starts[first] < min_shingles:
                    continue
                if passage := score_passage(first, stop):
                    splits = [
                        i
                        for i in range(first + 1, stop)
                        if starts[i] - ends[i - 1] >= gap_limit
                    ]
                    parts = (
                        [
                            score_passage(*part)
                            for part in pairwise([first, *splits, stop])
                        ]
                        if splits
                        else [passage]
                    )
                    for part in parts if all(parts) else [passage]:
                        yield candidate, *part
                    continue
                max_gap = max(gaps[first : stop - 1])
                max_gap_indices = [
                    i for i in range(first + 1, stop) if gaps[i - 1] == max_gap
                ]
                split_idx = max_gap_indices[len(max_gap_indices) // 2]
                stack += [(first, split_idx), (split_idx, stop)]


def _prefix_counts(selected: np.ndarray | list, size: int) -> np.ndarray:
    """Return the number of ``selected`` positions (indices or a boolean mask) before each index from 0 to ``size``."""
    counts = np.zeros(size + 1, np.int64)
    counts[1:][selected] = 1
    return counts.cumsum()
