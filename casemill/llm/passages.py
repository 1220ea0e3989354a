"""Detect exact and near-duplicate passages across documents.

Tokens are word shingles, because the min-hash of single words would be shared by most of a corpus. For each of a few
hash functions, every compact window is matched to the first window with the same min-hash, so a passage with a million
copies produces a million matches rather than all pairs. An interval join then finds the word ranges where enough hash
functions agree on the same source and alignment. Only the text of those ranges is fetched and verified.

In a large corpus every shingle of a passage may first occur in a different document, in which case no two functions
agree. An additional anchor function therefore hashes tokens too long to be shared by chance, and an anchor match alone
produces a candidate. Even the anchor's first window may come from a document that contains only part of the passage.
The true copies are then all candidates of that document, so the text it leaves uncovered is matched among them by
exact hash.

A first window can mask near duplicates in the same way. All ranges whose min-hashes recur in any document are therefore
added to an inverted shingle index. A range that still has uncovered shingles is compared with the earlier documents
that contain its rarest ones, starting with the first and widening each round until the range is covered or no documents
remain. Ranges with too few recurring shingles for a passage, such as a common line in unique text, are skipped. Ranges
that query the same shingles share one lookup and are compared with their candidate sources block by block, which avoids
materializing a row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.llm import hashing
from casemill.llm.alignment import SourceShingles
from casemill.llm.batches import (
    make_batch_mapper,
    slice_batches,
    map_batches,
    map_groups,
    map_rows,
    map_key_batches_to_rows,
    pack_binary_column,
    unpack_binary_column,
)
from casemill.llm.compact_windows import build_compact_windows
from casemill.llm.expressions import bind_once, gaps, sanitize_text
from casemill.llm.hashing import (
    HashSequences,
    distinct,
    rolling_hashes,
    hash_shingles,
    hash_words,
    is_in,
    splitmix64,
    shingle_word_hashes,
)
from casemill.llm.shared_hashes import (
    SharedHashes,
    map_into_blocks,
    map_shared_hashes,
    count_shared_hashes,
)
from casemill.llm.tables import broadcast_if_small, stored, join_findings
from casemill.scratch import delete_checkpoints

CHUNK_WORDS = 64
# Growth factor for the number of documents searched per shingle in each round, so a few rounds cover them all.
_WIDENING = 32
# Batch size in bytes for hashing short texts: large enough to amortize call overhead, small enough for the CPU cache.
_HASHED_BYTES = 1 << 16
# Slice size in bytes for processing full texts, so intermediate arrays stay in the CPU cache between steps.
_SLICE_BYTES = 1 << 19
# Approximate block size in words for large groups of ranges. Each probe block is compared with each source block.
_BLOCK_WORDS = 1 << 16
_WINDOWS = "id long, hashes binary, places binary, intervals binary"
# The leads are the distances in words from the start of a window's first and last minimum-length span to its centre.
_INTERVAL = [("first_lead", "i4"), ("last_lead", "i4"), ("is_anchor", "?")]
_MATCH = [
    ("source", "i8"),
    ("shift", "i4"),
    ("first_start", "i4"),
    ("last_start", "i4"),
    ("is_anchor", "?"),
]
_AGREED = "id long, source long, start int, end int, source_start int, source_end int, is_candidate boolean"
_CHUNKS = "owner long, chunk int, words binary"
_PASSAGE = "start_word int, end_word int, source_id long, source_start_word int, source_end_word int, similarity double"
_VERIFIED = f"id long, passages array<struct<{_PASSAGE}>>, places binary, hashes binary, is_open binary"
_COUNTED = "id long, stretch int, shingles binary, is_open binary, holders binary, is_first binary"
# The binary columns hold NumPy arrays with one entry per shingle, beginning at the chunk that contains ``start``.
_MARKED = "id long, leader long, start int, end int, shingles binary, marks binary"
_PROBES = f"{_MARKED}, holders binary, is_open binary"


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds and search parameters for repeated passage detection.

    A passage has at least ``min_words`` words, begins and ends with a shingle of its source, and has a shingle-set
    similarity to the source of at least ``percent``. It is split at gaps of more than ``max_gap_words`` of its own
    words if every piece also qualifies as a passage; otherwise it is reported whole. It becomes a candidate if the
    anchor, or ``min_agreeing`` of the ``hash_functions``, give some span of ``min_words`` the same min-hash as the
    source. Exact copies always do; with the defaults, the shortest and least similar passage does 99% of the time.
    """

    min_words: int = 50
    percent: int = 80
    shingle_words: int = 5
    max_gap_words: int = 10
    hash_functions: int = 5
    min_agreeing: int = 2

    def __post_init__(self):
        if self.min_shingles < 2 or not 0 < self.min_agreeing <= self.hash_functions:
            raise ValueError(
                "a passage must be longer than a shingle, and some hash functions must have to agree"
            )

    @property
    def min_shingles(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def anchor_words(self) -> int:
        """Number of words per token for the anchor hash function."""
        return max(self.shingle_words, self.min_words // 4)

    @property
    def margin(self) -> int:
        """Maximum alignment error, in words, caused by a token that occurs twice in a passage."""
        return self.min_words - self.anchor_words


def find_repeated_passages(
    docs: DataFrame,
    repetition: RepetitionConfig = RepetitionConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per passage that also appears in a source document with a smaller id.

    The columns are the integer id, ``start_word`` and ``end_word``, the same three with the prefix ``source_``, and
    ``similarity``. Words are split on ASCII whitespace, with A to Z lowercased. Positions are zero-based and ends are
    exclusive. Passages may overlap but are never nested. Every sequence of ``min_words`` words that appears verbatim in
    an earlier document is contained in a passage; repeats within one document are not reported. Null, empty and short
    texts and rows with a null id produce no passages. Rows with the same id are treated as one document.
    """
    texts = (
        docs.select(F.col(id_column).cast("long"), sanitize_text(text_column))
        .toDF("id", "text")
        .dropna()
    )
    windows = stored(_compute_windows(texts, repetition))
    hash_counts = stored(count_shared_hashes(windows))
    agreeing_ranges = stored(
        _find_agreeing_ranges(_match_shared_windows(windows, hash_counts), repetition)
    )
    delete_checkpoints(windows, hash_counts)
    candidates = agreeing_ranges.filter("is_candidate").drop("is_candidate")
    verified = stored(
        _verify_candidates(_with_text_chunks(candidates, texts, repetition), repetition)
    )
    hash_counts = stored(count_shared_hashes(verified))
    residual_passages = _match_residual_runs(verified, hash_counts, repetition)
    initial_passages = stored(
        _drop_nested_passages(
            verified.select("id", F.inline("passages")).union(residual_passages)
        )
    )
    delete_checkpoints(verified, hash_counts)
    passages = _with_later_sources(
        initial_passages, agreeing_ranges.filter("NOT is_candidate"), texts, repetition
    )
    delete_checkpoints(agreeing_ranges)
    return passages.withColumnsRenamed(
        {"source_id": f"source_{id_column}", "id": id_column}
    )


def drop_repeated_passages(
    docs: DataFrame,
    repetition: RepetitionConfig = RepetitionConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from each text, preserving all rows and nulls."""
    span = F.struct(F.col("start_word").alias("start"), F.col("end_word").alias("end"))
    passages = find_repeated_passages(docs, repetition, id_column, text_column)
    spans = passages.groupBy(F.col(id_column).alias("key")).agg(
        F.collect_set(span).alias("spans")
    )

    def remove_spans(words: Column) -> Column:
        retained_spans = F.filter(
            gaps(F.col("spans"), F.size(words)), lambda gap: gap["start"] < gap["end"]
        )
        return F.flatten(
            F.transform(
                retained_spans,
                lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
            )
        )

    text = F.col("row")[text_column]
    deduplicated_text = F.array_join(
        bind_once(
            F.regexp_extract_all(text, F.lit(r"(?:\A\s+)?\S+\s*"), 0), remove_spans
        ),
        "",
    )
    row = F.col("row").withField(
        text_column, F.when(F.isnull("spans"), text).otherwise(deduplicated_text)
    )
    return join_findings(docs, F.col(id_column), stored(spans)).select(
        F.inline(F.array(row))
    )


def _compute_windows(texts: DataFrame, repetition: RepetitionConfig) -> DataFrame:
    """Compute each text's compact windows: min-hashes (``hashes``), centres (``places``) and start ``intervals``."""
    anchor_seed = repetition.hash_functions

    def build_windows(tokens: HashSequences, width: int, seed: int) -> tuple:
        hashes = splitmix64(tokens.values, seed)
        min_length = repetition.min_words - width + 1
        text_idx, left, centre, right = build_compact_windows(
            HashSequences(hashes, tokens.bounds), min_length
        )
        leads = np.minimum(centre - left, min_length - 1), np.maximum(
            centre + min_length - right, 0
        )
        return (
            text_idx,
            hashes[tokens.bounds[text_idx] + centre],
            centre,
            *leads,
            np.full(len(text_idx), seed == anchor_seed),
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            word_hashes = hash_words(batch["text"].to_pylist())
            parts = []
            for width, seeds in (
                (repetition.shingle_words, range(anchor_seed)),
                (repetition.anchor_words, [anchor_seed]),
            ):
                tokens = shingle_word_hashes(word_hashes, width)
                parts += [build_windows(tokens, width, seed) for seed in seeds]
            text_idx, minhash, centre, *interval_fields = map(
                np.concatenate, zip(*parts)
            )
            order, sizes = text_idx.argsort(kind="stable"), np.bincount(
                text_idx, minlength=len(batch)
            )
            columns = (
                minhash,
                centre.astype(np.int32),
                np.rec.fromarrays(interval_fields, _INTERVAL),
            )
            arrays = [
                batch["id"],
                *(pack_binary_column(values.take(order), sizes) for values in columns),
            ]
            yield pa.record_batch(
                arrays, names=["id", "hashes", "places", "intervals"]
            ).filter(sizes > 0)

    return map_into_blocks(
        texts.withColumn("text", F.col("text").cast("binary")),
        process_batches,
        _WINDOWS,
    )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's value."""
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def _match_shared_windows(windows: DataFrame, tallies: DataFrame) -> DataFrame:
    """Match each window with a shared hash to the first document with that hash, recording the position shift."""

    def match_windows(table: pa.Table, shared: SharedHashes) -> pa.Table:
        centres = unpack_binary_column(table["places"], np.int32)[0][shared.at]
        intervals = unpack_binary_column(table["intervals"], _INTERVAL)[0].take(
            shared.at
        )
        starts = centres - intervals["first_lead"], centres - intervals["last_lead"]
        matches = np.rec.fromarrays(
            [shared.first, shared.place - centres, *starts, intervals["is_anchor"]],
            _MATCH,
        )
        sizes = np.bincount(shared.row, minlength=len(table))
        return pa.table(
            {"id": table["id"], "matches": pack_binary_column(matches, sizes)}
        ).filter(sizes > 0)

    return map_shared_hashes(windows, tallies, match_windows, "id long, matches binary")


def _find_agreeing_ranges(
    matches: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Find ranges where enough hash functions match: the same source if ``is_candidate``, otherwise any source.

    If an anchor repeats within a source, copies may derive from the later occurrence, so that range becomes a candidate
    with its own document as the source.
    """

    def find_ranges(table: pa.Table) -> Iterator[tuple]:
        records, sizes = unpack_binary_column(table["matches"], _MATCH)
        ids = table["id"].to_numpy().repeat(sizes)
        sources, shifts, first_starts, last_starts, is_anchor = (
            records[name] for name, _ in _MATCH
        )
        votes = np.where(is_anchor, repetition.min_agreeing, 1)
        is_cross_doc = ids != sources
        intervals = np.stack(
            [ids, sources, shifts * is_cross_doc, first_starts, last_starts, votes]
        )
        yield from (
            (*row, True)
            for row in _find_interval_overlaps(
                intervals[:, is_cross_doc | is_anchor & (shifts != 0)], repetition
            )
        )
        intervals[1], intervals[2] = ids, 0
        yield from (
            (*row, False) for row in _find_interval_overlaps(intervals, repetition)
        )

    return map_key_batches_to_rows(matches, "id", find_ranges, _AGREED)


def _find_interval_overlaps(
    intervals: np.ndarray, repetition: RepetitionConfig
) -> list[list[int]]:
    """Run the interval join, returning document and source ranges in which enough start intervals overlap at a point.

    Intervals from one hash function never overlap, so a sweep over their endpoints counts the functions that agree.
    """
    if not intervals.size:
        return []
    max_gap = repetition.min_shingles
    tail_words = repetition.min_words - 1
    ids, sources, shifts, first_starts, last_starts, votes = intervals[
        :, np.lexsort(intervals[2::-1])
    ]
    is_new_alignment = (
        (ids[1:] != ids[:-1])
        | (sources[1:] != sources[:-1])
        | (np.diff(shifts) > max_gap)
    )
    # Pack the alignment and position into one sort key so a single sweep handles all alignments.
    endpoints = np.tile(np.append(0, is_new_alignment.cumsum()), 2) << 32 | np.append(
        first_starts, last_starts + 1
    )
    order = endpoints.argsort()
    endpoints = endpoints[order]
    interval_idx = order % len(ids)
    active_votes = np.append(votes, -votes)[order].cumsum() * np.append(
        endpoints[1:] != endpoints[:-1], True
    )
    group_starts = np.flatnonzero(np.append(True, np.diff(endpoints) > max_gap))
    positions = endpoints & 0xFFFFFFFF
    columns = [ids[interval_idx[group_starts]], sources[interval_idx[group_starts]]]
    for side in (positions, positions + shifts[interval_idx]):
        columns += [
            np.minimum.reduceat(side, group_starts),
            np.maximum.reduceat(side, group_starts) + tail_words,
        ]
    return np.column_stack(columns)[
        np.maximum.reduceat(active_votes, group_starts) >= repetition.min_agreeing
    ].tolist()


def _chunks(texts: DataFrame) -> DataFrame:
    """Split each text into numbered chunks of ``CHUNK_WORDS`` words, keeping trailing whitespace."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            text_bytes, sizes = unpack_binary_column(batch["text"], np.uint8)
            in_word = np.append(~hashing.is_space(text_bytes), False)
            text_ends = sizes.cumsum()
            is_word_start = in_word & ~np.roll(in_word, 1)
            is_word_start[text_ends] = in_word[text_ends]
            word_starts = np.flatnonzero(is_word_start)
            first_word_idx = word_starts.searchsorted(np.append(0, text_ends))
            chunk_counts = -(-np.diff(first_word_idx) // CHUNK_WORDS)
            row_idx = np.arange(len(batch)).repeat(chunk_counts)
            chunk_idx = hashing.places(chunk_counts)
            chunk_starts = word_starts[
                first_word_idx[row_idx] + chunk_idx * CHUNK_WORDS
            ]
            chunk_ends = np.minimum(
                np.append(chunk_starts, len(text_bytes))[1:], text_ends[row_idx]
            )
            words = pa.array(
                [
                    text_bytes[start:end].tobytes()
                    for start, end in zip(chunk_starts, chunk_ends)
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "owner": batch["id"].take(row_idx),
                    "chunk": chunk_idx.astype(np.int32),
                    "words": words,
                }
            )

    chunks = map_batches(
        texts.withColumn("text", F.col("text").cast("binary")),
        split_into_chunks,
        _CHUNKS,
    )
    return chunks.withColumn("words", F.col("words").cast("string"))


def _with_text_chunks(
    candidates: DataFrame, texts: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Add the text and word offset of the chunks covering each candidate's document range and source range.

    Texts are shuffled in chunks, so a long document is not copied for each of its passages. The source range is padded
    with a margin, because a token that occurs twice in a passage can skew the alignment by the distance between them.
    """
    doc_ids = stored(
        candidates.select(F.explode(F.array("id", "source")).alias("id")).distinct()
    )
    chunks = _chunks(texts.join(broadcast_if_small(doc_ids), "id", "left_semi"))

    def chunk_index(position: Column) -> Column:
        return F.floor(F.greatest(position, F.lit(0)) / CHUNK_WORDS).cast("int")

    def explode_chunk_keys(
        id_column: str, start: str, end: str, margin: int = 0
    ) -> DataFrame:
        chunk_idx = F.explode(
            F.sequence(
                chunk_index(F.col(start) - margin), chunk_index(F.col(end) + margin - 1)
            )
        )
        return candidates.select(
            "*", F.col(id_column).alias("owner"), chunk_idx.alias("chunk")
        )

    def build_text_columns(id_column: str) -> list[Column]:
        doc_chunks = F.filter(
            "chunks", lambda chunk: chunk["owner"] == F.col(id_column)
        )
        text = F.array_join(doc_chunks["words"], " ").cast("binary")
        return [
            text.alias(f"{id_column}_text"),
            (F.array_min(doc_chunks["chunk"]) * CHUNK_WORDS).alias(
                f"{id_column}_offset"
            ),
        ]

    chunk_keys = explode_chunk_keys("id", "start", "end").union(
        explode_chunk_keys("source", "source_start", "source_end", repetition.margin)
    )
    grouped = chunk_keys.join(chunks, ["owner", "chunk"]).groupBy(*candidates.columns)
    with_chunks = grouped.agg(
        F.sort_array(F.collect_set(F.struct("owner", "chunk", "words"))).alias("chunks")
    )
    return with_chunks.select(
        *candidates.columns, *build_text_columns("id"), *build_text_columns("source")
    )


def _shingle_text_fields(rows: Iterator[tuple], width: int) -> Iterator[tuple]:
    """Yield ``rows`` with each text (``bytes``) field replaced by its shingle hashes."""
    while True:
        batch, texts, batch_bytes = [], [], 0
        for row in rows:
            row_texts = [field for field in row if isinstance(field, bytes)]
            batch.append(row)
            texts += row_texts
            if (
                batch_bytes := batch_bytes + 1 + sum(map(len, row_texts))
            ) >= _HASHED_BYTES:
                break
        if not batch:
            return
        shingles = iter(hash_shingles(texts, width).split())
        for row in batch:
            yield tuple(
                next(shingles) if isinstance(field, bytes) else field for field in row
            )


def _extract_passages(candidate: tuple, repetition: RepetitionConfig) -> list[tuple]:
    """Extract the passages from a candidate whose texts have been replaced by shingle hashes."""
    (
        _,
        source_id,
        start,
        end,
        source_start,
        source_end,
        shingles,
        offset,
        source_shingles,
        source_offset,
    ) = candidate
    if not len(source_shingles):
        return []
    search_range = (
        source_offset,
        source_offset + len(source_shingles) + repetition.shingle_words - 1,
    )
    source_ranges = np.array([[0, source_start, source_end, *search_range]]).T
    passages = SourceShingles([source_shingles], [source_offset]).passages(
        shingles, offset, (start, end), source_ranges, repetition
    )
    return [
        (start_word, end_word, source_id, *rest)
        for start_word, end_word, _, *rest in passages
    ]


def _verify_candidates(
    candidates: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Return each candidate's ``passages`` and the ``hashes`` and positions (``places``) of its residual runs.

    A run is a sequence of ``min_words`` words. It is residual if the source lacks it or no passage covers it, and
    ``is_open`` flags the uncovered ones. Additional rows hold source runs that uncovered runs may match: every run of a
    candidate that is its own source, and otherwise the runs that the alignment skipped.
    """
    width = repetition.shingle_words
    run_length = repetition.min_shingles

    def make_source_row(
        source_id: int, offset: int, run_hashes: np.ndarray, indices: np.ndarray
    ) -> tuple:
        return (
            source_id,
            [],
            (indices + offset).astype(np.int32).tobytes(),
            run_hashes[indices].tobytes(),
            bytes(len(indices)),
        )

    def verify_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for candidate in _shingle_text_fields(rows, width):
            (
                doc_id,
                source_id,
                start,
                end,
                _,
                _,
                shingles,
                offset,
                source_shingles,
                source_offset,
            ) = candidate
            run_hashes = rolling_hashes(
                shingles[start - offset : end - offset - width + 1], run_length
            )
            if doc_id == source_id:
                yield make_source_row(
                    source_id,
                    start,
                    run_hashes,
                    np.unique(run_hashes, return_index=True)[1],
                )
                continue
            passages = _extract_passages(candidate, repetition)
            run_starts, is_open = np.arange(
                len(run_hashes), dtype=np.int32
            ) + start, np.ones(len(run_hashes), bool)
            for start_word, end_word, *_ in passages:
                is_open[
                    slice(
                        *np.searchsorted(
                            run_starts,
                            [start_word, end_word - repetition.min_words + 1],
                        )
                    )
                ] = False
            source_hashes = rolling_hashes(source_shingles, run_length)
            in_source = is_in(run_hashes, source_hashes)
            is_residual = is_open | ~in_source
            yield doc_id, passages, *(
                values[is_residual].tobytes()
                for values in (run_starts, run_hashes, is_open)
            )
            if len(skipped_hashes := run_hashes[is_open & in_source]):
                yield make_source_row(
                    source_id,
                    source_offset,
                    source_hashes,
                    np.flatnonzero(is_in(source_hashes, skipped_hashes)),
                )

    return map_into_blocks(
        candidates, make_batch_mapper(verify_rows, _VERIFIED), _VERIFIED
    )


def _match_residual_runs(
    verified: DataFrame, tallies: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Match each uncovered run to the first identical residual run and merge consecutive matches into passages."""

    def match_runs(table: pa.Table, shared: SharedHashes) -> pa.Table:
        ids = table["id"].to_numpy()[shared.row]
        centres = unpack_binary_column(table["places"], np.int32)[0][shared.at]
        matched = pa.table(
            {
                "id": ids,
                "source": shared.first,
                "shift": shared.place - centres,
                "centre": centres,
            }
        )
        return matched.filter(
            unpack_binary_column(table["is_open"], bool)[0][shared.at]
            & (ids != shared.first)
        )

    matches = map_shared_hashes(
        verified.drop("passages"),
        tallies,
        match_runs,
        "id long, source long, shift int, centre int",
    )
    window_spec = Window.partitionBy("id", "source", "shift").orderBy("centre")
    chained = matches.withColumn(
        "chain", F.col("centre") - F.dense_rank().over(window_spec)
    )
    start = F.min("centre").alias("start")
    end = (F.max("centre") + repetition.min_words).alias("end")
    chains = chained.groupBy("id", "source", "shift", "chain").agg(start, end)
    return chains.selectExpr(
        "id", "start", "end", "source", "start + shift", "end + shift", "1D"
    )


def _with_later_sources(
    passages: DataFrame,
    recurring_ranges: DataFrame,
    texts: DataFrame,
    repetition: RepetitionConfig,
) -> DataFrame:
    """Extend ``passages`` by matching the uncovered parts of ``recurring_ranges`` against the other ranges."""
    ranges = _count_shared_shingles(
        _shingle_ranges(recurring_ranges, passages, texts, repetition)
    )
    postings = stored(_build_shingle_postings(ranges))
    probes = stored(_build_probes(ranges, repetition))
    delete_checkpoints(ranges)
    for round_idx in count():
        if probes.isEmpty():
            delete_checkpoints(postings, probes)
            return _drop_nested_passages(passages)
        source_candidates = stored(
            _find_source_candidates(
                probes, postings.filter(F.col("turn") == round_idx), repetition
            )
        )
        new_passages = stored(
            _drop_nested_passages(
                _match_probes_to_sources(probes, source_candidates, texts, repetition)
            )
        )
        previous_probes = probes
        probes = stored(
            _filter_unresolved_probes(
                probes, new_passages, max(2, _WIDENING**round_idx), repetition
            )
        )
        delete_checkpoints(previous_probes, source_candidates)
        passages = passages.union(new_passages)


def _align_to_chunks(start: int | np.ndarray, end: int | np.ndarray) -> tuple:
    """Expand a word range outward to chunk boundaries, clamping the start at zero."""
    return (
        start * (start > 0) // CHUNK_WORDS * CHUNK_WORDS,
        -(-end // CHUNK_WORDS) * CHUNK_WORDS,
    )


def _map_document_shingles(
    requests: DataFrame,
    texts: DataFrame,
    func: Callable[..., tuple],
    schema: str,
    repetition: RepetitionConfig,
    mapper: Callable[..., DataFrame] = map_batches,
) -> DataFrame:
    """For each row of the materialized ``requests``, call ``func`` with its document's shingles and its fields."""
    requested_texts = texts.join(
        broadcast_if_small(requests.select("id")), "id", "left_semi"
    )
    combined = requests.unionByName(
        requested_texts.withColumn("text", F.col("text").cast("binary")),
        allowMissingColumns=True,
    )

    def process_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        shingles = None
        for *request, text_shingles in _shingle_text_fields(
            rows, repetition.shingle_words
        ):
            if text_shingles is None:
                yield func(shingles, *request)
            else:
                shingles = text_shingles

    ordered = combined.repartition("id").sortWithinPartitions(
        "id", F.asc_nulls_last("text")
    )
    return mapper(ordered, make_batch_mapper(process_rows, schema), schema)


def _with_passage_spans(ranges: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the word spans of the passages that overlap each range."""
    spans_by_doc = passages.groupBy("id").agg(
        F.collect_list(F.array("start_word", "end_word")).alias("spans")
    )
    overlapping_spans = F.expr(
        "filter(spans, span -> span[0] < end AND span[1] > start)"
    )
    return ranges.join(spans_by_doc, "id", "left").withColumn(
        "spans", overlapping_spans
    )


def _uncovered_mask(
    size: int, offset: int, spans: Sequence | None, repetition: RepetitionConfig
) -> np.ndarray:
    """Return a mask over ``size`` shingles starting at word ``offset``, true where no span contains the shingle."""
    is_open = np.ones(size, bool)
    for start_word, end_word in spans or ():
        is_open[
            max(start_word - offset, 0) : max(
                end_word - offset - repetition.shingle_words + 1, 0
            )
        ] = False
    return is_open


def _shingle_ranges(
    recurring_ranges: DataFrame,
    passages: DataFrame,
    texts: DataFrame,
    repetition: RepetitionConfig,
) -> DataFrame:
    """Materialize each padded range's start word, shingle ``hashes`` and uncovered mask, skipping exact copies."""

    def slice_shingles(
        doc_shingles: np.ndarray, doc_id: int, start: int, end: int, spans: list | None
    ) -> tuple:
        shingles = doc_shingles[start : end - repetition.shingle_words + 1]
        return (
            doc_id,
            start,
            shingles.tobytes(),
            _uncovered_mask(len(shingles), start, spans, repetition).tobytes(),
        )

    exact_copies = passages.filter("similarity = 1").selectExpr(
        "id AS copy", "start_word", "end_word"
    )
    remaining_ranges = recurring_ranges.join(
        exact_copies,
        F.expr("id = copy AND start_word <= start AND end <= end_word"),
        "left_anti",
    )
    start = (
        F.floor(F.greatest(F.col("start") - repetition.margin, F.lit(0)) / CHUNK_WORDS)
        * CHUNK_WORDS
    )
    end = F.ceil((F.max("end") + repetition.margin) / CHUNK_WORDS) * CHUNK_WORDS
    padded_ranges = stored(
        _with_passage_spans(
            remaining_ranges.groupBy("id", start.alias("start")).agg(end.alias("end")),
            passages,
        )
    )
    schema = "id long, stretch int, hashes binary, is_open binary"
    shingled_ranges = stored(
        _map_document_shingles(
            padded_ranges, texts, slice_shingles, schema, repetition, map_into_blocks
        )
    )
    delete_checkpoints(padded_ranges)
    return shingled_ranges


def _count_shared_shingles(ranges: DataFrame) -> DataFrame:
    """Materialize the ranges that share a shingle with another document, and delete the input's checkpoint.

    For each shared shingle, ``holders`` is its document frequency and ``is_first`` flags the first document to have it.
    """

    def add_doc_freqs(table: pa.Table, shared: SharedHashes) -> pa.Table:
        is_open, sizes = unpack_binary_column(table["is_open"], bool)
        doc_freqs = np.zeros(len(is_open), np.int64)
        is_first = np.zeros_like(is_open)
        doc_freqs[shared.at], is_first[shared.at] = (
            shared.holders,
            shared.first == table["id"].to_numpy()[shared.row],
        )
        columns = [
            *table.columns,
            pack_binary_column(doc_freqs, sizes),
            pack_binary_column(is_first, sizes),
        ]
        result = pa.table(
            columns,
            names=["id", "stretch", "shingles", "is_open", "holders", "is_first"],
        )
        return result.take(distinct(shared.row))

    hash_counts = stored(count_shared_hashes(ranges))
    shared_ranges = stored(
        map_shared_hashes(ranges, hash_counts, add_doc_freqs, _COUNTED)
    )
    delete_checkpoints(ranges, hash_counts)
    return shared_ranges


def _build_shingle_postings(ranges: DataFrame) -> DataFrame:
    """Build an inverted index of shared shingles, with their first position (``place``) in each range.

    ``turn`` is the round in which a posting is searched. A shingle's first document is searched in round 0, and about
    ``_WIDENING ** n`` of its documents have been searched after round n.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            doc_freqs, sizes = unpack_binary_column(batch["holders"], np.int64)
            shared_idx = np.flatnonzero(doc_freqs)
            row_idx = np.arange(len(sizes)).repeat(sizes)[shared_idx]
            shingles = unpack_binary_column(batch["shingles"], np.int64)[0][shared_idx]
            _, unique_idx = np.unique(
                row_idx << 32 | np.unique(shingles, return_inverse=True)[1],
                return_index=True,
            )
            shared_idx = shared_idx[unique_idx]
            row_idx = row_idx[unique_idx]
            row_offsets = batch["stretch"].to_numpy() - sizes.cumsum() + sizes
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_idx),
                    "stretch": batch["stretch"].take(row_idx),
                    "shingle": shingles[unique_idx],
                    "place": (shared_idx + row_offsets[row_idx]).astype(np.int32),
                    "holders": doc_freqs[shared_idx],
                    "is_first": unpack_binary_column(batch["is_first"], bool)[0][
                        shared_idx
                    ],
                }
            )

    schema = (
        "id long, stretch int, shingle long, place int, holders long, is_first boolean"
    )
    postings = map_batches(ranges.drop("is_open"), emit_postings, schema)
    rank = F.greatest(
        F.pmod(F.xxhash64("id"), F.lit(1 << 32)) / (1 << 32) * F.col("holders"),
        F.lit(2),
    )
    round_idx = F.when(F.col("is_first"), 0).otherwise(
        F.ceil(F.log(float(_WIDENING), rank))
    )
    return postings.withColumn("turn", round_idx).drop("holders", "is_first")


def _build_probes(ranges: DataFrame, repetition: RepetitionConfig) -> DataFrame:
    """Build a probe for each span where a passage could cover an uncovered shingle; ``marks`` flags those to query.

    Every shingle that a passage shares with its source is at least as frequent as the rarest one it shares. A shingle
    is therefore queried only where shingles at least as frequent, bucketed by powers of two, could form a passage.
    """
    tail_words = repetition.shingle_words - 1

    def generate_probes(doc_id: int, offset: int, *columns: bytes) -> Iterator[tuple]:
        shingles, is_open, doc_freqs, is_first = map(
            np.frombuffer, columns, (np.int64, bool, np.int64, bool)
        )
        counts = doc_freqs * ~is_first
        if not (is_open := is_open & (counts > 0)).any():
            return
        first_indices = _first_occurrence_indices(shingles)
        freq_buckets = np.frexp(counts)[1]
        for bucket in distinct(
            freq_buckets[
                (counts > 0) & (freq_buckets <= freq_buckets[is_open].max(initial=0))
            ]
        ):
            is_frequent = freq_buckets >= bucket
            for low, high in _find_feasible_spans(
                is_frequent, first_indices, repetition
            ):
                query_idx = low + np.flatnonzero(freq_buckets[low:high] == bucket)
                if len(query_idx) and len(
                    uncovered_idx := low
                    + np.flatnonzero(is_open[low:high] & is_frequent[low:high])
                ):
                    query_idx = query_idx[
                        np.unique(shingles[query_idx], return_index=True)[1]
                    ]
                    chunk_start, chunk_end = _align_to_chunks(low, high + tail_words)
                    probe_shingles = shingles[chunk_start : chunk_end - tail_words]
                    query_freqs = np.zeros_like(probe_shingles)
                    is_uncovered = np.zeros(len(probe_shingles), bool)
                    (
                        query_freqs[query_idx - chunk_start],
                        is_uncovered[uncovered_idx - chunk_start],
                    ) = (counts[query_idx], True)
                    yield _make_probe_row(
                        doc_id,
                        offset + low,
                        offset + high + tail_words,
                        probe_shingles,
                        query_freqs,
                        is_uncovered,
                    )

    return map_rows(
        ranges,
        lambda rows: (probe for row in rows for probe in generate_probes(*row)),
        _PROBES,
    )


def _make_probe_row(
    doc_id: int,
    start: int,
    end: int,
    shingles: np.ndarray,
    holders: np.ndarray,
    is_open: np.ndarray,
) -> tuple:
    """Build a probe row that queries the shingles with a nonzero document frequency in ``holders``.

    The smallest queried hash is the grouping key (``leader``), which similar probes share.
    """
    is_queried = holders > 0
    return (
        doc_id,
        shingles[is_queried].min(),
        start,
        end,
        *(values.tobytes() for values in (shingles, is_queried, holders, is_open)),
    )


def _filter_unresolved_probes(
    probes: DataFrame,
    passages: DataFrame,
    max_searched_freq: int,
    repetition: RepetitionConfig,
) -> DataFrame:
    """Keep probes not covered by ``passages``, querying only shingles in more than ``max_searched_freq`` documents."""

    def filter_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, start, end, shingle_bytes, doc_freqs, was_open, spans in rows:
            shingles = np.frombuffer(shingle_bytes, np.int64)
            doc_freqs = np.frombuffer(doc_freqs, np.int64)
            offset, _ = _align_to_chunks(start, end)
            is_open = np.frombuffer(was_open, bool) & _uncovered_mask(
                len(shingles), offset, spans, repetition
            )
            if is_open.any() and doc_freqs.max() > max_searched_freq:
                yield _make_probe_row(
                    doc_id,
                    start,
                    end,
                    shingles,
                    doc_freqs * (doc_freqs > max_searched_freq),
                    is_open,
                )

    return map_rows(
        _with_passage_spans(probes.drop("leader", "marks"), passages),
        filter_rows,
        _PROBES,
    )


def _find_source_candidates(
    probes: DataFrame, holders: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """For each ``leader``, find the ranges in the postings (``holders``) that contain its probes' query shingles.

    Each row has the word range to fetch and a bitmap of matching positions (``places``). A shingle is looked up once
    per ``leader``, regardless of how many probes query it.
    """

    def extract_query_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, group_key, start, end, shingles, marks in rows:
            query_idx, (offset, _) = np.flatnonzero(
                np.frombuffer(marks, bool)
            ), _align_to_chunks(start, end)
            yield doc_id, group_key, start, end, np.frombuffer(shingles, np.int64)[
                query_idx
            ], query_idx + offset

    schema = "id long, leader long, start int, end int, shingles array<long>, places array<long>"
    queries = map_rows(
        probes.drop("holders", "is_open"), extract_query_shingles, schema
    ).selectExpr(
        "id",
        "leader",
        "start",
        "end",
        "inline(arrays_zip(shingles, places)) AS (shingle, at)",
    )
    extent_aggs = [
        F.expr("max(at - start) AS before"),
        F.expr("max(end - at) AS after"),
    ]
    distinct_queries = queries.groupBy("leader", "shingle").agg(
        F.max("id").alias("last"), *extent_aggs
    )
    hits = distinct_queries.join(holders.hint("merge"), "shingle").filter("id < last")
    bitmaps = hits.groupBy(
        "id", "leader", "stretch", F.expr("place DIV 64 AS block")
    ).agg(
        F.expr("min(place - before) AS start"),
        F.expr("max(place + after) AS end"),
        F.expr("bit_or(shiftleft(1L, place % 64)) AS bits"),
    )
    source_candidates = bitmaps.groupBy("id", "leader", "stretch").agg(
        (F.min("start") - repetition.margin).alias("start"),
        (F.max("end") + repetition.margin).alias("end"),
        F.flatten(F.collect_list(F.array("block", "bits"))).alias("places"),
    )
    return source_candidates.drop("stretch")


def _match_probes_to_sources(
    probes: DataFrame,
    source_candidates: DataFrame,
    texts: DataFrame,
    repetition: RepetitionConfig,
) -> DataFrame:
    """Find the passages shared by each ``leader``'s probes and source candidates, using a block nested loop join."""

    def slice_shingles(
        doc_shingles: np.ndarray,
        doc_id: int,
        group_key: int,
        start: int,
        end: int,
        bitmap: list[int],
    ) -> tuple:
        start, end = _align_to_chunks(start, end)
        shingles = doc_shingles[start : end - repetition.shingle_words + 1]
        set_bits = np.flatnonzero(
            np.unpackbits(
                np.array(bitmap[1::2], "<i8").view(np.uint8), bitorder="little"
            )
        )
        marks = np.zeros(len(shingles), bool)
        marks[np.array(bitmap[::2])[set_bits // 64] * 64 + set_bits % 64 - start] = True
        return doc_id, group_key, start, end, shingles.tobytes(), marks.tobytes()

    def count_blocks(df: DataFrame, count_column: str) -> DataFrame:
        num_blocks = F.ceil(F.sum(F.col("end") - F.col("start")) / _BLOCK_WORDS)
        return df.groupBy("leader").agg(
            F.least(num_blocks, F.count("*")).alias(count_column)
        )

    block_counts = (
        count_blocks(probes, "probes")
        .join(count_blocks(source_candidates, "offers"), "leader", "left")
        .fillna(1, "offers")
    )
    skewed_keys = broadcast_if_small(
        stored(block_counts.filter("probes > 1 OR offers > 1"))
    )

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        with_counts = df.join(skewed_keys, "leader", "left").fillna(
            1, [salt_column, replica_column]
        )
        salted = with_counts.withColumns(
            {
                salt_column: F.pmod(F.xxhash64("start", "id"), salt_column),
                "is_probe": F.lit(salt_column == "probes"),
            }
        )
        return salted.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1))
        )

    salted_probes = salt_and_replicate(
        probes.drop("holders", "is_open"), "probes", "offers"
    )
    combined = salted_probes.unionByName(
        salt_and_replicate(
            _map_document_shingles(
                source_candidates, texts, slice_shingles, _MARKED, repetition
            ),
            "offers",
            "probes",
        )
    )
    keys = ["leader", "probes", "offers"]
    return map_groups(
        combined,
        keys,
        lambda rows: _compare_blocks(rows, repetition),
        f"id long, {_PASSAGE}",
    )


def _compare_blocks(
    rows: Iterator[tuple], repetition: RepetitionConfig
) -> Iterator[tuple]:
    """Yield each probe's passages from earlier sources that share a marked shingle, keeping the earliest per span."""
    probes, source_rows = [], []
    for *_, doc_id, start, end, shingle_bytes, marks, is_probe in rows:
        row = (
            doc_id,
            start,
            end,
            np.frombuffer(shingle_bytes, np.int64),
            np.frombuffer(marks, bool),
        )
        (probes if is_probe else source_rows).append(row)
    if not probes or not source_rows:
        return
    source_ids, offsets, _, source_shingles, marks = zip(
        *sorted(source_rows, key=lambda source_row: source_row[0])
    )
    sources = SourceShingles(source_shingles, offsets)
    marked_idx = np.flatnonzero(np.concatenate(marks))
    marked_sources, (unique_hashes, inverse) = sources.owners[marked_idx], np.unique(
        sources.values[marked_idx], return_inverse=True
    )
    marked_doc_ids = np.array(source_ids)[marked_sources]
    source_positions = marked_idx - sources.origins[marked_sources]
    for doc_id, start, end, shingles, is_queried in probes:
        query_idx, (offset, _) = np.flatnonzero(is_queried), _align_to_chunks(
            start, end
        )
        hash_idx = unique_hashes.searchsorted(shingles[query_idx])
        probe_positions = np.full(len(unique_hashes), -1)
        in_sources = unique_hashes.take(hash_idx, mode="clip") == shingles[query_idx]
        probe_positions[hash_idx[in_sources]] = offset + query_idx[in_sources]
        hits = np.flatnonzero(
            probe_positions[inverse[: marked_doc_ids.searchsorted(doc_id)]] >= 0
        )
        if not len(hits):
            continue
        shifts = source_positions[hits] - probe_positions[inverse[hits]]
        hit_sources = marked_sources[hits]
        group_starts = np.flatnonzero(
            np.append(True, hit_sources[1:] != hit_sources[:-1])
        )
        low = start + np.minimum.reduceat(shifts, group_starts)
        high = end + np.maximum.reduceat(shifts, group_starts)
        search_ranges = _align_to_chunks(
            low - repetition.margin, high + repetition.margin
        )
        candidates, earliest_by_span = (
            np.stack([hit_sources[group_starts], low, high, *search_ranges]),
            {},
        )
        for start_word, end_word, source_idx, *rest in sources.passages(
            shingles, offset, (start, end), candidates, repetition
        ):
            source = source_ids[source_idx], *rest
            earliest_by_span[start_word, end_word] = min(
                earliest_by_span.get((start_word, end_word), source), source
            )
        yield from (
            (doc_id, *span, *source) for span, source in earliest_by_span.items()
        )


def _find_feasible_spans(
    is_shared: np.ndarray, first_indices: np.ndarray, repetition: RepetitionConfig
) -> list[tuple]:
    """Return shingle spans that contain every possible passage, assuming its source has at most the shared shingles.

    A gap is penalized on both sides, since the source needs shingles of its own to bridge it.
    """
    positions = np.arange(len(first_indices))
    slack_percent = 100 - repetition.percent
    is_unmatched = ~is_shared & (positions == first_indices)
    # Shared shingles offset only a limited number of unmatched ones; exit early if the span would still be too short.
    shortfall = (
        repetition.min_shingles - len(first_indices) + np.count_nonzero(is_unmatched)
    )
    if repetition.percent * shortfall > slack_percent * np.count_nonzero(is_shared):
        return []
    unmatched_counts = np.cumsum(is_unmatched)
    gap_lengths = unmatched_counts - np.maximum.accumulate(unmatched_counts * is_shared)
    costs = 1 + ((gap_lengths > 1) & (gap_lengths <= repetition.shingle_words))
    # Each distinct shared shingle offsets a gap only once, regardless of how often it repeats.
    costs[
        repetition.percent * gap_lengths
        > slack_percent * len(distinct(first_indices[is_shared]))
    ] = 100 * len(first_indices)
    scores = np.where(
        is_shared, slack_percent, -repetition.percent * costs * is_unmatched
    )
    shared_idx = np.flatnonzero(is_shared)
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    suffix_max = np.maximum.accumulate(prefix_sums[shared_idx + 1][::-1])[::-1]
    ends = (
        shared_idx[np.searchsorted(-suffix_max, -prefix_sums[shared_idx], "right") - 1]
        + 1
    )
    is_long_enough = ends - shared_idx >= repetition.min_shingles
    if not is_long_enough.any():
        return []
    starts = shared_idx[is_long_enough]
    ends = np.maximum.accumulate(ends[is_long_enough])
    is_disjoint = starts[1:] >= ends[:-1]
    return list(
        zip(starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)])
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage of the same document; for equal spans, keep the earliest source."""
    window_spec = Window.partitionBy("id").orderBy(
        "start_word", F.desc("end_word"), *passages.columns[3:]
    )
    max_previous_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reached", F.zeroifnull(max_previous_end))
        .filter("end_word > reached")
        .drop("reached")
    )
