import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm import shared_hashes
from casemill.llm.batches import slice_batches, pack_binary_column, unpack_binary_column
from casemill.llm.shared_hashes import (
    map_into_blocks,
    map_shared_hashes,
    count_shared_hashes,
)
from casemill.llm.tables import stored
from tests.support import assert_rows

HASHES_SCHEMA = "id long, hashes binary, places binary"
SHARED_HASHES_SCHEMA = "id long, hash long, first long, place int, holders long"


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=4), max_size=6),
    st.integers(0, 6),
)
def test_pack_unpack_round_trips_sliced_and_chunked_arrays(rows, offset):
    column = pack_binary_column(
        np.array(sum(rows, []), np.int64),
        np.array([len(row) for row in rows], np.int64),
    )
    rotated = pa.chunked_array([column[offset:], column[:offset]])
    for array, expected in (
        (column[offset:], rows[offset:]),
        (rotated, rows[offset:] + rows[:offset]),
    ):
        values, sizes = unpack_binary_column(array, np.int64)
        assert (values.tolist(), sizes.tolist()) == (
            sum(expected, []),
            [len(row) for row in expected],
        )


@settings(deadline=None)
@given(st.lists(st.binary(max_size=12)), st.integers(1, 10))
def test_slice_batches_bounds_size_and_preserves_rows(texts, target_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.binary())})
    slices = [
        chunk["text"].to_pylist()
        for chunk in slice_batches([batch], "text", target_bytes)
    ]
    assert sum(slices, []) == texts
    assert all(chunk and sum(map(len, chunk[:-1])) <= target_bytes for chunk in slices)


@pytest.mark.parametrize(
    "block_hashes, scattered", [(7, False), (60, True), (1 << 19, False)]
)
def test_first_occurrence_and_row_count_are_independent_of_partitioning(
    table, many_partitions, monkeypatch, block_hashes, scattered
):
    monkeypatch.setattr(shared_hashes, "_BLOCK_HASHES", block_hashes)
    monkeypatch.setattr(shared_hashes, "_BUCKET_HASHES", 50)
    rng = random.Random(block_hashes)
    occurrences_by_hash = defaultdict(list)
    rows = [(5, [], []), (6, [999], [1]), (6, [999], [0])]
    for _ in range(90):
        hashes = [
            -(2**63),
            *rng.choices(range(-300, 300), k=rng.randrange(12)),
        ] * rng.randint(1, 2)
        rows.append(
            (rng.randrange(-20, 40), hashes, rng.sample(range(99), len(hashes)))
        )
    for row_index, (doc_id, hashes, positions) in enumerate(rows):
        for hash_value, position in zip(hashes, positions):
            occurrences_by_hash[hash_value].append((doc_id, position, row_index))
    expected = [
        (
            doc_id,
            hash_value,
            *min(occurrences)[:2],
            len({row_index for *_, row_index in occurrences}),
        )
        for hash_value, occurrences in occurrences_by_hash.items()
        for doc_id, *_ in occurrences
        if min(occurrences)[0] != max(occurrences)[0]
    ]

    def to_arrow_table(block, shared):
        ids = block["id"].take(shared.row)
        hashes = unpack_binary_column(block["hashes"], np.int64)[0][shared.at]
        return pa.table(
            [ids, hashes, *shared[2:]],
            names=["id", "hash", "first", "place", "holders"],
        )

    packed_rows = [
        (n, np.array(values, np.int64).tobytes(), np.array(pos, np.int32).tobytes())
        for n, values, pos in rows
    ]
    blocks = stored(
        map_into_blocks(table(HASHES_SCHEMA, packed_rows), iter, HASHES_SCHEMA)
    )
    hash_counts = count_shared_hashes(blocks.repartition(3) if scattered else blocks)
    assert_rows(
        map_shared_hashes(blocks, hash_counts, to_arrow_table, SHARED_HASHES_SCHEMA),
        expected,
    )


def test_hash_shared_by_all_documents_yields_one_count_per_block(table):
    df = table(HASHES_SCHEMA, [(doc_id, bytes(8), bytes(4)) for doc_id in range(2_000)])
    hash_counts = count_shared_hashes(
        stored(map_into_blocks(df.repartition(3), iter, HASHES_SCHEMA))
    ).collect()
    actual = [
        np.frombuffer(row.tallies, shared_hashes._TALLY)[["first", "holders"]].tolist()
        for row in hash_counts
    ]
    assert actual == [[(0, 2_000)]] * 3
