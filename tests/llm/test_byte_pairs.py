import base64
import os
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_tokens,
    encode_texts,
    round_trip,
)
from casemill.llm.queries import RANK_FILE
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_doc_rows,
    get_executed_plan,
    generate_words,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def eager_cutter():
    return BytePairCodec(RANK_FILE, chunk_chars=2)


@settings(max_examples=500, deadline=None)
@given(
    st.text(
        st.sampled_from("ast're 19\n\t\r.,!é漢の。、\u00a0\u0085\x1c\u2003😀"),
        max_size=40,
    )
)
def test_chunking_does_not_change_tokens(library, eager_cutter, text):
    assert eager_cutter.encode(text).tolist() == library.encode_ordinary(text)


def test_encoding_matches_tiktoken_and_round_trips(table, library):
    rows = (
        make_doc_rows(
            [*EDGE_CASE_TEXTS, "<|endoftext|> it's  42", generate_words(1, 30_000)]
        )
        + [(None, "twice")] * 2
    )
    docs_df = table(f"{DOCS_SCHEMA}, token_ids int", [(*row, 0) for row in rows])
    codec = BytePairCodec(RANK_FILE)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]

    encoded_df = encode_texts(docs_df, codec)
    assert_rows(encoded_df, [(doc_id, len(ids), ids) for doc_id, ids, _ in expected])
    assert_rows(
        decode_tokens(encoded_df, codec),
        [(doc_id, content) for doc_id, _, content in expected],
    )
    packed_rows = [
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), content)
        for doc_id, ids, content in expected
    ]
    assert_rows(round_trip(docs_df, codec), packed_rows)
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert encode_texts(docs_df.limit(0), codec).count() == 0


def test_long_text_without_safe_split_point_round_trips():
    codec = BytePairCodec(RANK_FILE)
    text = "a" + " " * 1_200_000 + "b" * 200_000
    assert codec.decode(codec.encode(text).tolist()) == text.encode()


def test_decoding_returns_raw_bytes_and_skips_nulls(table, library):
    partial_utf8_token = library.encode_single_token(b"\xc3")
    tokens_df = table(
        "doc_id bigint, token_ids array<int>",
        [(1, [partial_utf8_token, None]), (2, None), (3, [])],
    )
    assert_rows(
        decode_tokens(tokens_df, BytePairCodec(RANK_FILE)),
        [(1, b"\xc3"), (2, b""), (3, b"")],
    )
