"""Byte-level BPE encoding and decoding using tiktoken and a local rank file. No shuffle is required."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame

from casemill.llm.batches import map_last_column
from casemill.llm.expressions import sanitize_text

# Pre-tokenization pattern. Bytes merge only within a match: contractions, letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches non-whitespace before whitespace, or a Latin letter, digit, kana or Chinese character before punctuation.
# A pre-token always ends there and SPLIT_PATTERN has no lookbehind, so splitting there does not change the tokens.
_SAFE_CHUNK_BOUNDARY = re.compile(
    r"\S(?=[ \t\r\n])|[0-9A-Za-z\u3041-\u3093\u4e00-\u9fa5](?=[!-/:-@\[-`{-~\u3001\u3002\uff0c])"
)

TOKEN_ID_DTYPE = np.dtype("<u4")


class BytePairCodec:
    """BPE tokenizer without special tokens. Its vocabulary is serialized to executors, so they need no rank file.

    Texts are encoded in chunks of about ``chunk_chars`` characters to bound memory usage without changing token ids.
    """

    def __init__(
        self, rank_file: str, folder: str | None = None, chunk_chars: int = 1 << 15
    ):
        """Load ``rank_file``, resolving a relative path against ``folder`` (default: ``$TOKENIZER_DIR``)."""
        self._ranks = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), rank_file
        ).read_bytes()
        self._chunk_chars = chunk_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_encodings": {}}

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``."""
        return np.concatenate(
            [
                np.array(self._encode_chunk(chunk), TOKEN_ID_DTYPE)
                for chunk in self._chunks(text)
            ]
        )

    def decode(self, token_ids: Sequence[int]) -> bytes:
        """Decode ``token_ids`` to raw bytes, which may contain partial characters. Unknown ids raise ``KeyError``."""
        return self._encoding(SPLIT_PATTERN).decode_bytes(token_ids)

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_CHUNK_BOUNDARY.search(text, start + self._chunk_chars):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._encoding(SPLIT_PATTERN).encode_ordinary(chunk)
        # A chunk this long can overflow tiktoken's regex engine, so pre-tokenize it here and encode each piece.
        encoding = self._encoding(r"(?s).+")
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, chunk)
            for token in encoding.encode_ordinary(piece)
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            lines = (line.rpartition(b" ") for line in self._ranks.splitlines() if line)
            ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
            encoding = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            self._encodings[pattern] = encoding
        return self._encodings[pattern]


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_tokens`` and ``token_ids`` for every row, regardless of id. Null text yields no tokens."""

    def encode(text: str) -> tuple:
        token_ids = codec.encode(text)
        return len(token_ids), token_ids.astype(np.int32)

    texts = docs.select(id_column, sanitize_text(text_column).alias("_text"))
    return map_last_column(texts, encode, "n_tokens bigint, token_ids array<int>")


def decode_tokens(
    encoded: DataFrame,
    codec: BytePairCodec,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Return the id and ``decoded`` bytes for every row. Null arrays and null elements yield no bytes."""

    def decode(token_ids: list[int | None] | None) -> tuple:
        return (
            codec.decode([token for token in token_ids or () if token is not None]),
        )

    return map_last_column(
        encoded.select(id_column, tokens_column), decode, "decoded binary"
    )


def round_trip(
    docs: DataFrame,
    codec: BytePairCodec,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode in one pass, so callers can verify that tokenization is lossless on a corpus.

    Returns one row per input row: the id, ``n_tokens``, ``packed_ids`` (little-endian uint32, the format that training
    loaders memory-map) and the bytes ``decoded`` from those ids. Null text is treated as empty.
    """

    def encode_and_decode(text: str) -> tuple:
        token_ids = codec.encode(text)
        return len(token_ids), token_ids.tobytes(), codec.decode(token_ids.tolist())

    texts = docs.select(id_column, sanitize_text(text_column).alias("_text"))
    return map_last_column(
        texts, encode_and_decode, "n_tokens bigint, packed_ids binary, decoded binary"
    )
