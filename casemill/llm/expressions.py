"""Column expressions for words and spans. Their cost scales linearly with text length."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.columns import ColumnOrName, as_column

# Word separator sets. Non-ASCII characters are always treated as word characters.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def sanitize_text(column: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(as_column(column), F.lit("")))


def word_pattern(separators: bytes) -> str:
    """Build a regex matching one word. Listing each separator allows a bitmap lookup, which is faster than ranges."""
    return "[^" + "".join(f"\\x{code:02X}" for code in separators) + "]+"


def split_words(text: Column, separators: bytes) -> Column:
    """Split ``text`` into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(word_pattern(separators)), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return (
        F.when(is_ascii, F.lower(text))
        .when(text.rlike("[A-Z]"), translated)
        .otherwise(text)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array lambda call."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def join_distinct(values: Column) -> Column:
    """Cast array elements to strings, then deduplicate, sort and join them with commas."""
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the ``start`` and ``end`` of each range up to ``length`` not covered by ``spans``, which may overlap.

    Ends are exclusive. The leading and trailing gaps are always included, even if empty.
    """
    # With starts and ends sorted independently, a gap exists wherever the nth end precedes the (n + 1)th start.
    starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    ends = F.concat(F.sort_array(spans["start"]), F.array(length))
    pairs = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(
        pairs,
        lambda gap, index: (gap["start"] < gap["end"])
        | (index == 0)
        | (index == F.size(spans)),
    )


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one of ``spans``."""

    def count_covered(spans: Column) -> Column:
        max_end = F.coalesce(F.array_max(spans["end"]), F.lit(0))
        return F.aggregate(
            gaps(spans, max_end),
            max_end.cast("long"),
            lambda acc, gap: acc - gap["end"] + gap["start"],
        )

    return bind_once(spans, count_covered)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each run of overlapping or adjacent ``spans`` in ``text`` with ``replacement``.

    Offsets are zero-based code points. If ``spans`` is null, the text is returned unchanged.
    """

    def extract_segments(code_points: Column) -> Column:
        def decode_segment(gap: Column) -> Column:
            segment_bytes = code_points.substr(
                4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment_bytes), "UTF-32")

        return F.transform(gaps(spans, F.length(text)), decode_segment)

    # Indexing into UTF-8 requires a scan from the start, so slice the segments from fixed-width UTF-32 instead.
    segments = bind_once(F.encode(sanitize_text(text), "UTF-32"), extract_segments)
    return F.when(spans.isNull(), text).otherwise(F.array_join(segments, replacement))
