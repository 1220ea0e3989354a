"""Detect benchmark passages in training documents with a positional inverted index, using only DataFrame functions.

The postings of the training corpus are materialized and counted per term. For each benchmark window, the posting
lists of its two rarest terms are aligned by their distance and intersected, once per distinct term pair. The posting
lists of common terms, which make up most of the index, are never joined: the few remaining candidate positions are
verified word by word against the document itself.

Words are delimited by ASCII punctuation, control characters and spaces. Only ASCII letters are lowercased.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.expressions import (
    NON_ALPHANUMERIC,
    bind_once,
    covered_length,
    ascii_lower,
    split_words,
    sanitize_text,
)
from casemill.llm.tables import broadcast_if_small, stored, join_findings

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each distinct ``width``-word n-gram in the benchmark as ``window`` (hash), ``phrase`` and ``item_ids``.

    An item shorter than ``width`` yields one window, and an item with no words yields none. Items with a null id are
    still searched for but are omitted from ``item_ids``. Duplicate items count once.
    """
    words = split_words(ascii_lower(sanitize_text(text_column)), NON_ALPHANUMERIC)
    items = benchmark.select(
        F.col(id_column).alias("item_id"), words.alias("words")
    ).filter(F.size("words") > 0)
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    )
    phrases = items.withColumn("start", starts).select(
        "item_id", F.slice("words", "start", width).alias("phrase")
    )
    windows = phrases.groupBy("phrase").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return stored(windows.withColumn("window", F.xxhash64("phrase")))


def build_index(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    only_for: DataFrame | None = None,
) -> DataFrame:
    """Build a positional inverted index with ``term`` (word hash), ``key`` (document hash) and ``position``.

    Write it once to reuse it across benchmarks. Pass windows as ``only_for`` to index only the terms they contain.
    """
    words = split_words(sanitize_text(text_column), NON_ALPHANUMERIC)
    postings = (
        docs.select(
            F.xxhash64(id_column, text_column).alias("key"), words.alias("words")
        )
        .select("key", F.posexplode_outer("words").alias("position", "word"))
        .filter(F.isnotnull("position"))
        .select(F.xxhash64(ascii_lower(F.col("word"))).alias("term"), "key", "position")
    )
    if only_for is None:
        return postings
    return postings.join(
        broadcast_if_small(
            stored(_explode_window_terms(only_for).select("term").distinct())
        ),
        "term",
        "left_semi",
    )


def find_contamination(
    docs: DataFrame,
    windows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    slop: int = 2,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the id, ``n_words``, ``n_hit``, ``item_ids``, ``near_item_ids`` and ``matches`` for every row.

    Each match has ``start`` and exclusive ``end`` word positions, ``item_ids`` and an ``exact`` flag. If the flag is
    false it is a proximity match: every word of the window is within ``slop`` positions of its expected position
    relative to the window's rarest word, which tolerates inserted or swapped words. ``n_hit`` counts the words covered
    by exact matches, ``item_ids`` lists their items, and ``near_item_ids`` lists items with only proximity matches.

    ``index`` is the materialized output of :func:`build_index` for ``docs`` and is built if omitted. Each row is
    matched on its own text, even if its id is null or duplicated. Null text has no words.
    """
    with_matches = _find_matches(docs, windows, id_column, text_column, slop, index)
    exact_matches = F.filter("matches", lambda match: match["exact"])
    return with_matches.select(
        F.col("row")[id_column].alias(id_column),
        F.size(split_words(sanitize_text(F.col("row")[text_column]), NON_ALPHANUMERIC))
        .cast("long")
        .alias("n_words"),
        covered_length(exact_matches).alias("n_hit"),
        _distinct_item_ids(exact_matches).alias("item_ids"),
        F.array_except(
            _distinct_item_ids(F.col("matches")), _distinct_item_ids(exact_matches)
        ).alias("near_item_ids"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    windows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match. By default only exact matches count."""
    return (
        _find_matches(docs, windows, id_column, text_column, slop, index)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame,
    windows: DataFrame,
    id_column: str,
    text_column: str,
    slop: int,
    index: DataFrame | None,
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct with its ``matches``."""
    if index is None:
        index = stored(build_index(docs, id_column, text_column, only_for=windows))
    candidate_starts = _intersect_postings(
        index, _find_rarest_terms(index, windows), slop
    )
    candidates = (
        candidate_starts.groupBy("key", "window")
        .agg(F.collect_set("start").alias("starts"))
        .join(windows, "window")
        .groupBy("key")
        .agg(
            F.collect_list(F.struct("phrase", "item_ids", "starts")).alias("candidates")
        )
    )
    joined = join_findings(docs, F.xxhash64(id_column, text_column), stored(candidates))
    words = split_words(
        ascii_lower(sanitize_text(F.col("row")[text_column])), NON_ALPHANUMERIC
    )
    verified = bind_once(
        words, lambda words: _verify_candidates(words, F.col("candidates"), slop)
    )
    return joined.select(
        "row",
        F.when(F.isnull("candidates"), F.array()).otherwise(verified).alias("matches"),
    )


def _explode_window_terms(windows: DataFrame) -> DataFrame:
    words = windows.select("window", F.posexplode("phrase").alias("offset", "word"))
    return words.select("window", "offset", F.xxhash64("word").alias("term"))


def _find_rarest_terms(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each ``window``'s ``rarest`` term and its ``offset``, plus the ``second`` rarest and their ``distance``.

    Windows with a term missing from the index are dropped. Adjacent windows of an item usually have the same two
    terms and therefore share a ``pair`` key.
    """
    terms = _explode_window_terms(windows)
    term_counts = stored(
        index.groupBy("term").count().join(terms.select("term").distinct(), "term")
    )
    with_counts = terms.join(broadcast_if_small(term_counts), "term", "left").fillna(
        {"count": 0}
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
    ranked = with_counts.groupBy("window").agg(rarest_first.alias("terms"))
    rarest = F.get("terms", 0)
    second = F.coalesce(F.get("terms", 1), F.get("terms", 0))
    probes = ranked.filter(rarest["count"] > 0).select(
        "window",
        rarest["offset"].alias("offset"),
        rarest["term"].alias("rarest"),
        second["term"].alias("second"),
        (second["offset"] - rarest["offset"]).alias("distance"),
    )
    return stored(probes.withColumn("pair", F.xxhash64("rarest", "second", "distance")))


def _intersect_postings(index: DataFrame, probes: DataFrame, slop: int) -> DataFrame:
    """Return the ``key``, ``window`` and ``start`` of each position where both posting lists align within ``slop``.

    The second list is aggregated into one bitmap per 64-position bucket before the shuffle. Each posting in the first
    list then joins at most one row per bucket, even if a document is duplicated or contains both terms many times.
    """
    pairs = broadcast_if_small(stored(probes.drop("window", "offset").distinct()))

    def get_postings(term_column: str, position: Column) -> DataFrame:
        return index.join(pairs.withColumnRenamed(term_column, "term"), "term").select(
            "key", "pair", position.alias("at")
        )

    def to_bucket(position: Column) -> Column:
        return F.shiftright(position, 6)

    anchor = F.col("at")
    join_keys = ["key", "pair", "stretch"]
    nearby_buckets = F.explode(
        F.sequence(to_bucket(anchor - slop), to_bucket(anchor + slop))
    )
    first = get_postings("rarest", F.col("position")).withColumn(
        "stretch", nearby_buckets
    )
    second = get_postings("second", F.col("position") - F.col("distance")).withColumn(
        "stretch", to_bucket(anchor)
    )
    bitmaps = second.groupBy(join_keys).agg(
        F.expr("bit_or(shiftleft(1L, at & 63)) AS places")
    )
    bit_offset = anchor - 64 * F.col("stretch")
    bounds = {
        "low": F.greatest(bit_offset - slop, F.lit(0)),
        "high": F.least(bit_offset + slop, F.lit(63)),
    }
    joined = first.join(bitmaps, join_keys).withColumns(bounds)
    aligned = joined.filter(
        "shiftleft(shiftrightunsigned(places, low), 63 - high + low) != 0"
    )
    return aligned.join(broadcast_if_small(probes), "pair").selectExpr(
        "key", "window", "at - offset AS start"
    )


def _verify_candidates(words: Column, candidates: Column, slop: int) -> Column:
    def matches_at(phrase: Column, start: Column, max_shift: int) -> Column:
        def is_absent(word: Column, offset: Column) -> Column:
            nearby_words = [
                F.get(words, start + offset + shift)
                for shift in range(-max_shift, max_shift + 1)
            ]
            return ~reduce(
                or_, [word.eqNullSafe(doc_word) for doc_word in nearby_words]
            )

        return F.size(F.filter(phrase, is_absent)) == 0

    def verify_candidate(candidate: Column) -> Column:
        phrase = candidate["phrase"]

        def build_match(start: Column) -> Column:
            return F.struct(
                F.greatest(start, F.lit(0)).alias("start"),
                F.least(start + F.size(phrase), F.size(words)).alias("end"),
                matches_at(phrase, start, 0).alias("exact"),
                candidate["item_ids"].alias("item_ids"),
            )

        return F.transform(
            F.filter(
                candidate["starts"], lambda start: matches_at(phrase, start, slop)
            ),
            build_match,
        )

    return F.sort_array(F.flatten(F.transform(candidates, verify_candidate)))


def _distinct_item_ids(matches: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(matches["item_ids"])))
