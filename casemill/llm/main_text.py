"""Extract the main text of web pages by removing template text that repeats across a host's pages.

Pages are first parsed into text blocks to avoid shuffling markup. Boilerplate identifiable from the markup is dropped
at this stage, because rotating ads, user comments and the menus of single-page hosts never repeat. The token streams
of each host's pages are then concatenated, and a suffix array finds long substrings shared by many distinct pages.
Blocks covered by those substrings are removed, and the remaining blocks are kept.

Hosts too large for one task are split into partitions, each with its own suffix array. A substring that occurs on n of
a host's pages occurs on at least n / parts pages of some partition, so the combined candidates cover the whole
template. Candidates are then counted across all of the host's pages, making the result independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.batches import map_groups, map_last_column, map_rows
from casemill.llm.expressions import sanitize_text
from casemill.llm.hashing import HashSequences, rolling_hashes, hash_words
from casemill.llm.html_blocks import HINTED, MAIN, extract_text_blocks
from casemill.llm.suffix_array import find_shared_substrings
from casemill.llm.tables import broadcast_if_small, stored
from casemill.llm.url_filter import url_host
from casemill.operators.joins import lookup_join

# Sentinel token prepended to every block, so a sequence of short blocks is as distinctive as one long block.
_BLOCK_START = b"\x00 "


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for classifying repeated text as part of a host's template.

    A block is template text if at least a ``min_cover`` fraction of its tokens fall in n-grams of length
    ``min_tokens`` that occur on at least ``min_pages`` and ``min_percent`` percent of the host's distinct pages. The
    stricter ``*_in_article`` thresholds apply inside article and main elements, because articles quote and copy each
    other. ``part_bytes`` and ``part_pages`` set the approximate size of each suffix array partition and do not affect
    the result.
    """

    min_tokens: int = 6
    min_cover: float = 0.8
    min_pages: int = 3
    min_percent: int = 40
    min_pages_in_article: int = 10
    min_percent_in_article: int = 80
    part_bytes: int = 4 << 20
    part_pages: int = 512


def extract_main_text(
    pages: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the id, URL, main ``text`` and ``n_template_blocks`` (template blocks removed) for each input row.

    Blocks are joined with newlines. If the markup identifies an article, only the article is extracted. Pages with
    identical blocks are counted once. An article that would lose nearly all of its text is treated as a duplicate and
    left intact. Null or empty HTML yields empty text. Pages without a host are grouped as a single host. Ids may be
    null or duplicated.
    """

    def parse_page(html: str) -> tuple:
        blocks = extract_text_blocks(html)
        text = "\n".join(text for _, text in blocks).encode()
        return (
            bytes(mark for mark, _ in blocks),
            text,
            xxhash.xxh3_64_digest(text),
            len(text),
        )

    def clean_page(page: dict) -> tuple:
        return _remove_template_blocks(config, **page) if page["blocks"] else ("", 0)

    columns = [
        F.xxhash64(url_host(url_column)),
        id_column,
        url_column,
        sanitize_text(html_column),
    ]
    raw_df = pages.select(*columns).toDF("host", "id", "url", "html")
    parsed_df = stored(
        map_last_column(
            raw_df, parse_page, "marks binary, blocks binary, digest binary, size int"
        ),
        "zstd",
    )
    non_empty_df = parsed_df.filter("size > 0")
    hosts = _find_eligible_hosts(non_empty_df, config)
    templates = _verify_template_candidates(
        non_empty_df,
        _find_template_candidates(non_empty_df, hosts, config),
        hosts,
        config,
    )
    page_struct = F.struct("marks", "blocks", "anywhere", "in_article").alias("page")
    joined_df = lookup_join(parsed_df, templates, "host").select(
        "id", "url", page_struct
    )
    cleaned_df = map_last_column(
        joined_df, clean_page, "text string, n_template_blocks int"
    )
    return cleaned_df.toDF(id_column, url_column, "text", "n_template_blocks")


def _find_eligible_hosts(pages: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return the hosts with enough pages for template detection, with their partition counts and page thresholds."""

    def page_threshold(min_pages: int, min_percent: int) -> Column:
        return F.greatest(F.lit(min_pages), F.ceil(F.count("*") * min_percent / 100))

    # Cap the weight so a partition gets several pages even if they are huge; otherwise all text becomes a candidate.
    weight = F.greatest(
        F.least(F.col("size") / config.part_bytes, F.lit(1 / 8)),
        F.lit(1 / config.part_pages),
    )
    pages_by_host = pages.select("host", "digest", "size").distinct().groupBy("host")
    host_stats = pages_by_host.agg(
        F.count("*").alias("pages"),
        F.ceil(F.sum(weight)).alias("parts"),
        page_threshold(config.min_pages, config.min_percent).alias("needed"),
        page_threshold(
            config.min_pages_in_article, config.min_percent_in_article
        ).alias("needed_in_article"),
    )
    return broadcast_if_small(stored(host_stats.filter("pages >= needed")))


def _find_template_candidates(
    pages: DataFrame, hosts: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return, per ``host``, the hashes of token n-grams (``runs``) that are frequent in at least one partition."""

    def deduplicate_and_compress(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen = set()
        for host, partition_id, min_support, digest, blocks in rows:
            if (host, digest) not in seen:
                seen.add((host, digest))
                yield host, partition_id, min_support, zstandard.compress(blocks)

    def find_frequent_ngrams(rows: Iterator[tuple]) -> list[tuple]:
        (host, *_), _, (min_support, *_), compressed_pages = zip(*set(rows))
        texts = [
            zstandard.decompress(page).replace(b"\n", b" " + _BLOCK_START)
            for page in compressed_pages
        ]
        tokens = _tokenize_blocks(texts)
        starts = find_shared_substrings(
            tokens.values,
            np.diff(tokens.bounds),
            config.min_tokens,
            math.ceil(min_support),
        )
        return [(host, _hash_token_ngrams(tokens, config)[starts])]

    partitioned_df = pages.join(hosts, "host").selectExpr(
        "host", "pmod(xxhash64(digest), parts)", "needed / parts", "digest", "blocks"
    )
    deduped_df = map_rows(
        partitioned_df,
        deduplicate_and_compress,
        "host bigint, part bigint, enough double, packed binary",
    )
    candidates = map_groups(
        deduped_df,
        ["host", "part"],
        find_frequent_ngrams,
        "host bigint, runs array<bigint>",
    )
    ngrams_df = candidates.select("host", F.explode("runs").alias("run")).distinct()
    return stored(ngrams_df.groupBy("host").agg(F.collect_list("run").alias("runs")))


def _verify_template_candidates(
    pages: DataFrame, candidates: DataFrame, hosts: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return, per ``host``, the n-grams meeting its default (``anywhere``) and article (``in_article``) thresholds."""

    def match_candidates(page: dict) -> tuple:
        return (
            np.intersect1d(
                _hash_token_ngrams(
                    _tokenize_blocks(page["blocks"].split(b"\n")), config
                ),
                page["runs"],
            ),
        )

    joined_df = lookup_join(pages, candidates, "host", "inner").select(
        "host", "digest", F.struct("blocks", "runs")
    )
    matches_df = map_last_column(
        joined_df, match_candidates, "runs array<bigint>"
    ).dropDuplicates(["host", "digest"])
    page_counts = (
        matches_df.select("host", F.explode("runs").alias("run"))
        .groupBy("host", "run")
        .count()
    )
    article_ngrams = F.collect_list(
        F.when(F.col("count") >= F.col("needed_in_article"), F.col("run"))
    )
    frequent_by_host = (
        page_counts.join(hosts, "host").filter("count >= needed").groupBy("host")
    )
    return stored(
        frequent_by_host.agg(
            F.collect_list("run").alias("anywhere"), article_ngrams.alias("in_article")
        )
    )


def _remove_template_blocks(
    config: TemplateConfig,
    marks: bytes,
    blocks: bytes,
    anywhere: list[int] | None,
    in_article: list[int] | None,
) -> tuple[str, int]:
    """Return a page's main text and the number of template blocks removed."""
    texts, max_mark = blocks.split(b"\n"), max(marks)
    is_body = np.frombuffer(marks, np.uint8) == max_mark
    lengths = np.array([len(text) for text in texts])
    is_template = _flag_covered_blocks(
        texts, in_article if max_mark >= MAIN else anywhere, config
    )
    unique_bytes = lengths[is_body & ~is_template].sum()
    # Always trust article and main elements. Trust a class name hint only if it covers most of the page's unique text.
    if max_mark == HINTED and 2 * unique_bytes < lengths[~is_template].sum():
        is_body[:] = True
    elif (max_mark >= MAIN and 4 * unique_bytes < lengths[is_body].sum()) or (
        max_mark == HINTED and not unique_bytes
    ):
        is_template[:] = False
    return b"\n".join(
        compress(texts, is_body & ~is_template)
    ).decode(), np.count_nonzero(is_body & is_template)


def _flag_covered_blocks(
    blocks: Sequence[bytes], ngrams: list[int] | None, config: TemplateConfig
) -> np.ndarray:
    """Return a mask of the blocks whose token coverage by ``ngrams`` is at least ``config.min_cover``."""
    if not ngrams:
        return np.zeros(len(blocks), bool)
    tokens = _tokenize_blocks(blocks)
    starts = np.flatnonzero(np.isin(_hash_token_ngrams(tokens, config), ngrams))
    is_covered = np.zeros(len(tokens.values))
    is_covered[starts[:, None] + np.arange(config.min_tokens)] = 1
    return np.add.reduceat(
        is_covered, tokens.bounds[:-1]
    ) >= config.min_cover * np.diff(tokens.bounds)


def _tokenize_blocks(blocks: Sequence[bytes]) -> HashSequences:
    return hash_words([_BLOCK_START + block for block in blocks])


def _hash_token_ngrams(tokens: HashSequences, config: TemplateConfig) -> np.ndarray:
    return rolling_hashes(tokens.values, config.min_tokens).view(np.int64)
