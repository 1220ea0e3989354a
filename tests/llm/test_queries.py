"""Check the report queries on the sample tables against pure-Python reference implementations."""

import hashlib
import html
import re
import zlib

import pytest

from casemill.llm import queries
from casemill.llm.__main__ import main
from tests.llm.corpus import (
    near_groups,
    compute_ngram_overlap,
    tokenize_alphanumeric,
    runs,
    tokenize_whitespace,
)
from tests.support import assert_rows, read_input_rows


@pytest.fixture(scope="module")
def documents(data_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_input_rows(data_dir, "documents")
    ]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_urls_without_a_rule_are_blocked_by_topic(spark, data_dir):
    verdicts = queries.url_verdicts(spark, data_dir).collect()
    assert len(verdicts) == len(read_input_rows(data_dir, "pages"))
    for row in verdicts:
        topic_verdict = (
            "block"
            if re.search("casino|bets|pills|adult|ads-|spam", row.host)
            else "allow"
        )
        assert row.verdict == queries.URL_RULES.get(row.rule, topic_verdict)


def test_decoded_tokens_match_original_text(spark, data_dir, documents):
    digests = queries.token_digests(spark, data_dir).select("doc_id", "decoded_sha256")
    assert_rows(digests, [(doc_id, digest(text)) for doc_id, text in documents])


def test_near_duplicate_groups_match_reference(spark, data_dir, documents):
    assert_rows(queries.near_copy_groups(spark, data_dir), near_groups(documents, 85))


def test_repeated_passages_cover_exact_duplicates(spark, data_dir, documents):
    first_seen, repeated = {}, set()
    for doc_id, text in sorted(documents):
        for start, ngram in enumerate(runs(tokenize_whitespace(text), 50)):
            if len(ngram) == 50 and first_seen.setdefault(ngram, doc_id) != doc_id:
                repeated.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
    passages = queries.repeated_passages(spark, data_dir).collect()
    covered = {
        (row.doc_id, position)
        for row in passages
        for position in range(row.start_word, row.end_word)
    }
    assert len(repeated) > 1000 and repeated <= covered


def test_benchmark_overlap_matches_reference(spark, data_dir, documents):
    items = [tuple(row.values()) for row in read_input_rows(data_dir, "benchmark")]
    expected = []
    for doc_id, text in documents:
        n_words, n_hits, item_ids = compute_ngram_overlap(text, items)
        expected.append(
            (
                doc_id,
                n_words,
                n_hits,
                len(item_ids),
                digest(",".join(sorted(map(str, item_ids)))),
                n_hits > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_overlap(spark, data_dir).drop("n_near_items"), expected
    )


def test_quality_verdicts_agree_with_labels(spark, data_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    for row in verdicts.values():
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    agreement = [
        verdicts[row["doc_id"]].kept == row["quality"]
        for row in read_input_rows(data_dir, "labels")
    ]
    assert sum(agreement) / len(agreement) > 0.9


def test_license_labels_include_base_phrase_matches(spark, data_dir, documents):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, text in documents:
        words = tokenize_alphanumeric(text)
        ngrams = [
            (start, " ".join(ngram))
            for n in (2, 3)
            for start, ngram in enumerate(runs(words, n))
        ]
        label_by_start = {
            start: phrases[phrase] for start, phrase in ngrams if phrase in phrases
        }
        match_stats = (
            len(label_by_start),
            min(label_by_start, default=None),
            max(label_by_start, default=None),
        )
        expected.append(
            (
                doc_id,
                len(words),
                *match_stats,
                ",".join(sorted(set(label_by_start.values()))),
            )
        )
    labelled = queries.license_labels(spark, data_dir)
    assert_rows(labelled.drop("labels", "score"), expected)
    for row in labelled.filter("n_base > 0").collect():
        assert (
            set(row.base_labels.split(",")) <= set(row.labels.split(","))
            and 0 < row.score <= 1
        )


def test_secret_spans_match_reference(spark, data_dir, documents):
    patterns = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    expected = []
    for doc_id, text in documents:
        matches = [
            [(kind, *m.span()) for m in re.finditer(p, text) if len(m[1]) >= min_len]
            for kind, p, min_len in patterns
        ]
        spans = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(sum(matches, []), key=lambda span: span[1])
        )
        expected.append((doc_id, *map(len, matches), digest(spans), spans))
    assert_rows(
        queries.secret_spans(spark, data_dir).drop("n_live", "n_shared", "n_examples"),
        expected,
    )


def test_secret_assignment_span_starts_at_key_name(spark, table, tmp_path):
    # These credentials are fake test data.
    cases = {
        f"😀 Token = 'AKIA{'Z' * 16}'": (1, 1, 0, "assign:2:31,access:11:31"),
        f"{'0' * 23}api_key:{'f' * 24}": (1, 0, 2, "hex:0:24,assign:23:55,hex:31:55"),
        "password=short": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    table("doc_id long, text string", enumerate(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, *counts, digest(spans), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert_rows(
        queries.secret_spans(spark, str(tmp_path)).drop(
            "n_live", "n_shared", "n_examples"
        ),
        expected,
    )


def test_page_texts_extracts_article_content(spark, data_dir):
    expected = []
    for page in read_input_rows(data_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir).drop("n_template_blocks"), expected)


def test_shard_placement_via_cli(spark, data_dir, documents, tmp_path):
    main(["shard_placement", "--data", data_dir, "--output", f"{tmp_path}/out"])
    placements = spark.read.parquet(f"{tmp_path}/out")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in documents
    ]
    assert_rows(placements.select("doc_id", "size", "text_crc32"), expected)
    assert {
        row.grown_shard for row in placements.filter("grown_shard != shard").collect()
    } == {8}
