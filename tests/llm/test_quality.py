import random
from collections import Counter

import numpy as np
import pytest

from casemill.llm.quality import (
    METRIC_COLUMNS,
    PRIOR_STRENGTH_BOUNDS,
    fit_beta_prior,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_doc_rows,
    generate_words,
    tokenize_whitespace,
)
from tests.support import assert_rows

SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
COUNTS_SCHEMA = "documents bigint, failures bigint"


def compute_quality_metrics(text):
    words = tokenize_whitespace(text, lower=False)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(table):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        " \n",
        "#|",
        "\r",
    ]
    noise = ["".join(rng.choices(fragments, k=n)) for n in range(0, 300, 3)]
    rows = make_doc_rows(
        [
            *EDGE_CASE_TEXTS,
            *noise,
            "a a a a a",
            "a a a a a a",
            generate_words(1, 100_000) + generate_words(1, 50),
        ]
    )
    result = evaluate_quality(
        table(SOURCED_DOCS_SCHEMA, [(*row, None) for row in rows])
    )
    assert_rows(
        result.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *compute_quality_metrics(text)) for doc_id, text in rows],
    )


def test_rules_pass_at_threshold_and_fail_beyond_it(table):
    repeated_phrase = generate_words("repeat", 5)
    cases = [
        (generate_words(1, 10), []),
        (generate_words(1, 9), ["too_short"]),
        (repeated_phrase + generate_words(1, 40) + repeated_phrase, []),
        (repeated_phrase + generate_words(1, 39) + repeated_phrase, ["repeated_words"]),
        (generate_words(1, 9) + ["#"], []),
        (generate_words(1, 9) + ["##"], ["symbols"]),
        (generate_words(1, 9) + ["!" * 5], []),
        (generate_words(1, 9) + ["!" * 6], ["exclamations"]),
        (generate_words(1, 30) + ["\nx" * 3], []),
        (generate_words(1, 30) + ["\nx" * 4], ["duplicate_lines"]),
        ([letter * 20 for letter in "abcdefghij"], []),
        ([letter * 21 for letter in "abcdefghij"], ["long_words"]),
    ]
    docs = table(
        SOURCED_DOCS_SCHEMA,
        [(*row, None) for row in make_doc_rows([text for text, _ in cases])],
    )
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, (_, failed_rules) in enumerate(cases, 1)
    ]
    assert_rows(
        evaluate_quality(docs).select("doc_id", "failed_rules", "kept"), expected
    )


def test_fit_beta_prior_recovers_parameters_from_simulated_hosts(table):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 4000)
    host_counts = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(3, 9, len(doc_counts))).tolist(),
    )
    assert fit_beta_prior(table(COUNTS_SCHEMA, host_counts)) == pytest.approx(
        (0.25, 12), rel=0.08
    )
    assert fit_beta_prior(table(COUNTS_SCHEMA, [(100, 20)] * 5)) == (
        0.2,
        PRIOR_STRENGTH_BOUNDS[1],
    )
    assert fit_beta_prior(table(COUNTS_SCHEMA, [(100, 20)])) == (
        0.2,
        PRIOR_STRENGTH_BOUNDS[0],
    )


def test_drops_entire_low_quality_host_unless_sample_is_small(table, many_partitions):
    good_text = " ".join(generate_words(1, 20))
    hosts = {
        "farm": (5, 95),
        "unlucky": (1, 2),
        None: (2, 60),
        **{f"site{n}": (20, n % 3) for n in range(20)},
    }
    rows = [
        (None, text, host, "k")
        for host, (n_good, n_bad) in hosts.items()
        for text in [good_text] * n_good + [None] * n_bad
    ]
    docs = table(f"{SOURCED_DOCS_SCHEMA}, key string", rows)
    assert_rows(
        drop_low_quality(docs), [row for row in rows if row[1] and row[2] != "farm"]
    )
    assert drop_low_quality(docs.limit(0)).count() == 0
