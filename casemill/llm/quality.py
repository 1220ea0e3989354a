"""Quality filters for documents and their hosts, implemented with built-in DataFrame functions only.

Metrics are computed once per text. Failures are counted per host, and each host's failure rate is shrunk towards a beta
prior estimated from all hosts, so a few bad documents do not get a small host rejected. Only metrics are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.expressions import (
    WHITESPACE,
    bind_once,
    split_words,
    sanitize_text,
    word_pattern,
)
from casemill.llm.tables import row_key, stored, exclude_keys
from casemill.operators.joins import lookup_join

REPEAT_NGRAM_SIZE = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bounds on the prior's effective sample size in documents, regardless of the variance between hosts.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. Document-level proportions are integer percentages.

    A value equal to its threshold passes. A host is rejected if its observed failure rate exceeds
    ``max_host_failure_rate`` and its shrunk rate exceeds it by more than ``host_margin`` standard deviations.
    """

    min_words: int = 10
    max_repeated_words_percent: int = 20
    max_duplicate_lines_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_exclamations_per_100_words: int = 50
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5
    host_margin: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the metric columns."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeated_words_percent * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_lines_percent * F.col("n_lines"),
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "exclamations": 100 * F.col("n_exclamations")
            > self.max_exclamations_per_100_words * n_words,
            "long_words": F.col("word_chars") > self.max_mean_word_length * n_words,
        }


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``METRIC_COLUMNS``, ``failed_rules``, ``host_rate``, ``host_rejected`` and ``kept``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by any repeated 5-gram. A document is kept if it passes every rule and its
    host is not rejected. Null and empty texts have no words and fail as too short. A document without a host is
    evaluated on its text alone and has a null ``host_rate``. Ids may be null, and duplicate rows are each counted.
    """
    evaluated = _apply_quality_rules(docs, rules, id_column, text_column, host_column)
    result_columns = ("failed_rules", "host_rate", "host_rejected", "kept")
    return evaluated.select(
        F.col("key.id").alias(id_column), *METRIC_COLUMNS, *result_columns
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_quality` marks as ``kept``."""
    rejected = _apply_quality_rules(
        docs, rules, id_column, text_column, host_column
    ).filter(~F.col("kept"))
    return exclude_keys(docs, row_key(id_column, text_column, host_column), rejected)


def evaluate_hosts(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed`` flags by ``host`` into ``documents``, ``failures``, ``host_rate`` and ``host_rejected``."""
    count_aggs = [
        F.count("*").alias("documents"),
        F.count_if("failed").alias("failures"),
    ]
    hosts = stored(
        outcomes.filter(F.isnotnull("host")).groupBy("host").agg(*count_aggs)
    )
    prior_mean, prior_strength = fit_beta_prior(hosts)
    posterior_strength = F.col("documents") + prior_strength
    posterior_mean = (
        F.col("failures") + prior_mean * prior_strength
    ) / posterior_strength
    lower_bound = posterior_mean - rules.host_margin * F.sqrt(
        posterior_mean * (1 - posterior_mean) / (posterior_strength + 1)
    )
    is_rejected = (
        F.least(lower_bound, F.col("failures") / F.col("documents"))
        > rules.max_host_failure_rate
    )
    return hosts.withColumns(
        {"host_rate": posterior_mean, "host_rejected": is_rejected}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the failure rate prior by beta-binomial method of moments."""
    n_docs = F.col("documents").cast("double")
    n_failed = F.col("failures").cast("double")
    aggs = [
        F.count("*"),
        F.sum(n_docs),
        F.sum(n_docs * n_docs),
        F.sum(n_failed),
        F.sum(n_failed * n_failed / n_docs),
    ]
    n_hosts, total_docs, sum_sq_docs, total_failures, weighted_sq_rates = hosts.agg(
        *aggs
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    mean = total_failures / total_docs if n_hosts else 0.0
    denominator = (
        total_docs - sum_sq_docs / total_docs - (n_hosts - 1) if n_hosts else 0.0
    )
    if denominator <= 0 or mean in (0, 1):
        return mean, min_strength
    # Intraclass correlation: between-host variance in excess of sampling noise, as a fraction of total variance.
    correlation = (
        (weighted_sq_rates - total_docs * mean**2) / (mean * (1 - mean)) - (n_hosts - 1)
    ) / denominator
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def _apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules,
    id_column: str,
    text_column: str,
    host_column: str,
) -> DataFrame:
    key = row_key(id_column, text_column, host_column).alias("key")
    metrics = F.inline(F.array(bind_once(sanitize_text(text_column), _compute_metrics)))
    doc_metrics = stored(docs.select(key, F.col(host_column).alias("host"), metrics))
    failed_rules = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in rules.failures().items()]
        )
    )
    outcomes = doc_metrics.withColumn("failed_rules", failed_rules).withColumn(
        "failed", F.size("failed_rules") > 0
    )
    evaluated = lookup_join(outcomes, evaluate_hosts(outcomes, rules), "host").fillna(
        {"host_rejected": False}
    )
    return evaluated.withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))


def _compute_metrics(text: Column) -> Column:
    def build_metrics_struct(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[metric.cast("long").alias(name) for name, metric in metrics.items()]
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(word_pattern(WHITESPACE))
    )
    return bind_once(
        split_words(text, WHITESPACE),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics_struct(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent and is skipped if there are none."""

    def ngram_at(start: Column) -> Column:
        return F.concat_ws(
            " ",
            words[start],
            *[words[start + offset] for offset in range(1, REPEAT_NGRAM_SIZE)],
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, index - 1)
            next_entry = F.get(sorted_ngrams, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda text, start: F.struct(text.alias("window"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            bind_once(
                bind_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )

    all_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE), ngram_at
    )
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, bind_once(all_ngrams, count_from_ngrams)
    ).otherwise(0)
