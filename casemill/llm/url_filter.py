"""Allow or block URLs using explicit rules, falling back to a character n-gram classifier when no rule matches."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.expressions import ascii_lower, sanitize_text

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url_column: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return ascii_lower(
        F.regexp_extract(sanitize_text(url_column), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url_column: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return F.regexp_extract(sanitize_text(url_column), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on the hashed character n-grams of host and path."""

    regression: LogisticRegressionModel

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add ``block_probability`` to a DataFrame with ``host`` and ``path`` columns."""
        scored_df = self.regression.transform(
            _with_features(urls_df, self.regression.numFeatures)
        )
        return scored_df.select(
            *urls_df.columns,
            vector_to_array(F.col("probability"))[1].alias("block_probability"),
        )


def train_url_model(
    labelled_df: DataFrame,
    url_column: str = "url",
    label_column: str = "blocked",
    *,
    num_features: int = 1 << 16,
    penalty: float = 1e-3,
    max_training_rows: int = 200_000,
) -> UrlModel:
    """Train the model with an L2 ``penalty`` on labelled URLs, where true means blocked.

    Rows with a null URL or label are dropped and the rest are deduplicated. If more than ``max_training_rows`` remain,
    those with the lowest hashes are sampled. Raises ``ValueError`` unless both classes are present.
    """
    training_df = (
        labelled_df.dropna(subset=[url_column, label_column])
        .select(
            url_host(url_column),
            url_path(url_column),
            F.col(label_column).cast("double"),
        )
        .toDF("host", "path", "label")
        .distinct()
        .sort(F.xxhash64("host", "path"), "host", "path", "label")
        .limit(max_training_rows)
    )
    if training_df.select("label").distinct().count() != 2:
        raise ValueError("the labelled URLs must include both blocked and allowed ones")
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, family="binomial", tol=1e-4
    )
    return UrlModel(estimator.fit(_with_features(training_df, num_features)))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each input row.

    ``rules`` maps a host and path prefix, such as ``example.net/en/``, to 'allow' or 'block'. A rule matches URLs on
    that host or any subdomain whose path starts with the prefix. The longest rule takes precedence, with ties going to
    the first listed. If no rule matches, the URL is blocked when its probability exceeds ``threshold``. A null or
    malformed URL has an empty host and path and is scored normally. Ids may be null or duplicated. Requires no shuffle.
    """
    rules = rules or {}
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be '{ALLOW}' or '{BLOCK}'")
    urls_df = pages_df.select(
        id_column, url_host(url_column), url_path(url_column)
    ).toDF("id", "host", "path")
    rule_matches = [
        F.when(_matches_rule(rule), rule)
        for rule in sorted(rules, key=len, reverse=True)
    ]
    scored_df = model.score(urls_df).withColumn(
        "rule", F.coalesce(*rule_matches, F.lit(None).cast("string"))
    )
    blocked_by_rule = F.col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    is_blocked = F.when(
        F.isnull("rule"), F.col("block_probability") > threshold
    ).otherwise(blocked_by_rule)
    verdict = F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    return scored_df.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        verdict,
        "block_probability",
    )


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
        "path"
    ).startswith(slash + path)


def _with_features(urls_df: DataFrame, num_features: int) -> DataFrame:
    ngrams_df = urls_df.withColumn(
        "grams", F.concat(_char_ngrams("host"), _char_ngrams("path"))
    )
    return HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    ).transform(ngrams_df)


def _char_ngrams(column: str) -> Column:
    """Return a column's overlapping n-grams, prefixed with its name so that host and path get separate weights."""
    text = F.regexp_replace(
        F.concat(F.lit("."), F.lower(column), F.lit(".")), "[-_./]+", "."
    )
    ngrams = F.concat(
        *[
            F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
            for size in NGRAM_SIZES
        ]
    )
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(f"{column}:"), ngram))
