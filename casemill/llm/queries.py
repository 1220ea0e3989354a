"""Reports that run each operator on its full table with production settings and return verifiable metrics and hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.llm import (
    byte_pairs,
    credentials,
    decontamination,
    licenses,
    main_text,
    near_duplicates,
    passages,
    quality,
    sharding,
    url_filter,
)
from casemill.llm.expressions import join_distinct, sanitize_text
from casemill.llm.license_rules import BASE_RULES, RULES
from casemill.llm.tables import read_table
from casemill.llm.url_examples import build_seed_labels

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NEAR_DUPLICATE_CONFIG = near_duplicates.SimilarityConfig(percent=85)
BASE_QUALITY_RULES = ("too_short", "repeated_words")
BASE_SECRET_KINDS = ("assign", "access", "hex")
NUM_SHARDS = 8


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a model trained on the seed labels."""
    model = url_filter.train_url_model(build_seed_labels(spark))
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), model, URL_RULES
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenized_df = byte_pairs.round_trip(
        read_table(spark, data_dir, "documents"), byte_pairs.BytePairCodec(RANK_FILE)
    )
    digests = [
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return tokenized_df.select("doc_id", "n_tokens", *digests)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (at least 85% similar on 5-word shingles) and whether it is kept."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of 50+ words at least 80% similar to one in an earlier document, with the match's location."""
    return passages.find_repeated_passages(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-word benchmark n-grams, and summarise the matching benchmark items."""
    windows = decontamination.build_benchmark_windows(
        read_table(spark, data_dir, "benchmark")
    )
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), windows
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size_as_long(F.col("item_ids")).alias("n_items"),
        F.sha2(join_distinct(F.col("item_ids")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _array_size_as_long(F.col("near_item_ids")).alias("n_near_items"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and source-level rules."""
    scored_df = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(list(BASE_QUALITY_RULES))
    ).alias("base_failed")
    failed_rules = join_distinct(F.col("failed_rules")).alias("failed_rules")
    return scored_df.select(
        "doc_id",
        *quality.METRIC_COLUMNS,
        base_failed,
        "kept",
        failed_rules,
        "host_rate",
        "host_rejected",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels. The three base rules are reported even if a stronger rule covers them."""
    base_matches = F.filter(
        "detections",
        lambda match: match["rule"].isin([RULES.index(rule) for rule in BASE_RULES]),
    )
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size_as_long(base_matches).alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        join_distinct(base_matches["label"]).alias("base_labels"),
        join_distinct(F.concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, treating a source as an owner and a document as a repository.

    For base kinds the span covers the full match, so an assignment's span starts at the variable name.
    """
    kinds = F.lit([detector.kind for detector in credentials.DETECTORS])

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = F.when(kind.isin(*BASE_SECRET_KINDS), secret["match_start"]).otherwise(
            secret["start"]
        )
        text = F.concat_ws(":", kind, start, secret["end"])
        return F.struct(
            start.alias("start"),
            F.array_position(kinds, kind).alias("rank"),
            text.alias("text"),
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["text"], ","
        )

    return credentials.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            _array_size_as_long(filter_secrets("kind", kind)).alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ],
        F.sha2(format_spans(filter_secrets("kind", *BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        _array_size_as_long(filter_secrets("verdict", credentials.LIVE)).alias(
            "n_live"
        ),
        _array_size_as_long(filter_secrets("verdict", credentials.SHARED)).alias(
            "n_shared"
        ),
        _array_size_as_long(filter_secrets("verdict", credentials.EXAMPLE)).alias(
            "n_examples"
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_blocks")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot on eight equal shards, and its shard after adding a ninth in a new region."""
    text_bytes = sanitize_text("text").cast("binary")
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        manifest_df, sharding.ShardTree.regular(NUM_SHARDS), tie_break=["text_crc32"]
    )
    return sharded_df.withColumn(
        "grown_shard", sharding.ShardTree.regular(NUM_SHARDS + 1).shard_of("doc_id")
    )


def _array_size_as_long(values: Column) -> Column:
    return F.size(values).cast("long")


REPORTS = (
    url_verdicts,
    token_digests,
    near_copy_groups,
    repeated_passages,
    benchmark_overlap,
    quality_verdicts,
    license_labels,
    secret_spans,
    page_texts,
    shard_placement,
)
