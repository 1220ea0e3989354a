"""Convert raw documents to token IDs: quality filtering, near-dedup, decontamination, secret redaction and encoding.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its result is written
to Parquet and read back, so a failure only loses one stage's work. All stages but the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.llm import (
    byte_pairs,
    credentials,
    decontamination,
    near_duplicates,
    quality,
)
from casemill.llm.queries import RANK_FILE
from casemill.llm.tables import read_table, stored
from casemill.reporting import report
from casemill.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones, and entire sources where most fail."""
    return quality.drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster and one copy of repeated rows.

    Documents are linked into a cluster when their five-word shingles are at least 80% similar.
    """
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole item if it is shorter."""
    benchmark_windows = decontamination.build_benchmark_windows(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_windows)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials except widely copied examples and recompute ``n_chars``. No documents are dropped."""
    return credentials.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``token_ids``. Null text produces no tokens."""
    return byte_pairs.encode_texts(docs, byte_pairs.BytePairCodec(RANK_FILE))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scans", hide_secrets),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``, reporting the row count after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
        report("corpus_stage", stage=name, rows=docs.count())
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data", help="folder of the tables documents and benchmark")
    parser.add_argument("output", help="new folder for the token ids as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
