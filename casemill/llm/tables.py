"""Corpus table schemas, and helpers for reading, checkpointing and joining tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.operators.joins import MAX_BROADCAST_ROWS
from casemill.scratch import columnar_checkpoint

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` in ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Checkpoint ``df`` to shared storage. Spark cleans up its shuffle files as soon as the write finishes.

    Joining checkpointed tables reshuffles both sides, which lets adaptive query execution split skewed partitions.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return columnar_checkpoint(df, compression)
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count allows, else a sort-merge join. Expects a narrow, checkpointed table."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("merge")


def row_key(id_column: str, *content: str) -> Column:
    """Build a non-null join key that uses a content hash to distinguish rows with null or duplicate ids."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(*content).alias("content"))


def to_keyed_rows(df: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and a ``row`` struct that nests all columns of ``df`` to avoid column name collisions."""
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def join_findings(df: DataFrame, key: Column, findings_df: DataFrame) -> DataFrame:
    """Left join :func:`to_keyed_rows` output with ``findings_df``, a checkpointed table with one row per ``key``.

    Findings can be arbitrarily large, so only their keys are broadcast and only matching rows are shuffled. If there
    are too many keys to broadcast, all rows are shuffled. ``df`` may be read twice and must be deterministic.
    """
    keyed_df = to_keyed_rows(df, key)
    if findings_df.count() > MAX_BROADCAST_ROWS:
        return keyed_df.join(findings_df.hint("merge"), "key", "left")
    keys_df = F.broadcast(findings_df.select("key"))
    matched_df = keyed_df.join(keys_df, "key", "left_semi").join(
        findings_df.hint("merge"), "key"
    )
    return matched_df.unionByName(
        keyed_df.join(keys_df, "key", "left_anti"), allowMissingColumns=True
    )


def exclude_keys(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in the ``key`` column of ``excluded_df``."""
    keys_df = broadcast_if_small(stored(excluded_df.select("key").distinct()))
    return to_keyed_rows(df, key).join(keys_df, "key", "left_anti").select("row.*")
