"""Joins that handle data skew, where a few keys account for most of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.operators.sets import union_all
from casemill.scratch import columnar_checkpoint
from casemill.session import map_concurrently, get_shuffle_partitions

# Any key outside the top 1000 holds under 0.1% of the rows. It is joined unsalted, and AQE splits its partition.
MAX_SALTED_KEYS = 1000

# Keys compress so well in Parquet that a small file can still contain too many rows to broadcast safely.
MAX_BROADCAST_ROWS = 1_000_000


def has_small_sources(df: DataFrame) -> bool:
    """Whether all the sources of ``df`` together are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(
            int(str(sources.apply(index).stats().sizeInBytes()))
            for index in range(sources.size())
        )
        <= threshold
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, by both source size and row count."""
    return has_small_sources(df) and df.count() <= MAX_BROADCAST_ROWS


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a derived lookup with few rows per ``key``; ``how`` is left, inner, left_semi or left_anti.

    A lookup derived from large sources is checkpointed first to measure its size. A small lookup is broadcast.
    Otherwise a shuffle join is used, with hot keys salted to spread their fact rows over several tasks.
    """
    if not has_small_sources(lookup):
        lookup = columnar_checkpoint(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    return _salted_join(facts, lookup, key, how, _hot_keys(facts, key), facts.columns)


def star_join(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    typical: DataFrame | None = None,
) -> DataFrame:
    """Left join each stored dimension on its key column, using a broadcast join if small and a salted join otherwise.

    A stream's keys cannot be counted in advance, so its hot keys are computed once from ``typical``, a table of
    representative rows.
    """
    if facts.isStreaming and typical is None:
        raise ValueError("joining a stream needs a table of typical rows")
    joined = facts
    broadcast_flags = map_concurrently(
        facts.sparkSession, fits_broadcast, dimensions.values()
    )
    for (key, dimension), can_broadcast in zip(dimensions.items(), broadcast_flags):
        if can_broadcast:
            joined = joined.join(F.broadcast(dimension), key, "left")
        else:
            hot_keys = (
                _hot_keys(facts, key)
                if typical is None
                else columnar_checkpoint(_hot_keys(typical, key))
            )
            joined = _salted_join(
                joined, dimension, key, "left", hot_keys, facts.columns
            )
    return joined


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    hot_keys: DataFrame,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Shuffle join, spreading each of the ``hot_keys`` over several tasks with a salt hashed from ``salt_columns``."""
    broadcast_keys = F.broadcast(hot_keys)
    is_hot = F.col(key).eqNullSafe(F.col("_hot_key"))
    num_salts = F.coalesce("_ways", F.lit(1))
    # Hashing the partition ID spreads out duplicate rows. The salt is deterministic and independent of row order
    # within a partition, so a retried task sends each row to the same shuffle partition.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *salt_columns), num_salts)
    salted = facts.join(broadcast_keys, is_hot, "left").select(
        *facts.columns, salt.alias("_salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = lookup.join(broadcast_keys, is_hot, "left").select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def _hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return the most frequent keys with more rows than an average shuffle partition, and their salt counts."""
    counts = facts.rollup(key).agg(
        F.count("*").alias("_rows"), F.grouping(key).alias("_is_total")
    )
    top_keys = counts.sort(F.desc("_rows"), F.desc("_is_total"), key).limit(
        MAX_SALTED_KEYS + 1
    )
    rows_per_task = F.max("_rows").over(Window.partitionBy()) / get_shuffle_partitions(
        facts.sparkSession
    )
    skewed = top_keys.withColumn(
        "_ways", F.ceil(F.col("_rows") / rows_per_task)
    ).filter("_is_total = 0 AND _ways > 1")
    return skewed.select(F.col(key).alias("_hot_key"), "_ways")


def anti_join(
    children: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None
) -> DataFrame:
    """Return the rows of ``children`` whose ``key`` is not null and has no match in ``parents``."""
    parent_keys = parents.select(F.col(parent_key or key).alias(key)).distinct()
    return lookup_join(
        children.filter(F.col(key).isNotNull()), parent_keys, key, "left_anti"
    ).select(*children.columns)


def join_group_summaries(
    summaries: Sequence[DataFrame], by: Sequence[str]
) -> DataFrame:
    """Combine summaries that have one row per group, equivalent to a null-safe full outer join on ``by``."""
    unioned = union_all(summaries, allow_missing=True)
    aggregates = [
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in by
    ]
    return unioned.groupBy(*by).agg(*aggregates)


def compare_group_counts(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``left_rows`` and ``right_rows`` per group. Null keys match, and a group absent from a side counts 0."""
    tagged = left.select(*by, F.lit(True).alias("_is_left")).union(
        right.select(*by, F.lit(False))
    )
    is_left = F.col("_is_left")
    return tagged.groupBy(*by).agg(
        F.count_if(is_left).alias("left_rows"), F.count_if(~is_left).alias("right_rows")
    )
