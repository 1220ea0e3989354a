"""Market basket analysis of retail transactions and of services requested in the same district on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.parsing import parse_mixed_timestamp
from casemill.functions.text import itemset_label
from casemill.mining.baskets import (
    Baskets,
    association_rules,
    build_baskets,
    frequent_itemsets,
)
from casemill.operators.joins import lookup_join
from casemill.plans.inputs import Inputs, read_input
from casemill.plans.registry import job
from casemill.reporting import collect_records, report

RETAIL_MIN_SUPPORT = 0.03
SERVICE_MIN_SUPPORT = 0.05
MAX_REPORTED_RULES = 8


def _load_retail_baskets(spark: SparkSession, data_dir: Inputs) -> Baskets:
    return build_baskets(
        read_input(spark, data_dir, "retail_transactions"), ["basket_id"], "item"
    )


@job
def retail_frequent_itemsets(
    spark: SparkSession, data_dir: Inputs, min_support: float = RETAIL_MIN_SUPPORT
) -> DataFrame:
    """Return the retail itemsets of any size that meet ``min_support``."""
    return frequent_itemsets(_load_retail_baskets(spark, data_dir), min_support).select(
        "itemset",
        itemset_label("itemset").alias("label"),
        F.size("itemset").alias("size"),
        "baskets",
        "support",
    )


@job
def retail_association_rules(
    spark: SparkSession, data_dir: Inputs, min_support: float = RETAIL_MIN_SUPPORT
) -> DataFrame:
    """Return the retail association rules with a lift of at least 1, and report the top rules by lift."""
    baskets = _load_retail_baskets(spark, data_dir)
    rules = association_rules(frequent_itemsets(baskets, min_support), baskets.count)
    labelled_rules = rules.withColumns(
        {side: itemset_label(side) for side in ("antecedent", "consequent")}
    )
    top_rules = labelled_rules.sort(F.desc("lift"), "antecedent", "consequent").limit(
        MAX_REPORTED_RULES
    )
    report("retail_association_rules", strongest=collect_records(top_rules))
    return rules


@job
def service_association_rules(
    spark: SparkSession, data_dir: Inputs, min_support: float = SERVICE_MIN_SUPPORT
) -> DataFrame:
    """Return association rules between services, using each district-day with two or more services as a basket.

    Baskets are sets, so no separate deduplication is needed and only three columns of the extract are read.
    """
    day = parse_mixed_timestamp("submitted_at").cast("date").alias("day")
    requests = read_input(spark, data_dir, "service_requests").select(
        "district_id", day, "service_id"
    )
    enriched_requests = lookup_join(
        requests, read_input(spark, data_dir, "services"), "service_id"
    )
    baskets = build_baskets(
        enriched_requests, ["district_id", "day"], "service_name", min_items=2
    )
    report(
        "service_association_rules", baskets=baskets.count, mean_size=baskets.mean_size
    )
    return association_rules(frequent_itemsets(baskets, min_support), baskets.count)
