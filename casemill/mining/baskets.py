"""Frequent itemsets and association rules, from a long table of one row per basket and item."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.arithmetic import count_as_decimal
from casemill.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from casemill.operators.ranking import rank_summary_rows
from casemill.operators.sets import union_all
from casemill.scratch import checkpoint
from casemill.session import ensure_min_partitions


@dataclass(frozen=True)
class Baskets:
    """The distinct ``basket`` and ``item`` pairs, with the number of baskets and their mean size."""

    contents: DataFrame
    count: int
    mean_size: float | None


def build_baskets(
    df: DataFrame, keys: Sequence[str], item: str, min_items: int = 1
) -> Baskets:
    """The baskets with at least ``min_items`` distinct items. Rows lacking a key or the item are left out.

    Baskets stay in long form, so that one of any size is spread over the cluster like other rows.
    """
    pairs = df.dropna(subset=[*keys, item]).select(*keys, item).distinct()
    contents = checkpoint(
        pairs.select(F.struct(*keys).alias("basket"), F.col(item).alias("item"))
    )
    sizes = contents.groupBy("basket").count().filter(F.col("count") >= min_items)
    if min_items > 1:
        sizes = checkpoint(sizes)
        contents = checkpoint(lookup_join(contents, sizes, "basket", "left_semi"))
    return Baskets(contents, *sizes.agg(F.count("*"), F.avg("count")).first())


def frequent_itemsets(baskets: Baskets, min_support: float) -> DataFrame:
    """Every sorted ``itemset`` in at least that share of the baskets, with its ``baskets`` and ``support``.

    At most ``mean size / min_support`` items can be frequent. Those are numbered and the others go, which bounds what
    is left of the largest basket. Equal baskets are then counted into one. Itemsets grow by one item per pass: every
    task extends the frequent sets of its own baskets and counts them before the shuffle, so the work is spread by
    basket, however few the items.
    """
    needed = max(math.ceil(Fraction(str(min_support)) * baskets.count), 1)
    common = baskets.contents.groupBy("item").count().filter(F.col("count") >= needed)
    numbered = checkpoint(rank_summary_rows(common, ["item"], position="number"))
    gathered = baskets.contents.join(F.broadcast(numbered), "item").groupBy("basket")
    contents = gathered.agg(F.sort_array(F.collect_list("number")).alias("rest"))
    distinct_baskets = checkpoint(
        ensure_min_partitions(contents.groupBy("rest").count())
    )

    levels = [numbered.select(F.array("number").alias("itemset"), "count")]
    held = _extend_itemsets(
        distinct_baskets.withColumn("itemset", F.array().cast("array<int>"))
    )
    while True:
        held = _extend_itemsets(held)
        level = checkpoint(
            held.groupBy("itemset")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") >= needed)
        )
        levels.append(level)
        # A set with one more item has that many frequent subsets on this level.
        if (found := level.count()) <= len(levels):
            break
        held = held.join(
            F.broadcast(level) if found <= MAX_BROADCAST_ROWS else level,
            "itemset",
            "left_semi",
        )

    items = numbered.agg(F.sort_array(F.collect_list("item"))).scalar()
    itemset = F.transform(
        "itemset", lambda number: F.element_at("items", number)
    ).alias("itemset")
    support = F.try_divide("count", F.lit(baskets.count)).alias("support")
    named = union_all(levels).withColumn("items", items)
    return checkpoint(named.select(itemset, F.col("count").alias("baskets"), support))


def _extend_itemsets(held: DataFrame) -> DataFrame:
    """Each ``itemset`` of a basket with one more of the later items, its ``rest``."""
    return held.select("*", F.posexplode("rest").alias("place", "next")).select(
        F.concat("itemset", F.array("next")).alias("itemset"),
        F.slice("rest", F.col("place") + 2, F.size("rest") - F.col("place") - 1).alias(
            "rest"
        ),
        "count",
    )


def association_rules(
    itemsets: DataFrame, basket_count: int, min_lift: float = 1.0
) -> DataFrame:
    """Every division of a frequent itemset into ``antecedent`` and ``consequent`` with at least that lift.

    Both sides may hold several items, unlike in FP-growth's own rules. The lift is tested exactly, on the counts.
    """

    def side(bit: int) -> Column:
        return F.filter("itemset", lambda _, place: F.getbit("division", place) == bit)

    def counts_as(name: str) -> DataFrame:
        return itemsets.select(
            F.col("itemset").alias(name), F.col("baskets").alias(f"{name}_baskets")
        )

    last_division = F.pow(2, F.size("itemset")).cast("bigint") - 2
    rules = (
        itemsets.filter(F.size("itemset") > 1)
        .withColumn("division", F.explode(F.sequence(F.lit(1), last_division)))
        .select(
            side(1).alias("antecedent"),
            side(0).alias("consequent"),
            "baskets",
            "support",
        )
        .join(counts_as("antecedent"), "antecedent")
        .join(counts_as("consequent"), "consequent")
    )
    observed = count_as_decimal("baskets") * count_as_decimal(F.lit(basket_count))
    expected = count_as_decimal("antecedent_baskets") * count_as_decimal(
        "consequent_baskets"
    )
    threshold = Fraction(str(min_lift))
    return rules.filter(
        observed * threshold.denominator >= expected * threshold.numerator
    ).select(
        "antecedent",
        "consequent",
        "baskets",
        "support",
        (F.col("baskets") / F.col("antecedent_baskets")).alias("confidence"),
        (observed.cast("double") / expected.cast("double")).alias("lift"),
    )
