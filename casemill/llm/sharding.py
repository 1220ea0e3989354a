"""Shard assignment by weighted rendezvous hashing over regions, racks and shards, using only DataFrame functions.

At each level, every child gets an exponentially distributed score from a hash of the row's key and the child's name,
divided by the child's weight. The lowest score wins, so a child is selected in proportion to its weight. Each score is
independent of the other children, so rows never move between two subtrees whose weights are unchanged.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.llm.expressions import bind_once
from casemill.llm.tables import broadcast_if_small, stored
from casemill.session import get_shuffle_partitions

_LEAVES_TYPE = "array<struct<name: string, weight: double, number: int>>"
_RACKS_TYPE = f"array<struct<name: string, weight: double, children: {_LEAVES_TYPE}>>"
_REGIONS_TYPE = f"array<struct<name: string, weight: double, children: {_RACKS_TYPE}>>"


@dataclass(frozen=True)
class Shard:
    """A shard with its location in the topology and its relative capacity."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A cluster's shard topology. A rack's or region's weight is the sum of its children's, which balances the shards.

    ``pinned`` overrides the weight of a ``region`` or ``region/rack``. Adding a shard to a pinned rack only moves rows
    from that rack to the new shard; otherwise its rack and region gain weight and receive rows from the others.
    """

    shards: Sequence[Shard]
    pinned: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self):
        if not self.shards or len({shard.number for shard in self.shards}) < len(
            self.shards
        ):
            raise ValueError(
                "a tree needs at least one shard, and no two with the same number"
            )
        if not all(
            weight > 0
            for weight in [
                *(shard.weight for shard in self.shards),
                *self.pinned.values(),
            ]
        ):
            raise ValueError("weights must be positive")

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree of equally weighted shards, filling racks and regions in order.

        When an added shard starts a new region, rows move only to that shard.
        """
        shards_per_region = shards_per_rack * racks_per_region
        return cls(
            [
                Shard(
                    n, f"region{n // shards_per_region}", f"rack{n // shards_per_rack}"
                )
                for n in range(num_shards)
            ]
        )

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard number for ``key``. Null is hashed like any other key."""
        regions = F.from_json(F.lit(json.dumps(self._regions())), _REGIONS_TYPE)

        def select_shard(seed: Column) -> Column:
            rack = bind_once(
                _select_weighted_child(regions, seed)["children"],
                lambda racks: _select_weighted_child(racks, seed),
            )
            return bind_once(
                rack["children"], lambda shards: _select_weighted_child(shards, seed)
            )["number"]

        return bind_once(F.xxhash64(key), select_shard)

    def _regions(self) -> list[dict]:
        def build_node(name: str, children: list[dict]) -> dict:
            weight = self.pinned.get(name, sum(child["weight"] for child in children))
            return {"name": name, "weight": weight, "children": children}

        racks = defaultdict(list)
        regions = defaultdict(list)
        for shard in self.shards:
            leaf = {
                "name": f"#{shard.number}",
                "weight": shard.weight,
                "number": shard.number,
            }
            racks[shard.region, shard.rack].append(leaf)
        for (region, rack), leaves in racks.items():
            regions[region].append(build_node(f"{region}/{rack}", leaves))
        return [build_node(*region) for region in regions.items()]


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    key_column: str = "doc_id",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index per shard, replacing any columns with those names.

    The shard depends only on the key, so rows with the same key, including null, are co-located. Slots are ordered by
    a hash of the key and the ``tie_break`` columns, giving a reproducible pseudorandom order; rows that tie on all of
    them get adjacent slots. Each shard is split into hash ranges that are numbered in parallel, not by a single task.
    ``df`` is read twice and must be deterministic.
    """
    sort_hash = F.xxhash64(F.lit("slot"), key_column, *tie_break)
    sharded_df = df.select(
        tree.shard_of(key_column).alias("shard"),
        F.shiftright(
            sort_hash, 62 - get_shuffle_partitions(df.sparkSession).bit_length()
        ).alias("range"),
        F.struct(sort_hash.alias("_hash"), key_column, *tie_break).alias("order"),
        F.struct("*").alias("row"),
    )
    shard_window = Window.partitionBy("shard").orderBy("range")
    first_slot = (F.sum("count").over(shard_window) - F.col("count")).alias(
        "first_slot"
    )
    offsets_df = stored(
        sharded_df.groupBy("shard", "range")
        .count()
        .select("shard", "range", first_slot)
    )
    ranked_df = sharded_df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("shard", "range").orderBy("order")),
    )
    slot = F.col("first_slot") + F.col("place") - 1
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        ranked_df.join(broadcast_if_small(offsets_df), ["shard", "range"])
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned by shard, with contiguous slots per file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _select_weighted_child(children: Column, seed: Column) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(seed, child["name"]), 12) + 0.5
        ) / float(1 << 52)
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("wait"), index.alias("index")
        )

    return children[F.array_min(F.transform(children, score_child))["index"]]
