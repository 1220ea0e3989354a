"""Incremental upserts into a stored table with one row per key, at a cost that scales with the data changed."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemill import files
from casemill.operators.ranking import dedupe_by_key, top_k
from casemill.scratch import checkpoint
from casemill.sources.store import Store

MAX_RANGES_PER_UPSERT = 1_000_000


class UpsertResult(NamedTuple):
    """The rows that an upsert inserted or updated, and the existing rows they replaced."""

    added: DataFrame
    displaced: DataFrame


@dataclass(frozen=True)
class TableState:
    """Metadata for one table ``version``: each key range's directories, oldest first, and the last ``source`` marker."""

    version: int = 0
    schema: dict | None = None
    ranges: dict[str, list[str]] = field(default_factory=dict)
    source: int | None = None


@dataclass(frozen=True)
class KeyedTable:
    """A stored table that keeps, for each integer key, the top-ranked row by ``preference`` across all upserts.

    The table is partitioned into ranges of ``range_width`` keys, and that width must never change. An upsert reads
    only the ranges containing its keys and appends only the inserted or updated rows. A range that has reached
    ``max_parts`` is compacted into one part by the next upsert that affects it. If ``preference`` leaves no ties
    between distinct rows, the contents do not depend on the order, batching or replay of upserts.
    """

    store: Store
    table: str
    key: str
    preference: Sequence[Column]
    range_width: int = 1 << 20
    max_parts: int = 16

    def state(self) -> TableState:
        """Return the state of the last committed upsert, or version 0 if there is none."""
        names = [
            name
            for name in files.list_names(self.store.spark, self._path("versions"))
            if name.endswith(".json")
        ]
        if not names:
            return TableState()
        return TableState(
            **json.loads(
                files.read_text(self.store.spark, self._path(f"versions/{names[-1]}"))
            )
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        state = self.state()
        if not state.version:
            raise FileNotFoundError(
                f"{self.table} is not stored under {self.store.root}"
            )
        schema = StructType.fromJson(state.schema)
        base_df = self._load(schema, [parts[:1] for parts in state.ranges.values()])
        if all(len(parts) == 1 for parts in state.ranges.values()):
            return base_df
        delta_df = self._load(schema, [parts[1:] for parts in state.ranges.values()])
        return (
            base_df.join(delta_df, self.key, "left_anti")
            .unionByName(self._best(delta_df))
            .select(*schema.names)
        )

    def upsert(self, df: DataFrame, source: int | None = None) -> UpsertResult:
        """Insert new keys and replace existing rows that rank lower by ``preference``. The upsert is idempotent.

        Rows with a null key are ignored. ``source`` marks where the rows came from and is saved in :class:`TableState`.
        """
        state = self.state()
        incoming = checkpoint(self._best(df.dropna(subset=self.key)))
        affected = {
            name: state.ranges[name]
            for name in self._ranges_of(incoming)
            if name in state.ranges
        }
        result = (
            self._contest(incoming, affected.values())
            if affected
            else UpsertResult(incoming, incoming.limit(0))
        )

        to_compact = {
            name: parts
            for name, parts in affected.items()
            if len(parts) >= self.max_parts
        }
        output = result.added
        if to_compact:
            output = self._best(
                output.unionByName(self._load(incoming.schema, to_compact.values()))
            )
        data_dir = f"rows/{uuid.uuid4().hex}"
        rebalanced = output.withColumn("_range", self._range()).hint(
            "rebalance", "_range"
        )
        rebalanced.sortWithinPartitions("_range", self.key).write.partitionBy(
            "_range"
        ).parquet(self._path(data_dir))

        ranges = state.ranges | dict.fromkeys(to_compact, [])
        for part in files.list_names(self.store.spark, self._path(data_dir)):
            if name := part.partition("=")[2]:
                ranges[name] = [*ranges.get(name, []), f"{data_dir}/{part}"]
        new_state = TableState(
            state.version + 1,
            incoming.schema.jsonValue(),
            ranges,
            state.source if source is None else source,
        )
        files.create_text(
            self.store.spark,
            self._path(f"versions/{new_state.version:010d}.json"),
            json.dumps(vars(new_state)),
        )
        return result

    def _contest(
        self, incoming: DataFrame, affected_ranges: Iterable[list[str]]
    ) -> UpsertResult:
        existing = self._load(incoming.schema, affected_ranges).join(
            incoming.select(self.key), self.key, "left_semi"
        )
        combined = incoming.withColumn("_offered", F.lit(True)).unionByName(
            existing.withColumn("_offered", F.lit(False))
        )
        ranked = checkpoint(
            top_k(combined, 2, [*self.preference, "_offered"], [self.key], "_place")
        )
        added = ranked.filter("_offered AND _place = 1").select(*incoming.columns)
        replaced = ranked.filter("_place = 2").join(
            added.select(self.key), self.key, "left_semi"
        )
        return UpsertResult(added, replaced.select(*incoming.columns))

    def _range(self) -> Column:
        return F.call_function(
            "div", F.col(self.key).cast("bigint"), F.lit(self.range_width)
        )

    def _ranges_of(self, df: DataFrame) -> list[str]:
        range_ids = (
            df.select(self._range())
            .distinct()
            .limit(MAX_RANGES_PER_UPSERT + 1)
            .collect()
        )
        if len(range_ids) > MAX_RANGES_PER_UPSERT:
            raise ValueError(
                f"the keys are too scattered for ranges of {self.range_width}; choose wider ones"
            )
        return [str(range_id) for (range_id,) in range_ids]

    def _load(self, schema: StructType, ranges: Iterable[list[str]]) -> DataFrame:
        return self.store.spark.read.schema(schema).parquet(
            *[self._path(part) for parts in ranges for part in parts]
        )

    def _path(self, name: str) -> str:
        return f"{self.store.location(self.table)}/{name}"

    def _best(self, df: DataFrame) -> DataFrame:
        return dedupe_by_key(df, [self.key], self.preference)
