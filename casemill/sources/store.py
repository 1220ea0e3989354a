"""Warehouse storage with one directory per layer and table, on any file system that Spark can write to.

Each write goes to a new directory and is committed only once its marker file exists. An interrupted job therefore
leaves the previous version readable, and a table can be overwritten by a query that reads from it. Old versions are
kept for in-flight readers and left to the storage retention policy. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemill import files, scratch
from casemill.operators.sets import union_all
from casemill.session import map_concurrently
from casemill.sources.catalog import create_parquet_view
from casemill.sources.delimited import read_typed_csv, write_csv

COMMIT_MARKER_FILE = "_written.json"


@dataclass(frozen=True)
class _CommitMetadata:
    """Metadata stored in the marker file of a committed write."""

    schema: dict
    file_format: str
    replaces: bool
    source_version: int | None


def _parse_sequence_number(path: str) -> int:
    return int(path.rpartition("/")[2].partition("-")[0])


class Store:
    """Stores tables named ``layer.table`` under a root directory, which defaults to a new shared scratch directory.

    With ``in_catalog``, each replaced table is also registered in the Spark catalog, with one database per layer, so
    that other applications always resolve its current version. ``catalog_prefix``, such as ``dev_``, is prepended to
    the database names so that several warehouses can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        in_catalog: bool = False,
        catalog_prefix: str = "",
    ):
        self.spark = spark
        self.in_catalog = in_catalog
        self.catalog_prefix = catalog_prefix
        self.root = (
            root.rstrip("/") if root else scratch.new_scratch_path(spark, "warehouse")
        )

    def catalog_name(self, table: str) -> str:
        """Return the catalog name that other sessions use for a table or view."""
        return f"{self.catalog_prefix}{table}"

    def location(self, table: str) -> str:
        """Return the base directory for all writes to a table."""
        layer, name = table.split(".")
        return f"{self.root}/{layer}/{name}"

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Register ``df`` as the temporary view ``layer__table`` without writing any data."""
        df.createOrReplaceTempView(table.replace(".", "__"))
        return df

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        source_version: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` as Parquet, publish it and return a DataFrame over the written files.

        ``source_version`` is recorded for :meth:`reflects`.
        """
        written_df = self._write_parquet(table, df, partition_by, True, source_version)
        if self.in_catalog:
            self.enter_in_catalog(table)
        return self.publish(table, written_df)

    def enter_in_catalog(self, table: str) -> None:
        """Register the table's latest overwrite under its :meth:`catalog_name` so other sessions can query it."""
        schema = self.read(table).schema
        create_parquet_view(
            self.spark, self.catalog_name(table), self.paths(table)[0], schema
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run :meth:`replace` for several tables concurrently."""
        return dict(
            zip(
                tables,
                map_concurrently(
                    self.spark, lambda name: self.replace(name, tables[name]), tables
                ),
            )
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table as a new commit and return a DataFrame over the appended files."""
        return self._write_parquet(table, df, (), False, None)

    def export_csv(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` as CSV with headers and return a DataFrame over the written files."""
        path = self._next_path(table)
        write_csv(df, path)
        return self._finish(
            path, _CommitMetadata(df.schema.jsonValue(), "csv", True, None)
        )

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted model, replacing the previous version."""
        path = self._next_path(name)
        model.write().session(self.spark).save(path)
        self._mark(path, _CommitMetadata({}, "model", True, None))

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest version of a model."""
        if not self.exists(name):
            raise FileNotFoundError(f"{name} is not stored under {self.root}")
        return PipelineModel.read().session(self.spark).load(self.paths(name)[-1])

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._current(table))

    def paths(self, table: str) -> list[str]:
        """Return the directories that make up the current version of the table, oldest first."""
        return list(self._current(table))

    def read(self, table: str) -> DataFrame:
        """Read the current version of the table: the latest overwrite plus all subsequent appends."""
        dfs = [
            self._load(path, commit) for path, commit in self._current(table).items()
        ]
        if not dfs:
            raise FileNotFoundError(f"{table} is not stored under {self.root}")
        return union_all(dfs)

    def read_or_build(self, table: str, build: Callable[[], object]) -> DataFrame:
        """Read the table, first calling ``build`` to write it if it does not exist."""
        if not self.exists(table):
            build()
        return self.read(table)

    def reflects(self, table: str, source_version: int) -> bool:
        """Return whether the table was derived from the given version of its source."""
        return any(
            commit.source_version == source_version
            for commit in self._current(table).values()
        )

    def _write_parquet(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        overwrite: bool,
        source_version: int | None,
    ) -> DataFrame:
        path = self._next_path(table)
        # Rebalancing coalesces small partitions into fewer tasks and splits skewed ones across many.
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(path)
        return self._finish(
            path,
            _CommitMetadata(
                df.schema.jsonValue(), "parquet", overwrite, source_version
            ),
        )

    def _mark(self, path: str, commit: _CommitMetadata) -> None:
        files.create_text(
            self.spark, f"{path}/{COMMIT_MARKER_FILE}", json.dumps(vars(commit))
        )

    def _finish(self, path: str, commit: _CommitMetadata) -> DataFrame:
        self._mark(path, commit)
        return self._load(path, commit)

    def _load(self, path: str, commit: _CommitMetadata) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if commit.file_format == "csv":
            return read_typed_csv(self.spark, path, schema, multi_line=True)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _attempts(self, table: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.location(table))
            if name[0].isdigit()
        ]

    def _next_path(self, table: str) -> str:
        sequence_number = (
            max(map(_parse_sequence_number, self._attempts(table)), default=0) + 1
        )
        return f"{self.location(table)}/{sequence_number:010d}-{uuid.uuid4().hex[:8]}"

    def _current(self, table: str) -> dict[str, _CommitMetadata]:
        commits = {}
        for name in reversed(self._attempts(table)):
            path = f"{self.location(table)}/{name}"
            if files.exists(self.spark, f"{path}/{COMMIT_MARKER_FILE}"):
                commits[path] = _CommitMetadata(
                    **json.loads(
                        files.read_text(self.spark, f"{path}/{COMMIT_MARKER_FILE}")
                    )
                )
                if commits[path].replaces:
                    break
        return dict(reversed(commits.items()))
