"""Spark catalog tables and views, for results that other applications query by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemill.operators.sets import union_relations


def _ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


@dataclass(frozen=True)
class ViewDefinition:
    """Builds a view's SQL ``text`` from column expressions, because a permanent view can only be defined in SQL."""

    spark: SparkSession
    text: str

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> ViewDefinition:
        """Return a definition that selects everything from a catalog table or view."""
        return cls(spark, f"SELECT * FROM {_quote_identifier(table)}")

    def select(self, columns: Sequence[Column | str]) -> ViewDefinition:
        """Select columns, like ``DataFrame.select``."""
        return ViewDefinition(
            self.spark, f"SELECT {', '.join(self._as_sql(columns))} FROM ({self.text})"
        )

    def with_columns(self, columns: Mapping[str, Column]) -> ViewDefinition:
        """Add or replace columns, like ``DataFrame.withColumns``."""
        merged = {name: F.col(name) for name in self._names()} | dict(columns)
        return self.select([column.alias(name) for name, column in merged.items()])

    def renamed(self, mapping: Mapping[str, str]) -> ViewDefinition:
        """Rename columns, like ``DataFrame.withColumnsRenamed``."""
        return self.select(
            [F.col(name).alias(mapping.get(name, name)) for name in self._names()]
        )

    def left_join(self, table: str, key: str) -> ViewDefinition:
        """Left join a catalog table on ``key``, appending its non-key columns."""
        join_sql = f"({self.text}) own LEFT JOIN {_quote_identifier(table)} other ON own.`{key}` = other.`{key}`"
        return ViewDefinition(
            self.spark, f"SELECT own.*, other.* EXCEPT (`{key}`) FROM {join_sql}"
        )

    def first_per_key(self, key: str, order_by: Sequence[Column]) -> ViewDefinition:
        """Deduplicate on ``key``, keeping the first row in ascending ``order_by`` order with nulls last.

        The sort expressions add no duplicate columns, so readers that need no other columns can reuse one shuffle
        within a query.
        """
        exprs = [
            expr.rpartition(" AS ")[0]
            for expr in self._as_sql([column.alias("term") for column in order_by])
        ]
        window = f"PARTITION BY `{key}` ORDER BY {', '.join(f'{expr} NULLS LAST' for expr in exprs)}"
        ranked = f"SELECT *, row_number() OVER ({window}) AS _place FROM ({self.text})"
        return ViewDefinition(
            self.spark,
            f"SELECT {', '.join(map(_quote_identifier, self._names()))} FROM ({ranked}) WHERE _place = 1",
        )

    def create(self, name: str) -> None:
        """Create or replace the permanent view ``database.view``. Readers switch to it atomically."""
        _ensure_database(self.spark, name.partition(".")[0])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(name)} AS {self.text}"
        )

    def _names(self) -> list[str]:
        return self.spark.sql(self.text).columns

    def _as_sql(self, columns: Sequence[Column | str]) -> list[str]:
        # Spark renders an expression as SQL once it is resolved. toDF() strips the column qualifiers.
        projected_df = self.spark.sql(self.text).toDF(*self._names()).select(*columns)
        resolved_exprs = projected_df._jdf.queryExecution().analyzed().projectList()
        return [resolved_exprs.apply(index).sql() for index in range(len(columns))]


def create_parquet_view(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Create or replace the permanent view ``database.view`` over a Parquet directory."""
    if spark.read.schema(schema).parquet(path).inputFiles():
        values, source = [
            f"`{column}`" for column in schema.names
        ], f"FROM parquet.`{path}`"
    else:
        values, source = ["NULL"] * len(schema), "WHERE false"
    columns = [
        f"CAST({value} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for value, f in zip(values, schema)
    ]
    ViewDefinition(spark, f"SELECT {', '.join(columns)} {source}").create(name)


def land_table(df: DataFrame, database: str, table: str) -> int:
    """Overwrite the table, creating the database if needed, and return its row count."""
    spark = df.sparkSession
    _ensure_database(spark, database)
    df.write.mode("overwrite").saveAsTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}").count()


def find_tables(
    spark: SparkSession, database_pattern: str, table_pattern: str, exclude: str = ""
) -> list[str]:
    """Return the qualified names of tables that match the case-insensitive LIKE patterns but not ``exclude``."""
    name = F.col("tableName")
    is_match = name.ilike(table_pattern) & ~name.ilike(exclude) & ~F.col("isTemporary")
    databases = spark.sql("SHOW DATABASES").filter(
        F.col("namespace").ilike(database_pattern)
    )
    return sorted(
        f"{database}.{table.tableName}"
        for (database,) in databases.collect()
        for table in spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": database})
        .filter(is_match)
        .collect()
    )


def scan_tables_by_pattern(
    spark: SparkSession, database_pattern: str, table_pattern: str, exclude: str = ""
) -> DataFrame:
    """Union the tables matched by :func:`find_tables`, keeping all columns and adding ``source_table``."""
    names = find_tables(spark, database_pattern, table_pattern, exclude)
    if not names:
        raise LookupError(f"no table matches {database_pattern}.{table_pattern}")
    return union_relations({name: spark.table(name) for name in names})
