"""Unions and differences of tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField


def union_all(tables: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union tables by column name, keeping duplicates. With ``allow_missing``, missing columns are filled with null."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), tables)


def union_relations(
    tables: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
    source_column: str | None = "source_table",
    where: Column | None = None,
) -> DataFrame:
    """Union named tables with different schemas, tagging each row with the name of its source table.

    Columns are matched case-insensitively. Each takes its name and type from the first table that contains it, unless
    ``types`` overrides the type. ``include`` keeps only the listed columns, and ``exclude`` drops the listed columns.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    included = {name.lower() for name in include}
    excluded = {name.lower() for name in exclude}
    overrides = {name.lower(): data_type for name, data_type in (types or {}).items()}
    fields: dict[str, StructField] = {}
    for table in tables.values():
        for field in table.schema:
            fields.setdefault(field.name.lower(), field)
    fields = {
        key: field
        for key, field in fields.items()
        if key in (included or fields) and key not in excluded
    }

    def align_schema(name: str, table: DataFrame) -> DataFrame:
        columns_by_name = {column.lower(): table[column] for column in table.columns}
        source_tag = [F.lit(name).alias(source_column)] if source_column else []
        columns = [
            columns_by_name.get(key, F.lit(None))
            .cast(overrides.get(key, field.dataType))
            .alias(field.name)
            for key, field in fields.items()
        ]
        return (table if where is None else table.filter(where)).select(
            *source_tag, *columns
        )

    return union_all(align_schema(name, table) for name, table in tables.items())


def symmetric_difference(
    left: DataFrame, right: DataFrame, sides: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the distinct rows found in only one table, with that table's name in ``side``. Nulls compare equal.

    A single aggregation computes both directions, whereas two set differences would shuffle each table twice.
    """
    tagged = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    return (
        tagged.groupBy(*left.columns)
        .agg(
            F.bool_or("_is_left").alias("_in_left"),
            F.bool_or(~F.col("_is_left")).alias("_in_right"),
        )
        .filter(F.col("_in_left") != F.col("_in_right"))
        .select(
            F.when(F.col("_in_left"), sides[0]).otherwise(sides[1]).alias("side"),
            *left.columns,
        )
    )
