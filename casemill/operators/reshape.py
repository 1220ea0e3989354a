"""Pivoting and unpivoting between wide and long formats."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.text import slugify_name
from casemill.operators.projection import star_except


def pivot(
    column: str,
    values: Sequence,
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    matches: Callable[[Column, object], Column] = operator.eq,
    then: Column | int = 1,
    otherwise: Column | int | None = 0,
    prefix: str = "",
    suffix: str = "",
    labels: Sequence[str] | None = None,
) -> list[Column]:
    """Build one conditional aggregate per value for use in ``agg``, named after the slugified value or label.

    Unlike ``GroupedData.pivot``, several pivots can share one aggregation and empty cells default to 0.
    """

    def aggregate_for(value) -> Column:
        return aggregate(
            F.when(matches(F.col(column), value), then).otherwise(otherwise)
        )

    names = [slugify_name(f"{prefix}{label}{suffix}") for label in labels or values]
    return [
        aggregate_for(value).alias(name)
        for value, name in zip(values, names, strict=True)
    ]


def unpivot(
    df: DataFrame,
    ids: Sequence[str] = (),
    *,
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot every column not in ``ids`` or ``remove``, giving one row per input row and column. Nulls are kept."""
    value_columns = star_except(df, [*ids, *remove]).columns
    cast_df = df.select(*ids, *[F.col(name).cast(cast_to) for name in value_columns])
    return cast_df.unpivot(list(ids), value_columns, field_name, value_name)
