"""Pearson correlation between the columns of a table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every ordered column pair in one aggregation, using rows where both are non-null.

    The result is null if either column is constant over those rows, where Spark's ``corr`` would raise an error.
    """

    def correlate_pair(left: str, right: str) -> Column:
        a, b = (
            F.when(F.isnotnull(y), F.col(x).cast("double"))
            for x, y in sorted([(left, right), (right, left)])
        )
        has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        coefficient = (
            F.lit(1.0)
            if left == right
            else F.covar_pop(a, b) / F.sqrt(F.var_pop(a) * F.var_pop(b))
        )
        return F.struct(
            F.lit(left).alias("column_a"),
            F.lit(right).alias("column_b"),
            F.count(a).alias("pairs"),
            F.when(has_variance, coefficient).alias("correlation"),
        )

    correlations = F.array(
        *[correlate_pair(left, right) for left, right in product(columns, repeat=2)]
    )
    return df.agg(correlations.alias("cells")).select(F.inline("cells"))


def mean_products(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the mean product of each pair of columns, which must not contain nulls.

    For standardised columns this is the correlation matrix. An empty DataFrame returns all zeros.
    """
    mean_exprs = [
        F.avg(F.col(a) * F.col(b)) for a, b in combinations_with_replacement(columns, 2)
    ]
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = [
        mean or 0.0 for mean in df.agg(*mean_exprs).first()
    ]
    return upper + np.triu(upper, 1).T
