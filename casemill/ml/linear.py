"""Least-squares linear regression and its gradient descent loss curve."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from casemill.ml.preparation import model_pipeline, standard_scale
from casemill.session import create_small_df
from casemill.stats.correlation import mean_products


def linear_regression(feature_cols: Sequence[str], target_col: str) -> Pipeline:
    """Build a pipeline of median imputation and OLS with an intercept, solved by normal equations in one scan."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regressor = LinearRegression(
        labelCol=target_col, solver="normal", tol=1e-14, maxIter=1000
    )
    return model_pipeline(feature_cols, assembler, regressor, scale=False)


def linear_descent_curve(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    learning_rate: float = 0.1,
    num_steps: int = 400,
) -> DataFrame:
    """Run full-batch gradient descent from zero weights on the standardised rows with no missing values.

    Each ``step`` records the ``mse`` before its update and the ``weights`` after it. The gradient depends on the data
    only through the correlation matrix, so one aggregation is reused for all steps. The intercept stays at 0.
    """
    columns = [*feature_cols, target_col]
    complete_df = df.dropna(subset=columns)
    corr_matrix = mean_products(standard_scale(complete_df, columns), columns)
    feature_corr = corr_matrix[:-1, :-1]
    target_corr = corr_matrix[:-1, -1]
    target_variance = corr_matrix[-1, -1]
    weights, curve = np.zeros(len(feature_cols)), []
    for step in range(0 if complete_df.isEmpty() else num_steps):
        gradient = feature_corr @ weights - target_corr
        mse = target_variance + weights @ (gradient - target_corr)
        weights = weights - learning_rate * gradient
        curve.append((step + 1, mse, weights))
    return create_small_df(
        df.sparkSession, curve, "step int, mse double, weights array<double>"
    )
