"""Principal component analysis (PCA) on standardised columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.ml.preparation import PopulationScaler
from casemill.stats.correlation import mean_products

# Floating-point sums vary in their last bits with task completion order. Rounding the fitted parameters makes the
# coordinates, and therefore the clusters, reproducible across runs.
SIGNIFICANT_DIGITS = 10


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model with unit-length ``loadings``, one row per component.

    The loadings apply to the columns after standardisation with ``means`` and ``deviations``.
    """

    columns: Sequence[str]
    means: np.ndarray
    deviations: np.ndarray
    loadings: np.ndarray
    variance_shares: np.ndarray

    def coordinates(self) -> dict[str, Column]:
        """Return expressions that project a row onto the components, keyed ``pc1``, ``pc2`` and so on."""
        scaled_columns = [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                self.columns, self.means.tolist(), self.deviations.tolist()
            )
        ]
        return {
            f"pc{index}": sum(
                value * loading for value, loading in zip(scaled_columns, loadings)
            )
            for index, loadings in enumerate(self.loadings.tolist(), 1)
        }


def pca(
    df: DataFrame, columns: Sequence[str], num_components: int = 2
) -> PrincipalComponents:
    """Fit PCA on rows without missing values. Each component is signed so its largest absolute loading is positive."""
    scaler = PopulationScaler(columns).fit(df)
    eigenvalues, eigenvectors = np.linalg.eigh(
        mean_products(scaler.transform(df), columns)
    )
    loadings = eigenvectors.T[::-1][:num_components].round(SIGNIFICANT_DIGITS)
    dominant_loadings = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
    )
    means, stddevs = (
        np.array(
            [
                float(f"{scaler.figures[name][statistic]:.{SIGNIFICANT_DIGITS}e}")
                for name in columns
            ]
        )
        for statistic in ("mean", "deviation")
    )
    explained_variance_ratio = eigenvalues[::-1][:num_components] / max(
        eigenvalues.sum(), 1.0
    )
    return PrincipalComponents(
        list(columns),
        means,
        stddevs,
        loadings * np.sign(dominant_loadings),
        explained_variance_ratio,
    )
