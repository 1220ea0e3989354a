"""Logistic regression that minimises the summed log-loss plus half the squared weights; the intercept is unpenalised.

A single model is fitted by MLlib. Feature selection and learning curves need the loss at dozens or hundreds of
weight vectors; for those, one scan evaluates all the vectors at once, which turns hundreds of scans into a handful.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.columns import flag
from casemill.ml.blocks import sum_over_rows
from casemill.ml.preparation import PopulationScaler, model_pipeline
from casemill.scratch import checkpoint
from casemill.session import create_small_df, ensure_min_partitions

MAX_NEWTON_STEPS = 60
MAX_ROUGH_SCANS = 8
ROUGH_ANCHORS = 48
ROUGH_TOLERANCE = 0.02

# Newton's method converges quadratically: the remaining error is about the square of the last step.
NEWTON_TOLERANCE = 1e-6

# Added to each probability in the learning curve to avoid log(0).
LOG_GUARD = 1e-9


@dataclass(frozen=True)
class LinearScore:
    """The intercept and per-feature weights of a fitted model."""

    intercept: float
    weights: Mapping[str, float]

    @property
    def log_odds(self) -> str:
        """SQL expression for the log-odds of the positive class."""
        terms = [f"{weight!r}D * `{name}`" for name, weight in self.weights.items()]
        return " + ".join([f"{self.intercept!r}D", *terms])

    def prediction(self) -> Column:
        """Return 1 where the positive-class probability exceeds 0.5, else 0."""
        return flag(F.expr(self.log_odds) > 0)


class _UnitPenaltyLogistic(Estimator):
    """Fits with MLlib and returns a SQL transformer that adds the positive-class probability as ``chance``."""

    def __init__(self, inputs: Sequence[str], label: str):
        super().__init__()
        self.inputs, self.label = list(inputs), label

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        # MLlib regularises the mean loss instead of the sum, so divide the penalty by the row count.
        reg_param = 1 / max(dataset.count(), 1)
        estimator = LogisticRegression(
            labelCol=self.label,
            regParam=reg_param,
            standardization=False,
            maxIter=2000,
            tol=1e-8,
        )
        model = estimator.fit(
            VectorAssembler(inputCols=self.inputs, outputCol="features").transform(
                dataset
            )
        )
        if not np.isfinite(model.intercept):
            raise ValueError("logistic regression needs training rows of both classes")
        score = LinearScore(
            model.intercept,
            dict(zip(self.inputs, model.coefficients.toArray().tolist())),
        )
        return SQLTransformer(
            statement=f"SELECT *, 1 / (1 + exp(-({score.log_odds}))) AS chance FROM __THIS__"
        )


def logistic_regression(inputs: Sequence[str], label: str) -> Pipeline:
    """Build a pipeline of median imputation, standard scaling and logistic regression on a 0/1 label."""
    return model_pipeline(inputs, _UnitPenaltyLogistic(inputs, label))


class _Derivatives(NamedTuple):
    """Loss, gradient and Hessian summed over all rows, with one entry per coefficient vector."""

    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


def _compute_derivatives(
    df: DataFrame,
    inputs: Sequence[str],
    label: str,
    coefficients: np.ndarray,
    log_guard: float = 0.0,
) -> _Derivatives:
    """Compute the loss, gradient and Hessian for every row of ``coefficients`` (intercept first) in one scan.

    Each row of ``df`` is weighted by its ``_copies`` column.
    """
    num_models, size = coefficients.shape
    # The Hessian is symmetric, so only the upper triangle is summed.
    triu_rows, triu_cols = np.triu_indices(size)

    def compute_partial_sums(rows: np.ndarray) -> np.ndarray:
        design = np.vstack([np.ones(len(rows)), rows.T[2:]])
        sign = 2 * rows[:, 0] - 1
        row_weights = rows[:, 1]
        p_correct = 1 / (1 + np.exp(np.minimum(-coefficients @ (design * sign), 700)))
        p_error = 1 - p_correct
        weighted_design = design * row_weights
        outer = np.empty((len(triu_rows), len(rows)))
        for axis, offset in enumerate(np.flatnonzero(triu_rows == triu_cols)):
            np.multiply(
                design[axis],
                weighted_design[axis:],
                out=outer[offset : offset + size - axis],
            )
        loss = np.log(p_correct + log_guard) @ -row_weights
        return np.column_stack(
            [
                loss,
                p_error @ (weighted_design * -sign).T,
                (p_correct * p_error) @ outer.T,
            ]
        )

    sums = sum_over_rows(
        df,
        [label, "_copies", *inputs],
        compute_partial_sums,
        (num_models, 1 + size + len(triu_rows)),
    )
    hessian = np.empty((num_models, size, size))
    hessian[:, triu_rows, triu_cols] = hessian[:, triu_cols, triu_rows] = sums[
        :, size + 1 :
    ]
    return _Derivatives(sums[:, 0], sums[:, 1 : size + 1], hessian)


def fit_subsets(
    df: DataFrame,
    subsets: Sequence[Sequence[str]],
    label: str,
    start: LinearScore | None = None,
) -> list[LinearScore]:
    """Fit one model per subset of imputed, scaled features by Newton's method, sharing each scan across models."""
    inputs = list(dict.fromkeys(name for subset in subsets for name in subset))
    active_masks = np.array(
        [[True, *(name in subset for name in inputs)] for subset in subsets]
    )
    penalty = np.array([0.0] + [1.0] * len(inputs))
    start = start or LinearScore(0.0, {})
    coefficients = active_masks * np.array(
        [start.intercept, *(start.weights.get(name, 0.0) for name in inputs)]
    )
    steps = np.zeros(active_masks.shape)
    best_objectives = np.full(len(subsets), np.inf)
    for _ in range(MAX_NEWTON_STEPS):
        derivatives = _compute_derivatives(
            df.withColumn("_copies", F.lit(1)), inputs, label, coefficients
        )
        for model_idx, mask in enumerate(active_masks):
            objective = (
                derivatives.loss[model_idx] + penalty @ coefficients[model_idx] ** 2 / 2
            )
            if objective > best_objectives[model_idx] * (1 + 1e-10):
                # The last step overshot, so backtrack by half.
                steps[model_idx] /= 2
                coefficients[model_idx] += steps[model_idx]
                continue
            gradient = (
                derivatives.gradient[model_idx] + penalty * coefficients[model_idx]
            )
            hessian = derivatives.hessian[model_idx] + np.diag(penalty)
            steps[model_idx, mask] = np.linalg.lstsq(
                hessian[np.ix_(mask, mask)], gradient[mask]
            )[0]
            coefficients[model_idx] -= steps[model_idx]
            best_objectives[model_idx] = objective
        if np.abs(steps).max() < NEWTON_TOLERANCE:
            break
    else:
        raise ArithmeticError(
            f"logistic regression did not converge in {MAX_NEWTON_STEPS} steps"
        )
    return [
        LinearScore(
            fitted[0], {name: fitted[1 + inputs.index(name)] for name in subset}
        )
        for subset, fitted in zip(subsets, coefficients.tolist())
    ]


def logistic_descent_curve(
    df: DataFrame,
    inputs: Sequence[str],
    label: str,
    learning_rate: float = 0.3,
    num_steps: int = 400,
) -> DataFrame:
    """Return the learning curve of unpenalised full-batch gradient descent, starting from zero coefficients.

    Rows with nulls are dropped and the features are standardised. Each ``step`` has the mean ``log_loss`` before its
    update, and the ``intercept`` and ``weights`` after it.
    """
    schema = "step int, log_loss double, intercept double, weights array<double>"
    non_null_df = df.dropna(subset=[*inputs, label])
    num_rows = non_null_df.count()
    if not num_rows:
        return create_small_df(df.sparkSession, [], schema)
    deduped = checkpoint(
        ensure_min_partitions(
            non_null_df.groupBy(*inputs, label).agg(F.count("*").alias("_copies"))
        )
    )
    scaled_df = PopulationScaler(inputs).fit(non_null_df).transform(deduped)
    evaluate = partial(
        _compute_derivatives, scaled_df, inputs, label, log_guard=LOG_GUARD
    )
    path, losses = _run_gradient_descent(
        evaluate, len(inputs) + 1, learning_rate / num_rows, num_steps
    )
    return create_small_df(
        df.sparkSession,
        zip(itertools.count(1), losses / num_rows, path[:, 0], path[:, 1:]),
        schema,
    )


def _run_gradient_descent(
    evaluate: Callable[[np.ndarray], _Derivatives],
    size: int,
    learning_rate: float,
    num_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run gradient descent from zero and return the coefficients after each step and the loss before it.

    All steps are solved jointly to avoid one scan per step. Each scan computes the gradient and Hessian at anchor
    points along an estimated path; the descent is then replayed on those Taylor expansions to get the next estimate.
    This is Newton's method on the whole path, and it converges to the sequential descent path in about six scans.
    """
    path = np.zeros((num_steps + 1, size))
    losses = np.zeros(num_steps)
    # A few anchors are enough while the estimate is coarse. They are densest early on, where the path changes fastest.
    anchors = (
        np.unique(np.geomspace(1, num_steps, ROUGH_ANCHORS).round().astype(int)) - 1
    )
    for scan in itertools.count(1):
        previous_path = path.copy()
        derivatives = evaluate(previous_path[anchors])
        for step in range(num_steps):
            idx = np.abs(anchors - step).argmin()
            delta = path[step] - previous_path[anchors[idx]]
            path[step + 1] = path[step] - learning_rate * (
                derivatives.gradient[idx] + derivatives.hessian[idx] @ delta
            )
            losses[step] = derivatives.loss[idx] + derivatives.gradient[idx] @ delta
        max_change = np.abs(path - previous_path).max()
        if not np.isfinite(max_change):
            raise ValueError("gradient descent diverges at this rate")
        if len(anchors) == num_steps and max_change < NEWTON_TOLERANCE:
            return path[1:], losses
        # With every step as an anchor, each scan makes at least one more step exact, so the loop terminates.
        if max_change < ROUGH_TOLERANCE or scan == MAX_ROUGH_SCANS:
            anchors = np.arange(num_steps)
