"""Evaluation metrics for model predictions. All are exact and are returned as DataFrames or aggregate columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.arithmetic import safe_divide
from casemill.functions.columns import ColumnOrName, as_column, flag
from casemill.stats.ranks import rank_sums, count_sample_values

PROBABILITY_BLOCKS = 2**14


def _count_where(condition: Column, weight: str | None) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col(weight) if weight else 1)))


def accuracy(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg(flag(as_column(actual) == as_column(predicted)))


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse`` and ``r2`` over rows with both values. R2 is null for constant actuals."""
    y_true = F.col(actual).cast("double")
    error = y_true - F.col(predicted)
    mse = F.avg(error * error)
    return (
        df.dropna(subset=[actual, predicted])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
            F.when(F.min(y_true) < F.max(y_true), 1 - mse / F.var_pop(y_true)).alias(
                "r2"
            ),
        )
    )


def roc_auc(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    is_probability: bool = False,
) -> DataFrame:
    """Compute the ROC ``auc`` and the counts of ``positives`` and ``negatives``.

    The AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half. Unlike MLlib's
    evaluator, this does not bin scores. ``is_probability`` distributes scores in [0, 1] across more tasks.
    """
    bucket = F.floor(F.col(score) * PROBABILITY_BLOCKS) if is_probability else None
    sums = rank_sums(
        count_sample_values(df, score, F.col(label) == 1, by), score, by, bucket
    )
    auc = safe_divide("u", F.col("n1").cast("double") * F.col("n2"))
    return sums.select(
        *by,
        F.col("n1").alias("positives"),
        F.col("n2").alias("negatives"),
        auc.alias("auc"),
    )


def confusion_matrix(
    df: DataFrame,
    actual: str,
    predicted: str,
    labels: Sequence,
    weight: str | None = None,
) -> DataFrame:
    """Return the ``row_count`` of each (actual, predicted) pair and its ``row_share`` within the actual label.

    ``weight`` optionally names a column of frequency weights.
    """
    count_where = partial(_count_where, weight=weight)

    def build_cell(actual_label, predicted_label) -> Column:
        matches_actual = F.col(actual) == actual_label
        row_count = count_where(matches_actual & (F.col(predicted) == predicted_label))
        return F.struct(
            F.lit(actual_label).alias("actual"),
            F.lit(predicted_label).alias("predicted"),
            row_count.alias("row_count"),
            safe_divide(row_count, count_where(matches_actual)).alias("row_share"),
        )

    cells = F.array(
        *[build_cell(y_true, y_pred) for y_true, y_pred in product(labels, repeat=2)]
    )
    return df.agg(cells.alias("cells")).select(F.inline("cells"))


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Compute per-label precision, recall, F1 and support, plus overall accuracy, from a :func:`confusion_matrix`.

    The 'macro' row is the unweighted mean over the labels that occur, and the 'weighted' row is the mean weighted
    by support. Division by zero yields 0.
    """

    def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
        return F.zeroifnull(safe_divide(numerator, denominator))

    count_where = partial(_count_where, weight="row_count")
    is_actual = F.col("role") == 0
    global_window = Window.partitionBy()
    per_label = (
        confusion_df.select(
            "*", F.posexplode(F.array("actual", "predicted")).alias("role", "own_label")
        )
        .groupBy("own_label")
        .agg(
            count_where(is_actual).alias("support"),
            count_where(~is_actual).alias("guesses"),
            count_where(is_actual & (F.col("actual") == F.col("predicted"))).alias(
                "hits"
            ),
        )
        .withColumn(
            "accuracy",
            divide_or_zero(
                F.sum("hits").over(global_window), F.sum("support").over(global_window)
            ),
        )
    )
    occurrences = F.col("support") + F.col("guesses")
    metrics = {
        "precision": divide_or_zero("hits", "guesses"),
        "recall": divide_or_zero("hits", "support"),
        "f1": divide_or_zero(2 * F.col("hits"), occurrences),
    }
    weights = [
        (F.col("own_label"), F.lit(1)),
        (F.lit("macro"), flag(occurrences > 0)),
        (F.lit("weighted"), F.col("support")),
    ]
    rows = F.array(
        *[
            F.struct(name.cast("string").alias("label"), weight.alias("weight"))
            for name, weight in weights
        ]
    )
    means = [
        divide_or_zero(F.sum(col * F.col("weight")), F.sum("weight")).alias(name)
        for name, col in metrics.items()
    ]
    return (
        per_label.select("*", F.inline(rows))
        .groupBy("label")
        .agg(
            *means,
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def threshold_sweep(
    df: DataFrame,
    score: str,
    is_positive: Column,
    cutoffs: Sequence[float],
    weight: str | None = None,
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, precision and recall per cutoff, flagging rows that score below it."""
    count_where = partial(_count_where, weight=weight)
    positives = count_where(is_positive)
    negatives = count_where(~is_positive)

    def count_flagged(cutoff: float) -> Column:
        is_flagged = F.col(score) < cutoff
        true_positives = count_where(is_flagged & is_positive)
        false_positives = count_where(is_flagged & ~is_positive)
        return F.struct(
            F.lit(cutoff).alias("cutoff"),
            true_positives.alias("tp"),
            false_positives.alias("fp"),
        )

    tp, fp = F.col("tp"), F.col("fp")
    return (
        df.agg(
            F.array(*map(count_flagged, cutoffs)).alias("outcomes"),
            positives.alias("p"),
            negatives.alias("n"),
        )
        .select(F.inline("outcomes"), "p", "n")
        .withColumns({"fn": F.col("p") - tp, "tn": F.col("n") - fp})
        .withColumns(
            {"precision": safe_divide(tp, tp + fp), "recall": safe_divide(tp, "p")}
        )
        .drop("p", "n")
    )
