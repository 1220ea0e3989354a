"""Feature selection by univariate scores, pairwise correlation, recursive elimination and cross-validation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.arithmetic import safe_divide
from casemill.ml.logistic import fit_subsets
from casemill.ml.metrics import accuracy
from casemill.ml.preparation import model_pipeline, standard_scale
from casemill.operators.ranking import rank_summary_rows
from casemill.operators.reshape import unpivot
from casemill.session import map_concurrently, create_small_df
from casemill.stats.correlation import mean_products

# Takes a DataFrame, its feature columns and its label column, and returns one (name, score) row per feature.
Scorer = Callable[[DataFrame, Sequence[str], str], DataFrame]

# Values equal to this many decimals are treated as ties, so that floating-point noise never affects the order.
TIE_DECIMALS = 10


def anova_f_scores(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute the one-way ANOVA ``f_score`` of each feature. Features must be non-null.

    The score is null if there is only one class or the within-class variance is zero.
    """
    per_class = (
        unpivot(
            df.select(label, *features), [label], cast_to="double", field_name="feature"
        )
        .groupBy("feature", label)
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.when(F.min("value") < F.max("value"), F.var_pop("value"))
            .otherwise(0.0)
            .alias("variance"),
        )
    )
    n = F.col("n")
    mean = F.col("mean")
    num_classes = F.count("*")
    window = Window.partitionBy("feature")
    ms_between = safe_divide(
        F.sum(n * (mean - F.col("grand_mean")) ** 2), num_classes - 1
    )
    ms_within = safe_divide(F.sum(n * F.col("variance")), F.sum(n) - num_classes)
    return (
        per_class.withColumn(
            "grand_mean",
            safe_divide(F.sum(n * mean).over(window), F.sum(n).over(window)),
        )
        .groupBy("feature")
        .agg(safe_divide(ms_between, ms_within).alias("f_score"))
    )


def mutual_information(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute the ``mutual_information`` in nats between the label and each feature, treated as categorical.

    Bin high-cardinality features first, or they will look informative by chance alone.
    """
    long_df = unpivot(
        df.select(label, *features), [label], cast_to="double", field_name="feature"
    )
    n = F.col("n")

    def weighted_log_prob(*partition_cols: str) -> Column:
        return n * F.log(n / F.sum(n).over(Window.partitionBy(*partition_cols)))

    joint_counts = long_df.groupBy("feature", "value", label).agg(
        F.count("*").alias("n")
    )
    per_class = (
        joint_counts.withColumn("given_value", weighted_log_prob("feature", "value"))
        .groupBy("feature", label)
        .agg(F.sum(n).alias("n"), F.sum("given_value").alias("given_value"))
        .withColumn("gain", F.col("given_value") - weighted_log_prob("feature"))
    )
    mutual_info = F.greatest(F.sum("gain") / F.sum(n), F.lit(0.0))
    return per_class.groupBy("feature").agg(mutual_info.alias("mutual_information"))


def rank_features(
    scores: DataFrame, features: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Rank features by descending score, breaking ties by their ``position`` in ``features``."""
    positions = create_small_df(
        scores.sparkSession, zip(features, count(1)), "feature string, position int"
    )
    order_by = [F.round(score_col, TIE_DECIMALS).desc_nulls_last(), "position"]
    return rank_summary_rows(
        positions.join(scores, "feature", "left"), order_by, position=rank_col
    )


def select_k_best(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    k_values: Sequence[int],
    scorer: Scorer = anova_f_scores,
) -> list[list[str]]:
    """Return the k highest-scoring features for each k in ``k_values``, preserving the order of ``features``."""
    scores = scorer(df, features, label).toDF("feature", "score")
    ranks = dict(
        rank_features(scores, features, "score", "rank")
        .select("feature", "rank")
        .collect()
    )
    return [[name for name in features if ranks[name] <= k] for k in k_values]


def correlated_pairs(
    df: DataFrame, features: Sequence[str], threshold: float = 0.3
) -> DataFrame:
    """Return feature pairs with absolute correlation above ``threshold``, highest first. Features must be non-null."""
    abs_corr = abs(mean_products(standard_scale(df, features), features))
    pairs = [
        pair
        for pair in combinations(range(len(features)), 2)
        if abs_corr[pair] > threshold
    ]
    pairs.sort(key=lambda pair: -round(abs_corr[pair], TIE_DECIMALS))
    rows = [
        (features[a], features[b], min(abs_corr[a, b], 1.0), position)
        for position, (a, b) in enumerate(pairs, 1)
    ]
    schema = "feature_a string, feature_b string, abs_correlation double, position int"
    return create_small_df(df.sparkSession, rows, schema)


def recursive_elimination(
    df: DataFrame, features: Sequence[str], label: str, keep: int
) -> list[str]:
    """Run recursive feature elimination and return the dropped features in order.

    Each round refits a logistic model and drops the feature with the smallest absolute weight, until ``keep`` remain.
    """
    scaled_df = model_pipeline(features).fit(df).transform(df)
    remaining, dropped, model = list(features), [], None
    while len(remaining) > keep:
        (model,) = fit_subsets(scaled_df, [remaining], label, start=model)
        importances = [
            round(abs(model.weights[name]), TIE_DECIMALS) for name in remaining
        ]
        dropped.append(remaining.pop(importances.index(min(importances))))
    return dropped


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    k_values: Sequence[int],
    num_folds: int,
    scorer: Scorer = anova_f_scores,
) -> DataFrame:
    """Compute held-out accuracy per k and fold for imputation, scaling, k-best selection and logistic regression.

    ``df`` must have a ``fold`` column from 1 to ``num_folds``. Every stage is fitted on the training folds only. The
    models of one fold are fitted together, and the folds run concurrently.
    """

    def evaluate_fold(fold: int) -> list[tuple]:
        is_held_out = F.col("fold") == fold
        prepared_df = (
            model_pipeline(features).fit(df.filter(~is_held_out)).transform(df)
        )
        subsets = select_k_best(
            prepared_df.filter(~is_held_out), features, label, k_values, scorer
        )
        models = fit_subsets(prepared_df.filter(~is_held_out), subsets, label)
        accuracy_exprs = [accuracy(label, model.prediction()) for model in models]
        row_count, *accuracies = (
            prepared_df.filter(is_held_out).agg(F.count("*"), *accuracy_exprs).first()
        )
        return [
            (k, fold, row_count, selected, score)
            for k, selected, score in zip(k_values, subsets, accuracies)
        ]

    results = [
        row
        for rows in map_concurrently(
            df.sparkSession, evaluate_fold, range(1, num_folds + 1)
        )
        for row in rows
    ]
    schema = (
        "k int, fold int, fold_rows bigint, selected array<string>, accuracy double"
    )
    results_df = create_small_df(df.sparkSession, results, schema)
    return results_df.withColumn(
        "mean_accuracy", F.avg("accuracy").over(Window.partitionBy("k"))
    )
