"""Train and evaluate classifiers on a shared train/test split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.columns import flag
from casemill.ml.metrics import accuracy, roc_auc
from casemill.operators.joins import join_group_summaries
from casemill.operators.ranking import rank_summary_rows
from casemill.operators.sets import union_all
from casemill.scratch import checkpoint
from casemill.session import map_concurrently


def with_predictions(model: Transformer, df: DataFrame) -> DataFrame:
    """Add a binary classifier's probability of label 1 as ``chance``, and ``predicted``: 1 if above 0.5, else 0.

    The original columns are preserved, even though the model imputes and scales its features in place.
    """
    scored_df = model.transform(df.withColumn("_row", F.struct(*df.columns)))
    if "probability" in scored_df.columns:
        has_probability_array = (
            "class_shares" in scored_df.columns and "class_shares" not in df.columns
        )
        probabilities = (
            F.col("class_shares")
            if has_probability_array
            else vector_to_array(F.col("probability"))
        )
        scored_df = scored_df.withColumn(
            "chance", F.zeroifnull(F.get(probabilities, 1))
        )
    return scored_df.select("_row.*", "chance").withColumn(
        "predicted", flag(F.col("chance") > 0.5)
    )


def binary_metrics(
    scored_df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``accuracy`` and exact ``roc_auc`` for rows scored by :func:`with_predictions`."""
    accuracy_df = scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        accuracy(label_col, "predicted").alias("accuracy"),
    )
    auc_df = roc_auc(
        scored_df, "chance", label_col, group_cols, is_probability=True
    ).select(*group_cols, F.col("auc").alias("roc_auc"))
    return join_group_summaries([accuracy_df, auc_df], group_cols)


def compare_models(
    df: DataFrame, label_col: str, estimators: Mapping[str, Estimator]
) -> DataFrame:
    """Fit the named estimators concurrently on the 'train' ``split`` and rank them by accuracy on the 'test' split."""
    train_df = df.filter("split = 'train'")
    test_df = df.filter("split = 'test'")

    def fit_and_score(name: str) -> DataFrame:
        scored_df = with_predictions(estimators[name].fit(train_df), test_df)
        return checkpoint(
            scored_df.select(
                F.lit(name).alias("model"), label_col, "chance", "predicted"
            )
        )

    scored_df = union_all(map_concurrently(df.sparkSession, fit_and_score, estimators))
    return rank_summary_rows(
        binary_metrics(scored_df, label_col, ["model"]), [F.desc("accuracy"), "model"]
    )
