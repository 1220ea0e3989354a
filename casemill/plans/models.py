"""Models that predict request outcomes from submission-time features. Each reports its held-out metrics."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.sla import SLA_BANDS
from casemill.functions.text import ordinal_encode
from casemill.ml import linear, logistic, metrics, trees
from casemill.ml.comparison import binary_metrics, compare_models, with_predictions
from casemill.ml.neighbours import knn_classify
from casemill.ml.preparation import MedianImputer, model_pipeline, without_imputer
from casemill.ml.trees import TreeSettings
from casemill.operators.sampling import train_test_split
from casemill.operators.sets import union_all
from casemill.plans.features import (
    KEY_COLUMN,
    LABEL_COLUMN,
    labelled_rows,
    load_feature_table,
)
from casemill.plans.inputs import Inputs
from casemill.plans.marts import FEATURE_COLUMNS, load_enriched_requests
from casemill.plans.registry import job
from casemill.reporting import collect_records, report
from casemill.scratch import checkpoint, columnar_checkpoint
from casemill.session import map_concurrently, call_concurrently, create_small_df

HOURS_COLUMN = "resolution_hours"
TRAIN, TEST = "split = 'train'", "split = 'test'"


def _load_train_test_split(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    return train_test_split(labelled_rows(spark, data_dir), KEY_COLUMN, LABEL_COLUMN)


def held_out_quality(scored: DataFrame) -> dict:
    """Compute accuracy, ROC AUC, the confusion matrix and per-class metrics on the test split.

    The ``miss`` entry holds the precision and recall of class 0 (SLA missed).
    """
    test_df = scored.filter(TEST)

    def compute_class_metrics() -> tuple[list[dict], list[dict]]:
        confusion_df = checkpoint(
            metrics.confusion_matrix(test_df, LABEL_COLUMN, "predicted", [0, 1])
        ).coalesce(1)
        return collect_records(confusion_df), collect_records(
            metrics.classification_report(confusion_df).sort("label")
        )

    (overall_metrics,), (confusion_records, class_metrics) = call_concurrently(
        scored.sparkSession,
        lambda: collect_records(binary_metrics(test_df, LABEL_COLUMN)),
        compute_class_metrics,
    )
    return {
        "test_rows": overall_metrics["row_count"],
        "accuracy": overall_metrics["accuracy"],
        "roc_auc": overall_metrics["roc_auc"],
        "miss": {
            metric: class_metrics[0][metric] for metric in ("precision", "recall")
        },
        "classes": class_metrics,
        "confusion": confusion_records,
    }


def _predict_sla(
    spark: SparkSession, data_dir: Inputs, estimator: Estimator, job_name: str
) -> DataFrame:
    split_df = _load_train_test_split(spark, data_dir)
    scored_df = with_predictions(estimator.fit(split_df.filter(TRAIN)), split_df)
    scored_df = checkpoint(
        scored_df.select(KEY_COLUMN, "split", LABEL_COLUMN, "chance", "predicted")
    )
    report(job_name, **held_out_quality(scored_df))
    return scored_df.toDF(
        KEY_COLUMN,
        "split",
        "actual_sla_met",
        "predicted_probability",
        "predicted_sla_met",
    )


@job
def resolution_regression(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Predict resolution hours with least-squares linear regression and report each feature's coefficient."""
    labelled_df = (
        load_feature_table(spark, data_dir)
        .dropna(subset=HOURS_COLUMN)
        .select(KEY_COLUMN, F.col(HOURS_COLUMN).cast("double"), *FEATURE_COLUMNS)
    )
    split_df = train_test_split(checkpoint(labelled_df), KEY_COLUMN)
    model = linear.linear_regression(FEATURE_COLUMNS, HOURS_COLUMN).fit(
        split_df.filter(TRAIN)
    )
    regressor = model.stages[-1]
    predictions_df = model.transform(split_df)
    (test_metrics,) = collect_records(
        metrics.regression_metrics(
            predictions_df.filter(TEST), HOURS_COLUMN, "prediction"
        )
    )
    coefficients = dict(zip(FEATURE_COLUMNS, regressor.coefficients.toArray().tolist()))
    report(
        "resolution_regression",
        intercept=regressor.intercept,
        coefficients=coefficients,
        test=test_metrics,
    )
    return predictions_df.select(KEY_COLUMN, "split", HOURS_COLUMN, "prediction").toDF(
        KEY_COLUMN, "split", "actual_hours", "predicted_hours"
    )


@job
def linear_descent_curve(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Track the error and weights of the resolution-time model during gradient descent."""
    features_df = checkpoint(
        load_feature_table(spark, data_dir).select(HOURS_COLUMN, *FEATURE_COLUMNS)
    )
    return linear.linear_descent_curve(features_df, FEATURE_COLUMNS, HOURS_COLUMN)


@job
def sla_logistic_model(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Predict each labelled request's probability of meeting its SLA with logistic regression."""
    return _predict_sla(
        spark,
        data_dir,
        logistic.logistic_regression(FEATURE_COLUMNS, LABEL_COLUMN),
        "sla_logistic_model",
    )


@job
def logistic_descent_curve(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Track the loss and weights of the SLA classifier during gradient descent."""
    return logistic.logistic_descent_curve(
        labelled_rows(spark, data_dir), FEATURE_COLUMNS, LABEL_COLUMN
    )


@job
def sla_decision_tree(
    spark: SparkSession,
    data_dir: Inputs,
    max_depth: int = 4,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Predict each labelled request's probability of meeting its SLA with a tree kept shallow to avoid overfitting."""
    estimator = trees.decision_tree(
        FEATURE_COLUMNS, LABEL_COLUMN, KEY_COLUMN, max_depth, settings
    )
    return _predict_sla(spark, data_dir, estimator, "sla_decision_tree")


@job
def sla_boosted_trees(
    spark: SparkSession,
    data_dir: Inputs,
    tree_count: int = 300,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Predict each labelled request's probability of meeting its SLA with gradient-boosted trees."""
    estimator = trees.gradient_boosting(
        FEATURE_COLUMNS, LABEL_COLUMN, KEY_COLUMN, tree_count, settings
    )
    return _predict_sla(spark, data_dir, estimator, "sla_boosted_trees")


@job
def tree_depth_curve(
    spark: SparkSession,
    data_dir: Inputs,
    max_depth: int = 20,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Compute train and test accuracy by depth to show where a decision tree starts to overfit."""
    curve_df = trees.depth_curve(
        _load_train_test_split(spark, data_dir),
        FEATURE_COLUMNS,
        LABEL_COLUMN,
        KEY_COLUMN,
        max_depth,
        settings,
    )
    labelled_count = (F.col("train_rows") + F.col("test_rows")).alias("labelled_rows")
    return curve_df.select("max_depth", labelled_count, *curve_df.columns[1:])


@job
def speed_band_forest(
    spark: SparkSession,
    data_dir: Inputs,
    tree_count: int = 300,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each request as Fast, On-time or Slow with a three-class random forest."""
    band_index = ordinal_encode("resolution_band", SLA_BANDS).alias("band")
    encoded_df = load_enriched_requests(
        spark, data_dir, "channels", "districts"
    ).select(KEY_COLUMN, band_index, *FEATURE_COLUMNS)
    split_df = train_test_split(
        columnar_checkpoint(encoded_df.dropna(subset="band")), KEY_COLUMN, "band"
    )
    model = trees.random_forest(
        FEATURE_COLUMNS, "band", KEY_COLUMN, tree_count, settings
    ).fit(split_df.filter(TRAIN))
    band_names = F.lit(list(SLA_BANDS))
    actual = band_names[F.col("band")]
    predicted = band_names[F.col("prediction").cast("int")]
    predictions_df = checkpoint(
        model.transform(split_df).select(
            KEY_COLUMN,
            "split",
            actual.alias("actual_band"),
            predicted.alias("predicted_band"),
        )
    )
    confusion_df = metrics.confusion_matrix(
        predictions_df.filter(TEST), "actual_band", "predicted_band", SLA_BANDS
    )
    report("speed_band_forest", confusion=collect_records(confusion_df))
    return predictions_df


@job
def forest_feature_importances(
    spark: SparkSession,
    data_dir: Inputs,
    tree_count: int = 300,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return the feature importances of a random forest SLA classifier in descending order."""
    estimator = trees.random_forest(
        FEATURE_COLUMNS, LABEL_COLUMN, KEY_COLUMN, tree_count, settings
    )
    model = estimator.fit(_load_train_test_split(spark, data_dir).filter(TRAIN))
    ranked_features = enumerate(
        trees.feature_importances(model, FEATURE_COLUMNS).items(), 1
    )
    rows = [
        (name, importance, position) for position, (name, importance) in ranked_features
    ]
    return create_small_df(
        spark, rows, "feature string, importance double, position int"
    )


@job
def sla_nearest_neighbours(
    spark: SparkSession, data_dir: Inputs, k: int = 15
) -> DataFrame:
    """Classify each test request by a vote of its k nearest training requests, with and without feature scaling.

    Without scaling, population dominates the distance metric. The two variants show the effect on accuracy.
    """
    split_df = _load_train_test_split(spark, data_dir)

    def classify(variant: str) -> DataFrame:
        prepared_df = (
            model_pipeline(FEATURE_COLUMNS, scale=variant == "scaled")
            .fit(split_df.filter(TRAIN))
            .transform(split_df)
        )
        classified_df = knn_classify(
            prepared_df.filter(TRAIN),
            prepared_df.filter(TEST),
            FEATURE_COLUMNS,
            KEY_COLUMN,
            LABEL_COLUMN,
            k,
        )
        return checkpoint(
            classified_df.select(
                F.lit(variant).alias("variant"),
                KEY_COLUMN,
                F.col(LABEL_COLUMN).alias("actual_sla_met"),
                F.col("neighbours.id").alias("neighbour_ids"),
                F.size(F.array_remove("neighbours.label", 0)).alias("votes_met"),
                F.col("predicted").cast("int").alias("predicted_sla_met"),
            )
        )

    predictions_df = union_all(
        map_concurrently(spark, classify, ["unscaled", "scaled"])
    )
    accuracy = metrics.accuracy("actual_sla_met", "predicted_sla_met").alias("accuracy")
    report(
        "sla_nearest_neighbours",
        variants=collect_records(predictions_df.groupBy("variant").agg(accuracy)),
    )
    return predictions_df


@job
def model_leaderboard(
    spark: SparkSession,
    data_dir: Inputs,
    tree_count: int = 300,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Compare five SLA classifiers on the same split, plus one whose scores are inflated by target leakage."""
    split_df = _load_train_test_split(spark, data_dir)
    split_df = checkpoint(
        MedianImputer([*FEATURE_COLUMNS, HOURS_COLUMN])
        .fit(split_df.filter(TRAIN))
        .transform(split_df)
    )
    estimators = {
        "boosted": trees.gradient_boosting(
            FEATURE_COLUMNS, LABEL_COLUMN, KEY_COLUMN, tree_count, settings
        ),
        "forest": trees.random_forest(
            FEATURE_COLUMNS, LABEL_COLUMN, KEY_COLUMN, tree_count, settings
        ),
        "deep_tree": trees.decision_tree(
            FEATURE_COLUMNS, LABEL_COLUMN, KEY_COLUMN, settings=settings
        ),
        "shallow_tree": trees.decision_tree(
            FEATURE_COLUMNS, LABEL_COLUMN, KEY_COLUMN, max_depth=4, settings=settings
        ),
        "logistic": logistic.logistic_regression(FEATURE_COLUMNS, LABEL_COLUMN),
        "logistic_leaked": logistic.logistic_regression(
            [*FEATURE_COLUMNS, HOURS_COLUMN], LABEL_COLUMN
        ),
    }
    return compare_models(
        split_df,
        LABEL_COLUMN,
        {name: without_imputer(estimator) for name, estimator in estimators.items()},
    ).select(
        "model",
        (F.col("model") == "logistic_leaked").alias("uses_outcome"),
        F.lit(split_df.count()).cast("bigint").alias("labelled_rows"),
        F.col("row_count").alias("test_rows"),
        "accuracy",
        "roc_auc",
        "position",
    )
