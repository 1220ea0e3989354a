"""Production SLA model: training, batch scoring, risk reporting and evaluation against actual outcomes."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.arithmetic import rounded_ratio, safe_divide
from casemill.functions.columns import flag
from casemill.ml.comparison import with_predictions
from casemill.ml.preparation import model_inputs
from casemill.ml.trees import TreeSettings, random_forest
from casemill.operators.sampling import train_test_split
from casemill.plans.deliveries import merge_late_deliveries
from casemill.plans.features import KEY_COLUMN, LABEL_COLUMN, OUTCOME_COLUMNS
from casemill.plans.inputs import Inputs
from casemill.plans.marts import (
    FEATURES_TABLE,
    enrich,
    read_dimensions,
    request_features,
    write_feature_table,
)
from casemill.plans.models import TRAIN, held_out_quality
from casemill.plans.registry import job
from casemill.plans.staging import stage_requests_and_seed_table
from casemill.reporting import collect_records, report
from casemill.scratch import checkpoint, columnar_checkpoint
from casemill.session import call_concurrently
from casemill.sources.store import Store

PREDICTIONS = "ml.sla_predictions"
SLA_MODEL = "models.sla_forest"

TREES = 200
MIN_LEAF_ROWS = 5
PROBABILITY_DECIMALS = 4


def _fit_model(
    features_df: DataFrame, settings: TreeSettings
) -> tuple[PipelineModel, DataFrame, dict]:
    """Fit on the training split and return the model, all rows with their ``split``, and row and feature counts."""
    feature_columns = model_inputs(
        features_df, LABEL_COLUMN, withheld=[KEY_COLUMN, *OUTCOME_COLUMNS]
    )
    counts_df = features_df.agg(
        F.count("*"), F.count(LABEL_COLUMN), F.count_if(F.col(LABEL_COLUMN) == 1)
    )
    (total_count, labelled_count, met_count), split_df = call_concurrently(
        features_df.sparkSession,
        counts_df.first,
        lambda: train_test_split(features_df, KEY_COLUMN, LABEL_COLUMN),
    )
    if met_count in (0, labelled_count):
        raise ValueError(
            "the model needs both requests that met their target and requests that missed it"
        )
    estimator = random_forest(
        feature_columns,
        LABEL_COLUMN,
        KEY_COLUMN,
        TREES,
        settings,
        min_leaf_rows=MIN_LEAF_ROWS,
        scale=True,
    )
    model = estimator.fit(split_df.filter(TRAIN))
    dataset_stats = {
        "rows": total_count,
        "rows_labelled": labelled_count,
        "rows_unlabelled": total_count - labelled_count,
        "inputs": len(feature_columns),
    }
    return model, split_df, dataset_stats


def _read_or_build_features(
    spark: SparkSession, data_dir: Inputs, store: Store
) -> DataFrame:
    return store.read_or_build(
        FEATURES_TABLE, lambda: request_features(spark, data_dir, store)
    )


def load_or_train_sla_model(
    spark: SparkSession,
    data_dir: Inputs,
    store: Store,
    settings: TreeSettings = TreeSettings(),
) -> PipelineModel:
    """Load the saved model for scoring new requests, first training it as in :func:`train_and_score` if missing."""
    if not store.exists(SLA_MODEL):
        model, _, _ = _fit_model(
            _read_or_build_features(spark, data_dir, store), settings
        )
        store.save_model(SLA_MODEL, model)
    return store.load_model(SLA_MODEL)


def score_features(
    features_df: DataFrame, store: Store, settings: TreeSettings = TreeSettings()
) -> dict:
    """Fit the model, overwrite the saved model and predictions, and report dataset statistics and test metrics."""
    model, split_df, dataset_stats = _fit_model(features_df, settings)

    def score_and_evaluate() -> dict:
        scored_df = columnar_checkpoint(
            with_predictions(model, split_df).select(
                KEY_COLUMN, "split", LABEL_COLUMN, "chance", "predicted"
            )
        )
        write_predictions = partial(
            store.replace, PREDICTIONS, _select_predictions(scored_df)
        )
        return call_concurrently(
            store.spark, lambda: held_out_quality(scored_df), write_predictions
        )[0]

    test_metrics, _ = call_concurrently(
        store.spark, score_and_evaluate, lambda: store.save_model(SLA_MODEL, model)
    )
    return report("train_and_score", **dataset_stats, **test_metrics)


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        KEY_COLUMN,
        "split",
        F.col("predicted").alias("predicted_sla_met"),
        F.round("chance", PROBABILITY_DECIMALS).alias("predicted_probability"),
        F.col(LABEL_COLUMN).alias("actual_sla_met"),
        flag(F.isnull(LABEL_COLUMN)).alias("is_open"),
    )


def summarize_sla_risk(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean probability of meeting the SLA and counts of scored, open and at-risk requests.

    A request is at risk if it is open and predicted to miss its SLA.
    """
    is_open = F.col("is_open") == 1
    probability = F.col("predicted_probability").cast(
        f"decimal(5,{PROBABILITY_DECIMALS})"
    )
    return predictions.agg(
        F.count("*").alias("scored_rows"),
        F.count_if(is_open).alias("open_requests"),
        rounded_ratio(F.sum(probability), F.count("*"), PROBABILITY_DECIMALS).alias(
            "mean_probability"
        ),
        F.count_if(is_open & (F.col("predicted_sla_met") == 0)).alias("open_at_risk"),
    )


@job
def train_and_score(
    spark: SparkSession,
    data_dir: Inputs,
    store: Store | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train on labelled requests and store a prediction for every request, including open ones that are actionable.

    ``is_open`` flags every unlabelled request, which includes closed ones without valid resolution hours. Features
    are read from the store and built first if missing.
    """
    store = store or Store(spark)
    score_features(_read_or_build_features(spark, data_dir, store), store, settings)
    return store.read(PREDICTIONS)


@job
def risk_report(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Summarize SLA risk for managers from the stored predictions, generating them first if missing."""
    store = store or Store(spark)
    risk_df = checkpoint(
        summarize_sla_risk(
            store.read_or_build(
                PREDICTIONS, lambda: train_and_score(spark, data_dir, store)
            )
        )
    )
    report("risk_report", **collect_records(risk_df)[0])
    return risk_df


@job
def prediction_outcomes(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Evaluate stored predictions for open requests against the actual outcomes in late-arriving data.

    Returns one row per service plus an overall row. Among requests that now have a label, ``flagged`` counts predicted
    SLA misses, ``missed`` actual misses, and ``caught`` true positives (both). If predictions are missing, they are
    generated from features stored before any late delivery is merged, so these outcomes cannot leak into the model.
    """
    store = store or Store(spark)
    if not store.exists(PREDICTIONS) and not store.exists(FEATURES_TABLE):
        write_feature_table(
            stage_requests_and_seed_table(spark, data_dir, store), data_dir, store
        )
    predictions_df, merged_df = call_concurrently(
        spark,
        lambda: store.read_or_build(
            PREDICTIONS, lambda: train_and_score(spark, data_dir, store)
        ),
        lambda: merge_late_deliveries(spark, data_dir, store),
    )
    open_predictions_df = predictions_df.filter("is_open = 1").select(
        KEY_COLUMN, "predicted_sla_met"
    )
    joined_df = merged_df.join(open_predictions_df, KEY_COLUMN)
    actual = F.col(LABEL_COLUMN)
    predicted = F.col("predicted_sla_met")
    count_exprs = {
        "predictions": F.count("*"),
        "judged": F.count(actual),
        "missed": F.count_if(actual == 0),
        "flagged": F.count_if(actual.isNotNull() & (predicted == 0)),
        "caught": F.count_if((actual == 0) & (predicted == 0)),
        "right": F.count_if(actual == predicted),
    }
    by_service_df = checkpoint(
        enrich(joined_df, read_dimensions(spark, data_dir, "services"))
        .groupBy(F.lit("service").alias("scope"), "service_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    overall_df = by_service_df.agg(
        F.lit("all").alias("scope"),
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_exprs],
    )
    metric_exprs = {
        "precision": safe_divide("caught", "flagged"),
        "recall": safe_divide("caught", "missed"),
        "accuracy": safe_divide("right", "judged"),
    }
    return (
        by_service_df.unionByName(overall_df, allowMissingColumns=True)
        .withColumns(metric_exprs)
        .drop("right")
    )
