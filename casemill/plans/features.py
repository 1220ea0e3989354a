"""Feature preprocessing and feature selection jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemill.ml import selection
from casemill.ml.metrics import roc_auc
from casemill.ml.preparation import impute_median, learn_levels, model_pipeline, one_hot
from casemill.operators.joins import join_group_summaries
from casemill.operators.reshape import unpivot
from casemill.operators.sampling import SEED, assign_folds, train_test_split
from casemill.plans.inputs import Inputs
from casemill.plans.marts import (
    FEATURE_COLUMNS,
    join_dimensions,
    load_enriched_requests,
    select_feature_columns,
    read_dimensions,
)
from casemill.plans.registry import job
from casemill.plans.staging import staged_requests
from casemill.reporting import report
from casemill.scratch import checkpoint, columnar_checkpoint
from casemill.session import create_small_df
from casemill.sources.store import Store

PREPROCESSING_MODEL = "models.input_preparation"

KEY_COLUMN = "request_id"
LABEL_COLUMN = "sla_met"
OUTCOME_COLUMNS = ("resolution_hours", "satisfaction_score")

# Feature selection also evaluates the satisfaction score, to show the apparent gain from including an outcome column.
CANDIDATE_FEATURES = (*FEATURE_COLUMNS, "satisfaction_score")
POPULATION_BIN_WIDTH = 10_000


def load_feature_table(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the lazily evaluated features for all requests. Checkpoint the required subset before fitting."""
    return select_feature_columns(
        load_enriched_requests(spark, data_dir, "channels", "districts")
    )


def labelled_rows(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the labelled feature rows, checkpointed in columnar format because training scans them repeatedly."""
    return columnar_checkpoint(
        load_feature_table(spark, data_dir).dropna(subset=LABEL_COLUMN)
    )


@job
def stratified_split(
    spark: SparkSession, data_dir: Inputs, test_share: float = 0.25, seed: int = SEED
) -> DataFrame:
    """Return the reproducible train/test split shared by all SLA classifiers, stratified by label."""
    labels = checkpoint(
        load_enriched_requests(spark, data_dir).select(KEY_COLUMN, LABEL_COLUMN)
    )
    return train_test_split(labels, KEY_COLUMN, LABEL_COLUMN, test_share, seed)


@job
def impute_and_scale(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Impute and standardise the features of all requests. The pipeline is fitted on labelled rows and saved."""
    features = checkpoint(load_feature_table(spark, data_dir).drop(*OUTCOME_COLUMNS))
    model = model_pipeline(FEATURE_COLUMNS).fit(features.dropna(subset=LABEL_COLUMN))
    (store or Store(spark)).save_model(PREPROCESSING_MODEL, model)
    imputer, scaler = model.stages
    report(
        "impute_and_scale",
        learned={
            name: imputer.figures[name] | scaler.figures[name]
            for name in FEATURE_COLUMNS
        },
    )
    return model.transform(features).drop(LABEL_COLUMN)


@job
def one_hot_channels(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """One-hot encode each request's channel as an array with one indicator per observed channel name."""
    staged = staged_requests(spark, data_dir).select(KEY_COLUMN, "channel_id")
    joined = join_dimensions(staged, read_dimensions(spark, data_dir, "channels"))
    requests = checkpoint(joined.select(KEY_COLUMN, "channel_name"))
    levels = learn_levels(requests, "channel_name")
    report("one_hot_channels", levels=levels)
    return requests.withColumns(one_hot("channel_name", levels))


@job
def redundant_features(
    spark: SparkSession, data_dir: Inputs, threshold: float = 0.3
) -> DataFrame:
    """Find correlated pairs of candidate features, so that one feature from each pair can be dropped."""
    return selection.correlated_pairs(
        impute_median(labelled_rows(spark, data_dir), CANDIDATE_FEATURES),
        CANDIDATE_FEATURES,
        threshold,
    )


@job
def feature_filter_scores(
    spark: SparkSession, data_dir: Inputs, keep: int = 5
) -> DataFrame:
    """Score candidates against the label by ANOVA F and mutual information, and flag the top ``keep`` by F."""
    imputed = impute_median(labelled_rows(spark, data_dir), CANDIDATE_FEATURES)
    binned = imputed.withColumn(
        "population", F.floor(F.col("population") / POPULATION_BIN_WIDTH)
    )
    scores = [
        selection.anova_f_scores(imputed, CANDIDATE_FEATURES, LABEL_COLUMN),
        selection.mutual_information(binned, CANDIDATE_FEATURES, LABEL_COLUMN),
    ]
    ranked = selection.rank_features(
        join_group_summaries(scores, ["feature"]),
        CANDIDATE_FEATURES,
        "f_score",
        "f_rank",
    )
    return ranked.withColumn("selected", F.col("f_rank") <= keep)


@job
def feature_roc_auc(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute each column's univariate ROC AUC. An AUC far from 0.5 indicates signal or target leakage."""
    columns = [*FEATURE_COLUMNS, *OUTCOME_COLUMNS]
    labelled = (
        load_feature_table(spark, data_dir)
        .dropna(subset=LABEL_COLUMN)
        .select(LABEL_COLUMN, *columns)
    )
    auc_scores = roc_auc(
        unpivot(labelled, [LABEL_COLUMN], cast_to="double", field_name="feature"),
        "value",
        LABEL_COLUMN,
        ["feature"],
    )
    feature_names = create_small_df(spark, zip(columns), "feature string")
    return join_group_summaries([feature_names, auc_scores], ["feature"]).fillna(
        0, ["positives", "negatives"]
    )


@job
def recursive_feature_elimination(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Run RFE with logistic regression, returning each feature's elimination round and top-5 and top-3 flags."""
    dropped = selection.recursive_elimination(
        labelled_rows(spark, data_dir), CANDIDATE_FEATURES, LABEL_COLUMN, keep=3
    )
    round_by_feature = {
        name: round_number for round_number, name in enumerate(dropped, 1)
    }
    outside_top_five = dropped[: len(CANDIDATE_FEATURES) - 5]
    rows = [
        (
            name,
            round_by_feature.get(name),
            name not in outside_top_five,
            name not in dropped,
        )
        for name in CANDIDATE_FEATURES
    ]
    return create_small_df(
        spark,
        rows,
        "feature string, dropped_in_round int, kept_at_five boolean, kept_at_three boolean",
    )


@job
def cross_validate_selection(
    spark: SparkSession,
    data_dir: Inputs,
    counts: Sequence[int] = (2, 3, 5, 7, 9),
    folds: int = 5,
) -> DataFrame:
    """Cross-validate accuracy with the top k features to find how many are needed. Selection runs within each fold."""
    with_folds = assign_folds(
        labelled_rows(spark, data_dir), KEY_COLUMN, LABEL_COLUMN, folds
    )
    labelled_count = (
        F.sum("fold_rows").over(Window.partitionBy("k")).alias("labelled_rows")
    )
    return selection.cross_validate(
        with_folds, CANDIDATE_FEATURES, LABEL_COLUMN, counts, folds
    ).select(
        "k",
        "fold",
        labelled_count,
        "fold_rows",
        "selected",
        "accuracy",
        "mean_accuracy",
    )
