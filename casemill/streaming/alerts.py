"""Flag incoming open requests that are likely to miss their target."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.ml.comparison import with_predictions
from casemill.plans.marts import FEATURE_COLUMNS, enrich, select_feature_columns
from casemill.plans.scoring import PROBABILITY_DECIMALS
from casemill.plans.staging import clean_rows
from casemill.sources.store import Store
from casemill.streaming.inbox import Inbox

ALERTS_TABLE = "ml.arrival_predictions"
ALERT_SCHEMA = ", ".join(
    [
        "request_id bigint",
        *[f"{name} int" for name in FEATURE_COLUMNS],
        "predicted_probability double",
        "at_risk boolean",
    ]
)


def score_open_rows(
    raw_df: DataFrame,
    model: Transformer,
    dimensions: Mapping[str, DataFrame],
    skew_sample_df: DataFrame | None = None,
) -> DataFrame:
    """Return the features, probability of meeting the target and ``at_risk`` for each open row (batch or streaming)."""
    features_df = select_feature_columns(
        enrich(
            clean_rows(raw_df.filter(F.col("status") == "Open")),
            dimensions,
            skew_sample_df,
        )
    )
    return with_predictions(model, features_df).select(
        "request_id",
        *FEATURE_COLUMNS,
        F.round("chance", PROBABILITY_DECIMALS).alias("predicted_probability"),
        (F.col("predicted") == 0).alias("at_risk"),
    )


def score_arrivals(
    spark: SparkSession,
    inbox: Inbox,
    store: Store,
    model: Transformer,
    dimensions: Mapping[str, DataFrame],
    historical_df: DataFrame,
) -> StreamingQuery:
    """Append the output of :func:`score_open_rows` to the alerts table. Spark's file sink provides exactly-once writes.

    ``historical_df`` holds past requests, such as the training data, used to detect hot join keys of large dimensions.
    """
    scored_df = score_open_rows(inbox.read(spark), model, dimensions, historical_df)
    return inbox.writer(scored_df, store, "arrival_predictions").start(
        store.location(ALERTS_TABLE), "parquet"
    )


def read_alerts(store: Store) -> DataFrame:
    """Read all rows written by :func:`score_arrivals` so far."""
    return store.spark.read.schema(ALERT_SCHEMA).parquet(store.location(ALERTS_TABLE))
