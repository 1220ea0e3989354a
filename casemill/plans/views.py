"""Persistent catalog views for the staging and intermediate layers, which reflect changes to their source tables.

The view SQL is rendered from the same expressions that the jobs use, so each rule is defined only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.dates import month_start
from casemill.operators.sets import union_all
from casemill.plans import marts, staging
from casemill.plans.inputs import (
    DIMENSION_KEYS,
    RAW_EXTRACT_TABLE,
    RAW_TABLES,
    parse_id_columns,
)
from casemill.sources.catalog import ViewDefinition
from casemill.sources.store import Store

STAGED_DIMENSION_TABLES = {name: f"staging.stg_{name}" for name in DIMENSION_KEYS}


def create_staging_views(store: Store) -> None:
    """Create the staging views for requests and the four dimensions over the raw layer of a catalog-backed store."""
    for name in RAW_TABLES:
        store.enter_in_catalog(f"raw.{name}")
    cleaned_view = ViewDefinition.of(store.spark, store.catalog_name(RAW_EXTRACT_TABLE))
    for column_exprs in (parse_id_columns(), staging.typed_fields(), staging.repairs()):
        cleaned_view = cleaned_view.with_columns(column_exprs)
    staged_view = cleaned_view.first_per_key(
        "request_id", staging.preference_keys()
    ).select(staging.STAGED_COLUMNS)
    staged_view.create(store.catalog_name(staging.STAGED))
    for name, view_name in STAGED_DIMENSION_TABLES.items():
        dimension_view = ViewDefinition.of(
            store.spark, store.catalog_name(f"raw.{name}")
        )
        dimension_view.renamed(marts.DIMENSION_RENAMES).create(
            store.catalog_name(view_name)
        )


def create_enriched_view(store: Store) -> None:
    """Create the enriched requests view over the staging layer of a catalog-backed store."""
    joined_view = ViewDefinition.of(store.spark, store.catalog_name(staging.STAGED))
    for name, join_key in DIMENSION_KEYS.items():
        joined_view = joined_view.left_join(
            store.catalog_name(STAGED_DIMENSION_TABLES[name]), join_key
        )
    joined_view.with_columns(marts.derived_attributes()).create(
        store.catalog_name(marts.ENRICHED_TABLE)
    )


def read_published_metrics(spark: SparkSession, store: Store) -> DataFrame:
    """Return monthly metrics for the staged, enriched and fact objects as ``spark`` currently sees them in the catalog.

    If the fact table differs from the views, new rows have landed since the last build. Unpublished objects are omitted.
    """

    def aggregate_monthly_metrics(name: str) -> DataFrame:
        df = spark.table(store.catalog_name(name))
        within_sla = (
            F.count_if(F.col("sla_met") == 1)
            if "sla_met" in df.columns
            else F.lit(None).cast("bigint")
        )
        group_keys = [
            F.lit(name.partition(".")[2]).alias("object_name"),
            month_start("submitted_at").alias("month_start"),
        ]
        return df.groupBy(*group_keys).agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status") == "Open").alias("open_requests"),
            within_sla.alias("within_sla"),
            F.sum("resolution_hours").alias("total_hours"),
        )

    object_names = (staging.STAGED, marts.ENRICHED_TABLE, marts.FACT_TABLE)
    return union_all(
        [
            aggregate_monthly_metrics(name)
            for name in object_names
            if spark.catalog.tableExists(store.catalog_name(name))
        ]
    )
