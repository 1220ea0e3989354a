"""Request exports for downstream systems: long format, surrogate keys, sorted files and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.text import slugify, surrogate_key
from casemill.operators.joins import lookup_join
from casemill.operators.ordering import sort_with_row_number
from casemill.operators.projection import blank_to_null
from casemill.operators.reshape import unpivot
from casemill.operators.sampling import SEED, sample_condition
from casemill.plans.inputs import Inputs, read_input
from casemill.plans.marts import load_enriched_requests, select_feature_columns
from casemill.plans.registry import job
from casemill.plans.staging import stage
from casemill.scratch import checkpoint
from casemill.sources.store import Store

ORDERED_FEATURES_TABLE = "exports.ordered_features"
SURROGATE_KEY_COLUMNS = (
    "request_id",
    "submitted_at",
    "status",
    "resolved_at",
    "citizen_age_band",
)


@job
def unpivot_requests(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Unpivot the raw extract to one row per field, setting blanks to null and dropping the age band (personal data)."""
    raw_df = blank_to_null(read_input(spark, data_dir, "service_requests"))
    return unpivot(raw_df, ["request_id"], remove=["citizen_age_band"])


@job
def request_surrogate_keys(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Generate two portable surrogate keys per raw row. Only ``row_key`` distinguishes null from the empty string."""
    return read_input(spark, data_dir, "service_requests").select(
        "request_id",
        surrogate_key(SURROGATE_KEY_COLUMNS).alias("row_key"),
        surrogate_key(SURROGATE_KEY_COLUMNS, null_marker="").alias(
            "row_key_blank_nulls"
        ),
    )


@job
def district_slugs(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Generate an identifier-safe slug for each district name and count the districts that share it."""
    slugs_df = read_input(spark, data_dir, "districts").select(
        "district_id", slugify("district_name").alias("slug")
    )
    collisions_df = slugs_df.groupBy("slug").count().filter("count > 1")
    district_count = F.coalesce("count", F.lit(1)).alias("districts_with_slug")
    return lookup_join(slugs_df, collisions_df, "slug").select(
        "district_id", "slug", district_count
    )


@job
def ordered_feature_export(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Export the feature table as CSV files whose row order is deterministic when read in file name order."""
    features_df = select_feature_columns(
        load_enriched_requests(spark, data_dir, "channels", "districts")
    )
    key_column, *other_columns = features_df.columns
    sorted_df = sort_with_row_number(features_df, [*other_columns, key_column])
    (store or Store(spark)).export_csv(ORDERED_FEATURES_TABLE, sorted_df)
    return sorted_df


@job
def sample_requests(
    spark: SparkSession, data_dir: Inputs, size: int = 2000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of staged requests, unbiased by duplicates in the extract.

    Distinct ids are sampled first, so only the sampled requests are cleaned and deduplicated.
    """
    raw_df = read_input(spark, data_dir, "service_requests")
    distinct_ids_df = checkpoint(raw_df.select("request_id").distinct())
    return stage(
        raw_df.filter(sample_condition(distinct_ids_df, "request_id", size, seed))
    )
