"""Ingest and validate request files delivered after the extract, and merge them into staging."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.cleaning import normalize_missing
from casemill.functions.parsing import parse_integer
from casemill.operators.joins import star_join
from casemill.operators.sets import union_all
from casemill.plans.inputs import (
    DIMENSION_KEYS,
    PRIORITIES,
    REQUEST_COLUMNS,
    STATUSES,
    Inputs,
    read_input,
    parse_id_columns,
)
from casemill.plans.marts import read_dimensions
from casemill.plans.registry import job
from casemill.plans.staging import (
    clean_rows,
    is_invalid_duration,
    get_seeded_staged_table,
    typed_fields,
)
from casemill.quality.rules import RowCheck
from casemill.quality.suite import rule_violations
from casemill.reporting import report, collect_value_counts
from casemill.scratch import checkpoint
from casemill.session import call_concurrently
from casemill.sources.delimited import NULL_VALUES, parse_csv_records
from casemill.sources.store import Store

LANDED_REQUESTS_TABLE = "landing.request_records"
FILE_ERRORS_TABLE = "audit.request_file_problems"
ACCEPTED_TABLE = "landing.accepted_records"
QUARANTINE_TABLE = "audit.quarantined_records"

REQUEST_HEADER = ",".join(REQUEST_COLUMNS)


def request_records(lines_df: DataFrame) -> DataFrame:
    """Return well-formed records from files with the expected header, as strings with missing values set to null."""
    return _select_valid_records(_parse_records(lines_df))


def _parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse files with the expected header, keeping ``fields`` for well-formed records and ``line`` for the rest."""
    records_df = parse_csv_records(lines_df).filter(F.col("header") == REQUEST_HEADER)
    is_well_formed = F.col("is_sound")
    payload_columns = [
        F.when(is_well_formed, F.col("fields")).alias("fields"),
        F.when(~is_well_formed, F.col("line")).alias("line"),
    ]
    return records_df.select("file_name", "line_no", "is_sound", *payload_columns)


def _select_valid_records(parsed_df: DataFrame) -> DataFrame:
    fields = [
        normalize_missing(F.get("fields", i), NULL_VALUES).alias(name)
        for i, name in enumerate(REQUEST_COLUMNS)
    ]
    return parsed_df.filter("is_sound").select("file_name", "line_no", *fields)


def _find_file_errors(lines_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    has_header = F.bool_or((F.col("line_no") == 1) & (F.col("line") == REQUEST_HEADER))
    ignored_files_df = (
        lines_df.groupBy("file_name")
        .agg(has_header.alias("has_header"))
        .filter("NOT has_header")
    )
    malformed_df = parsed_df.filter("NOT is_sound")
    error_dfs = [
        malformed_df.select(
            "file_name", "line_no", "line", F.lit("line set aside").alias("problem")
        ),
        ignored_files_df.select("file_name", F.lit("file ignored").alias("problem")),
    ]
    return union_all(error_dfs, allow_missing=True)


def land_request_files(lines_df: DataFrame, store: Store) -> dict:
    """Overwrite the landing table and the errors table (ignored files, malformed lines), and report their counts."""
    parsed_df = checkpoint(_parse_records(lines_df))
    tables = {
        LANDED_REQUESTS_TABLE: _select_valid_records(parsed_df),
        FILE_ERRORS_TABLE: _find_file_errors(lines_df, parsed_df),
    }
    landed_df, errors_df = store.replace_all(tables).values()
    return report(
        "ingest_request_files",
        rows=landed_df.count(),
        problems=collect_value_counts(errors_df, "problem"),
    )


@job
def ingest_request_files(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Ingest the delivered request files as raw strings, so no values are lost to casting before validation."""
    store = store or Store(spark)
    land_request_files(read_input(spark, data_dir, "extract_lines"), store)
    return store.read(LANDED_REQUESTS_TABLE)


@job
def union_delivery_tables(
    spark: SparkSession,
    data_dir: Inputs,
    pattern: str = "requests%",
    exclude: str = "%tmp%",
) -> DataFrame:
    """Union the delivered files whose names match a case-insensitive LIKE pattern, allowing for differing schemas.

    Columns are resolved per row from the source file's header, so the query plan does not grow with the file count.
    """
    file_name = F.col("file_name")
    lines_df = read_input(spark, data_dir, "extract_lines").filter(
        file_name.ilike(pattern) & ~file_name.ilike(exclude)
    )
    records_df = parse_csv_records(lines_df, [*REQUEST_COLUMNS, "desk_note"]).filter(
        "is_sound"
    )
    flattened_df = records_df.select(
        file_name.alias("source_table"), "line_no", "named.*"
    )
    return flattened_df.withColumn("request_id", parse_integer("request_id"))


def _with_known_id_flags(
    records_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``known_<key>`` flag per dimension: true if the parsed foreign key exists in it, otherwise null."""
    lookups = {}
    for name, dimension_df in dimensions.items():
        key = DIMENSION_KEYS[name]
        records_df = records_df.withColumn(f"parsed_{key}", parse_integer(key))
        lookups[f"parsed_{key}"] = dimension_df.select(key, F.lit(True)).toDF(
            f"parsed_{key}", f"known_{key}"
        )
    return star_join(records_df, lookups)


def _build_delivery_checks() -> list[RowCheck]:
    """Build one check per validated column: an error if the record would fail the warehouse checks, else a warning."""
    typed_columns = typed_fields()

    def build_check(
        column: str, failure_condition: Column, severity: str = "error"
    ) -> RowCheck:
        return RowCheck(column, column, failure_condition, severity=severity)

    return [
        build_check("request_id", parse_integer("request_id").isNull()),
        build_check("submitted_at", typed_columns["submitted_at"].isNull()),
        build_check("priority", ~typed_columns["priority"].isin(*PRIORITIES)),
        build_check("status", ~F.col("status").isin(*STATUSES)),
        *[
            build_check(key, F.isnotnull(key) & F.isnull(f"known_{key}"))
            for key in DIMENSION_KEYS.values()
        ],
        build_check(
            "resolution_hours",
            is_invalid_duration(typed_columns["resolution_hours"]),
            "warn",
        ),
        build_check(
            "resolved_at",
            typed_columns["resolved_at"] < typed_columns["submitted_at"],
            "warn",
        ),
    ]


@job
def validate_deliveries(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Return every rule violation in the delivered records. Quarantine records with errors and accept the rest."""
    records_df = request_records(read_input(spark, data_dir, "extract_lines"))
    flagged_df = _with_known_id_flags(
        records_df, read_dimensions(spark, data_dir, *DIMENSION_KEYS)
    )
    validated_df = checkpoint(
        flagged_df.select(
            *records_df.columns,
            rule_violations(_build_delivery_checks()).alias("reasons"),
        )
    )

    has_error = F.array_contains("reasons.severity", "error")
    (store or Store(spark)).replace_all(
        {
            QUARANTINE_TABLE: validated_df.filter(has_error),
            ACCEPTED_TABLE: validated_df.filter(~has_error),
        }
    )
    return validated_df.select(
        "file_name", "line_no", F.inline("reasons")
    ).withColumnRenamed("value", "raw_value")


@job
def merge_late_deliveries(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Upsert the accepted deliveries into the persisted staging table, writing only new or changed requests.

    Return the full table with each row marked 'inserted', 'updated' or 'unchanged' by this merge. The staging
    table is first seeded from the extract, unless the extract has already been loaded.
    """
    store = store or Store(spark)
    staged_table, _ = call_concurrently(
        spark,
        lambda: get_seeded_staged_table(spark, data_dir, store),
        lambda: validate_deliveries(spark, data_dir, store),
    )
    added_df, replaced_df = staged_table.upsert(
        clean_rows(store.read(ACCEPTED_TABLE).withColumns(parse_id_columns()))
    )
    change_type = F.when(F.count("*") > 1, "updated").otherwise("inserted")
    changes_df = (
        added_df.unionByName(replaced_df)
        .groupBy("request_id")
        .agg(change_type.alias("change"))
    )
    return (
        staged_table.read()
        .join(changes_df, "request_id", "left")
        .fillna({"change": "unchanged"})
    )
