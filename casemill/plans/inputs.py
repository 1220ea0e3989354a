"""Input table schemas, readers and constants shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill import files
from casemill.functions.parsing import parse_integer
from casemill.sources.database import Database
from casemill.sources.delimited import read_typed_csv
from casemill.sources.store import Store

REQUEST_ID_COLUMNS = (
    "request_id",
    "service_id",
    "channel_id",
    "district_id",
    "department_id",
)
REQUEST_COLUMNS = (
    "request_id",
    "submitted_at",
    "service_id",
    "channel_id",
    "district_id",
    "department_id",
    "priority",
    "status",
    "resolved_at",
    "resolution_hours",
    "satisfaction_score",
    "citizen_age_band",
)

SCHEMAS = {
    "service_requests": ", ".join(
        f"{c} {'bigint' if c in REQUEST_ID_COLUMNS else 'string'}"
        for c in REQUEST_COLUMNS
    ),
    "services": "service_id bigint, service_name string, category string, target_resolution_hours int",
    "channels": "channel_id bigint, channel_name string, is_digital boolean",
    "districts": "district_id bigint, district_name string, region string, population int",
    "departments": "department_id bigint, department_name string",
    "service_captures": (
        "service_id bigint, captured_at timestamp_ntz, service_name string, category string, "
        "target_resolution_hours int"
    ),
    "extract_lines": "file_name string, line_no bigint, delivered_at timestamp_ntz, line string",
    "budget_workbooks": "file_name string, received_at timestamp_ntz, content binary",
    "holiday_feeds": (
        "district_id bigint, url string, replies array<struct<status: int, seconds: double, body: string>>, "
        "fallback_body string"
    ),
    "retail_transactions": "basket_id bigint, item string",
    "crew_visits": (
        "visit_id bigint, request_id bigint, crew_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "from_lat double, from_lon double, to_lat double, to_lon double, "
        "labour_cents int, material_cents int, rebate_cents int, outcome string, job_url string"
    ),
}

# Join key between requests and each dimension table.
DIMENSION_KEYS = {
    "services": "service_id",
    "channels": "channel_id",
    "districts": "district_id",
    "departments": "department_id",
}

# Raw layer tables. The raw extract table stores every column as a string.
RAW_TABLES = ("service_requests", *DIMENSION_KEYS)
RAW_EXTRACT_TABLE = "raw.service_requests"

# Valid priorities (in ascending order) and valid statuses.
PRIORITIES = ("Low", "Medium", "High")
STATUSES = ("Resolved", "Open", "Reopened")

# Timestamp of the nightly run after the extract period ends. Ages are computed from this, never from the system clock.
AS_OF = datetime(2025, 3, 1, 2)


@dataclass(frozen=True)
class InputFolder:
    """Directory containing the input tables. Subclasses read some tables from other sources."""

    folder: str

    def __str__(self) -> str:
        return self.folder

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_input(spark, self.folder, table)


@dataclass(frozen=True)
class StagedInputs(InputFolder):
    """Inputs that reuse the store's staging table instead of restaging the extract.

    Jobs skip cleaning and shuffling the full extract, and also see merged deliveries and streamed rows. If the
    extract files have changed, they are merged in first. Jobs that inspect raw rows still read the input directory.
    """

    store: Store


@dataclass(frozen=True)
class RawLayerInputs(InputFolder):
    """Inputs that read the extract and the four dimension tables from the store's raw layer."""

    store: Store

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table == "service_requests":
            return self.store.read(RAW_EXTRACT_TABLE).withColumns(parse_id_columns())
        return (
            self.store.read(f"raw.{table}")
            if table in RAW_TABLES
            else super().read(spark, table)
        )


@dataclass(frozen=True)
class DatabaseInputs(InputFolder):
    """Inputs that read the extract from a database table in parallel, partitioned by ``request_id`` range."""

    database: Database
    extract: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table != "service_requests":
            return super().read(spark, table)
        df = self.database.read_table(spark, self.extract, split_on="request_id")
        return df.select(
            *[
                F.col(c).cast("bigint" if c in REQUEST_ID_COLUMNS else "string")
                for c in REQUEST_COLUMNS
            ]
        )


Inputs = str | InputFolder


def parse_id_columns() -> dict[str, Column]:
    """Return expressions that parse a raw request's string IDs as integers, ignoring leading and trailing spaces."""
    return {key: parse_integer(key) for key in REQUEST_ID_COLUMNS}


def read_input(spark: SparkSession, data_dir: Inputs, table: str) -> DataFrame:
    """Read ``<table>.parquet`` (file or directory) with its declared schema, falling back to ``<table>.csv``."""
    if isinstance(data_dir, InputFolder):
        return data_dir.read(spark, table)
    parquet_path = f"{data_dir}/{table}.parquet"
    csv_path = f"{data_dir}/{table}.csv"
    if not files.exists(spark, parquet_path) and files.exists(spark, csv_path):
        return read_typed_csv(spark, csv_path, SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(parquet_path)
