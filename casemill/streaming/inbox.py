"""Streaming file source for the landing directory of raw requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from casemill.plans.inputs import SCHEMAS
from casemill.sources.store import Store


@dataclass(frozen=True)
class Inbox:
    """A landing directory of Parquet files with the extract's schema, plus its batch size and trigger settings.

    With an ``interval`` such as '1 minute', a job keeps polling; otherwise it stops after processing available files.
    Files must be added atomically: write them under a name that starts with '_' and then rename them.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of raw rows."""
        reader = spark.readStream.schema(SCHEMAS["service_requests"])
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        ).parquet(self.folder)

    def writer(self, df: DataFrame, store: Store, job_name: str) -> DataStreamWriter:
        """Return a writer for a stream derived from :meth:`read`, checkpointed in the store under ``job_name``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", store.location(f"progress.{job_name}")
        ).trigger(**trigger)
