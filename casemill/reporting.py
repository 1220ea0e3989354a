"""Log job metrics as JSON lines to the ``casemill.report`` logger."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame

LOG = logging.getLogger("casemill.report")


def report(event: str, **figures) -> dict:
    """Log the metrics in ``figures`` as one JSON line and return them."""
    LOG.info(
        json.dumps({"event": event, **figures}, default=str), extra={"figures": figures}
    )
    return figures


def collect_records(summary_df: DataFrame) -> list[dict]:
    """Collect a summary to the driver as dicts for reporting. Its size must not grow with the input data."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]


def collect_value_counts(df: DataFrame, column: str) -> dict:
    """Collect row counts per value for reporting. The column must have a fixed set of values, such as an outcome."""
    return dict(sorted(df.groupBy(column).count().collect()))
