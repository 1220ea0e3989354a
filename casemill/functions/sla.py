"""SLA compliance metrics that compare a duration with its target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.arithmetic import safe_divide
from casemill.functions.columns import ColumnOrName, as_column, flag

SLA_BANDS = ("Fast", "On-time", "Slow")


def sla_met(is_closed: Column, hours: ColumnOrName, target: ColumnOrName) -> Column:
    """Return 1 if ``hours`` is within the target, or 0 if it exceeds the target or the target is null.

    The result is null unless the request is closed and ``hours`` is non-null.
    """
    hours = as_column(hours)
    return F.when(is_closed & hours.isNotNull(), flag(hours <= as_column(target)))


def resolution_band(hours: ColumnOrName, target: ColumnOrName) -> Column:
    """Classify a duration as Fast (up to half the target), On-time (up to the target) or Slow.

    The result is null if ``hours`` is null, and Slow if only the target is null.
    """
    hours = as_column(hours)
    target = as_column(target)
    fast, on_time, slow = SLA_BANDS
    return (
        F.when(hours * 2 <= target, fast)
        .when(hours <= target, on_time)
        .when(hours.isNotNull(), slow)
    )


def sla_ratio_and_flags(hours: ColumnOrName, target: ColumnOrName) -> dict[str, Column]:
    """Return ``sla_ratio`` (hours / target) and the 0/1 flag ``over_target``, both null if the ratio is undefined."""
    ratio = safe_divide(hours, target)
    return {"sla_ratio": ratio, "over_target": (ratio > 1).cast("int")}
