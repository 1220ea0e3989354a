"""Data quality check types: row-level, value-level, group-level and table-level."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Check(ABC):
    """Base class for a named data quality check on a column.

    Only rows matching ``where`` are checked. A failure count above ``error_above`` is an error, unless ``severity``
    is 'warn'; otherwise a count above ``warn_above`` is a warning.
    """

    name: str
    column: str
    _: KW_ONLY
    severity: str = "error"
    warn_above: int = 0
    error_above: int = 0
    where: Column | None = None

    def __post_init__(self):
        if self.severity not in ("warn", "error"):
            raise ValueError(
                f"severity must be 'warn' or 'error', not {self.severity!r}"
            )

    def but(self, **overrides) -> Check:
        """Return a copy of this check with a different ``name``, ``severity``, threshold or ``where``."""
        return replace(self, **overrides)

    @abstractmethod
    def offending_rows(self, df: DataFrame) -> DataFrame:
        """Return the violations. An empty result means the check passes."""

    def failures(self, df: DataFrame) -> int:
        """Return the number of failures."""
        return self.offending_rows(df).count()

    def status(self, failure_count: int) -> str:
        """Return the status for a failure count: 'pass', 'warn' or 'error'."""
        if self.severity == "error" and failure_count > self.error_above:
            return "error"
        return "warn" if failure_count > self.warn_above else "pass"

    def _in_scope(self, df: DataFrame) -> DataFrame:
        return df if self.where is None else df.filter(self.where)


@dataclass(frozen=True, eq=False)
class RowCheck(Check):
    """Counts one failure per row where ``broken`` is true. A null condition passes."""

    broken: Column

    @property
    def offends(self) -> Column:
        """Predicate for rows that match both ``where`` and ``broken``."""
        return self.broken if self.where is None else self.where & self.broken

    def offending_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.offends)


@dataclass(frozen=True, eq=False)
class ValueCheck(Check):
    """Fails for each column value that occurs in at least ``min_rows`` rows matching ``suspect``.

    Values in ``excused``, a single-column DataFrame, are exempt. Each failing value counts once, or once per row if
    ``per_row`` is set.
    """

    suspect: Column
    min_rows: int = 1
    excused: DataFrame | None = None
    per_row: bool = False

    @property
    def offends(self) -> Column:
        """Predicate for rows that match both ``where`` and ``suspect``."""
        return self.suspect if self.where is None else self.where & self.suspect

    def offending_rows(self, df: DataFrame) -> DataFrame:
        """Return the failing values with their ``row_count``. Aggregating before the join avoids skew from hot keys."""
        counts = (
            df.filter(self.offends)
            .groupBy(self.column)
            .agg(F.count("*").alias("row_count"))
        )
        values = counts.filter(F.col("row_count") >= self.min_rows)
        return (
            values
            if self.excused is None
            else values.join(self.excused.toDF(self.column), self.column, "left_anti")
        )

    def failures(self, df: DataFrame) -> int:
        return (
            self.offending_rows(df)
            .agg(F.sum("row_count" if self.per_row else F.lit(1)))
            .first()[0]
            or 0
        )


@dataclass(frozen=True, eq=False)
class GroupCheck(Check):
    """Groups rows on ``by`` and counts one failure per group where the aggregate condition ``broken`` is true."""

    broken: Column
    by: Sequence[str] = ()

    def offending_rows(self, df: DataFrame) -> DataFrame:
        groups = (
            self._in_scope(df)
            .groupBy(*self.by)
            .agg(F.count("*").alias("row_count"), self.broken.alias("_broken"))
        )
        return groups.filter("_broken").drop("_broken")


@dataclass(frozen=True, eq=False)
class TableCheck(Check):
    """Counts one failure per row returned by the ``find`` query, or sums the ``weight`` column if one is given."""

    find: Callable[[DataFrame], DataFrame]
    weight: str | None = None

    def offending_rows(self, df: DataFrame) -> DataFrame:
        return self.find(self._in_scope(df))

    def failures(self, df: DataFrame) -> int:
        return (
            self.offending_rows(df).agg(F.sum(self.weight or F.lit(1))).first()[0] or 0
        )
