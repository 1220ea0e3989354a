"""Preprocessing stages that are fitted on training data and can transform batch or streaming DataFrames.

MLlib's imputer uses an approximate median, and its scaler uses the sample standard deviation; these use the exact
median and the population standard deviation. They overwrite scalar columns in place, and can be saved and loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.columns import flag
from casemill.operators.quantiles import MEDIAN, quantiles
from casemill.operators.reshape import unpivot

MAX_LEVELS = 10_000


class _ColumnModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base model that transforms each column using its fitted statistics."""

    learned = Param(
        Params._dummy(), "learned", "the figures learned for each column, by name"
    )

    def __init__(self, learned: dict | None = None):
        super().__init__()
        self._set(learned=learned or {})

    @property
    def figures(self) -> dict:
        """The fitted statistics, keyed by column name."""
        return self.getOrDefault(self.learned)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = {
            name: self._rewrite(F.col(name).cast("double"), **stats)
            for name, stats in self.figures.items()
        }
        return dataset.withColumns(columns)


class MedianImputerModel(_ColumnModel):
    """Fills the nulls in each column with its fitted ``median``."""

    @staticmethod
    def _rewrite(value: Column, median: float) -> Column:
        return F.coalesce(value, F.lit(median))


class PopulationScalerModel(_ColumnModel):
    """Subtracts each column's fitted ``mean`` and divides by its ``deviation``; a constant column becomes 0."""

    @staticmethod
    def _rewrite(value: Column, mean: float, deviation: float) -> Column:
        return (value - mean) / deviation if deviation else F.lit(0.0)


class MedianImputer(Estimator):
    """Computes the exact median of each column, defaulting to 0 for a column with no non-null values."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        long_df = unpivot(dataset.select(*self.columns), cast_to="double")
        medians = dict(quantiles(long_df, "value", MEDIAN, ["field_name"]).collect())
        return MedianImputerModel(
            {name: {"median": medians.get(name, 0.0)} for name in self.columns}
        )


class PopulationScaler(Estimator):
    """Computes the mean and the population standard deviation of each column."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        def compute_moments(name: str) -> Column:
            value = F.col(name).cast("double")
            # Detect constant columns by min and max: floating-point error can make their stddev non-zero.
            stddev = F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(
                0.0
            )
            return F.struct(
                F.zeroifnull(F.avg(value)).alias("mean"), stddev.alias("deviation")
            ).alias(name)

        return PopulationScalerModel(
            dataset.agg(*map(compute_moments, self.columns))
            .first()
            .asDict(recursive=True)
        )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill the nulls in each column with its median in ``df``."""
    return MedianImputer(columns).fit(df).transform(df)


def standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardise each column using its mean and population standard deviation in ``df``."""
    return PopulationScaler(columns).fit(df).transform(df)


def model_pipeline(
    inputs: Sequence[str], *extra_stages, scale: bool = True
) -> Pipeline:
    """Build a pipeline of imputation, scaling and any extra stages, so that all are fitted on the same rows."""
    scaler_stages = [PopulationScaler(inputs)] if scale else []
    return Pipeline(stages=[MedianImputer(inputs), *scaler_stages, *extra_stages])


def without_imputer(pipeline: Pipeline) -> Pipeline:
    """Return a :func:`model_pipeline` without its imputer, e.g. when several models share already imputed data."""
    return Pipeline(
        stages=[
            stage
            for stage in pipeline.getStages()
            if not isinstance(stage, MedianImputer)
        ]
    )


def model_inputs(df: DataFrame, label: str, withheld: Sequence[str]) -> list[str]:
    """Return the feature columns: all except the label and the ``withheld`` key and outcome columns."""
    return [name for name in df.columns if name != label and name not in withheld]


def learn_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list[str]:
    """Return a string column's distinct non-null values in code point order. Raise if there are over ``max_levels``."""
    rows = df.select(column).distinct().dropna().sort(column).take(max_levels + 1)
    if len(rows) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return [level for (level,) in rows]


def one_hot(column: str, levels: Sequence[str]) -> dict[str, Column]:
    """One-hot encode a column as a 1-based ``level_position`` and an ``indicators`` array with a 0 or 1 per level.

    Values not in ``levels`` get a null position and all-zero indicators.
    """
    levels_array = F.lit(list(levels)).cast("array<string>")
    value = F.col(column)
    return {
        "level_position": F.nullifzero(F.array_position(levels_array, value)).cast(
            "int"
        ),
        "indicators": F.transform(levels_array, lambda level: flag(level == value)),
    }
