"""Standard scaling of the amount and calendar features."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop, struct, when

from spendsift.functions.calendar import calendar_columns
from spendsift.functions.numbers import is_finite

_SIGNIFICANT_DIGITS = 7


def _raw_features() -> dict[str, Column]:
    amount = col("amount")
    return {
        "amount": when(is_finite(amount), amount),
        **calendar_columns(col("txn_date")),
    }


def _mean_and_scale(
    min_value: float | None, max_value: float | None, mean: float, stddev: float
) -> list[float]:
    is_constant = min_value == max_value or not 0 < stddev < math.inf
    return [min_value or 0.0, 1.0] if is_constant else [mean, stddev]


@dataclass(frozen=True)
class Scaler:
    """Per-feature training mean and population standard deviation. Constant features use a scale of 1."""

    moments: dict[str, list[float]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Scaler:
        """Compute feature statistics on ``train_df``, ignoring non-finite amounts."""
        features = _raw_features()
        agg_exprs = (
            struct(F.min(x), F.max(x), avg(x), stddev_pop(x)) for x in features.values()
        )
        stats_row = train_df.agg(*agg_exprs).first()
        return cls(
            {name: _mean_and_scale(*stats) for name, stats in zip(features, stats_row)}
        )

    def rounded(self) -> Scaler:
        """Return a copy with rounded statistics, since the last digits depend on distributed summation order."""

        def round_moments(mean: float, scale: float) -> list[float]:
            decimals = _SIGNIFICANT_DIGITS - 1 - math.floor(math.log10(scale))
            return [round(mean, decimals), round(scale, decimals)]

        return Scaler(
            {name: round_moments(*pair) for name, pair in self.moments.items()}
        )

    def columns(self) -> dict[str, Column]:
        """Return standardized feature columns. Missing and non-finite values are mean-imputed, which yields 0."""
        features = _raw_features()
        return {
            name: coalesce((features[name] - mean) / scale, lit(0.0))
            for name, (mean, scale) in self.moments.items()
        }
