"""Exact quartiles and box plot statistics in one scan, without shuffling a whole group to a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, least, when

from spendsift.functions.numbers import is_finite
from spendsift.operators.ranking import with_running_totals
from spendsift.workspace import materialize_summary

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def box_stats(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of the finite values in each group.

    Each whisker extends to the most extreme value within 1.5 * IQR of the box and never ends inside the box.
    Rows are first aggregated to a count per distinct value, and all statistics are derived from those counts.
    """
    value = col(value_col)
    q1 = col("q1")
    q3 = col("q3")
    counts = with_running_totals(
        df.where(is_finite(value)).groupBy(key, value_col).count(),
        [key],
        value_col,
        "count",
    )
    quartiles = counts.groupBy(key).agg(
        F.max("total_count").alias("row_count"),
        *(
            _quantile(value, probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
    )
    fence_offset = _WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(
        q1 - fence_offset - _FENCE_TOLERANCE, q3 + fence_offset + _FENCE_TOLERANCE
    )
    return (
        counts.join(materialize_summary(quartiles), key)
        .groupBy(*quartiles.columns)
        .agg(
            least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("outliers"),
        )
        .select(key, "row_count", "whisker_low", *QUARTILES, "whisker_high", "outliers")
    )


def _quantile(value: Column, probability: float) -> Column:
    """Return an aggregate expression for the linearly interpolated value at position ``probability * (rows - 1)``."""
    position = probability * (col("total_count") - 1)
    lower, upper = (
        F.min(when(col("running_count") > rank, value))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position % 1)
