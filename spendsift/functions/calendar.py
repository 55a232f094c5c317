"""Calendar features derived from a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, dayofmonth, month, weekday, when

_SATURDAY = 5


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return the day of week (Monday is 0), day of month, month and weekend flag as doubles.

    For a null date, the weekend flag is 0 and the other three features are null.
    """
    return {
        "day_of_week": weekday(date).cast("double"),
        "day_of_month": dayofmonth(date).cast("double"),
        "month": month(date).cast("double"),
        "is_weekend": when(weekday(date) >= _SATURDAY, 1.0).otherwise(0.0),
    }


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(date, weekday(date))
