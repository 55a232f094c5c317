"""Filtering on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``rows.where(condition)`` without recomputing the columns in the condition.

    Predicate pushdown moves a plain filter below the projections it references and inlines their
    expressions, which doubles the regex work. Exploding an array that has an element only for matching
    rows gives the same result and is not pushed down.
    """
    return rows.withColumn("kept", explode(when(condition, array(lit(True))))).drop(
        "kept"
    )
