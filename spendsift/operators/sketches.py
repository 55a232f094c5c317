"""Single-pass approximate aggregations whose memory and shuffle size do not grow with row count or cardinality."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from spendsift.functions.numbers import is_finite
from spendsift.operators.quantiles import QUARTILES

# The quantile sketch's rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 4_000

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch that tracks n values overcounts by less than 3 / n of the row count.
_TRACKED_ITEMS_FACTOR = 24


def estimate_quartiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact count, min and max and the approximate quartiles of each group's finite values."""
    quartiles = percentile_approx(
        value_col, list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        df.where(is_finite(col(value_col)))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            F.min(value_col).alias(f"min_{value_col}"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(value_col).alias(f"max_{value_col}"),
        )
    )


def frequent_values(
    df: DataFrame, group_col: str, value_col: str, share: float
) -> DataFrame:
    """Return each group's heavy hitters, with ``estimate`` and ``group_rows``.

    Includes every value whose relative frequency is above ``share`` and none below ``share / 2``.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    threshold = 0.75 * share
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(_TRACKED_ITEMS_FACTOR / share)
    top_k = call_function(
        "approx_top_k", col(value_col), lit(k), lit(max_items_tracked)
    )
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(group_col)
        .agg(top_k.alias("leaders"), count("*").alias("group_rows"))
        .select(group_col, inline("leaders").alias(value_col, "estimate"), "group_rows")
        .where(col("estimate") > threshold * col("group_rows"))
    )


def distinct_sketch(value_col: str) -> Column:
    """Return an aggregate that builds a mergeable HyperLogLog sketch of the non-null values."""
    # Hash the values first, because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(col(value_col).isNotNull(), xxhash64(value_col)), _REGISTER_BITS
    )


def distinct_estimate(sketch_col: str) -> Column:
    """Return an aggregate that merges :func:`distinct_sketch` results and estimates the distinct count."""
    # An unmerged sketch's estimate depends on input order. Merging the sketch with itself makes the
    # estimate depend only on the set of values.
    merged_sketch = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
