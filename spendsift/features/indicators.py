"""One-hot encoding of transaction type, account and source.

Account cardinality is unbounded, so category levels are kept in a DataFrame. Low-cardinality fields use an
inline map lookup, and high-cardinality fields use a join.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    from_json,
    lit,
    transform,
    try_element_at,
)

from spendsift.functions.vectors import entry
from spendsift.operators.lookup import join_lookup_table
from spendsift.operators.ranking import number_rows
from spendsift.workspace import local_frame

# Maps each field name to its source column, in slot order.
FIELDS = {"type": "txn_type", "account": "account", "source": "source_name"}
SLOT_COLUMNS = [f"{field}_slot" for field in FIELDS]

LEVELS_SCHEMA = "field string, value string, slot int"
MAX_LOCAL_LEVELS = 10_000
MAX_INLINE_LEVELS = 128


def unpivot_categorical_fields(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one ``field, value`` row per non-null type, account and source."""
    wide_df = df.select(
        *id_cols, *(col(column).alias(field) for field, column in FIELDS.items())
    )
    return wide_df.unpivot(list(id_cols), list(FIELDS), "field", "value").where(
        col("value").isNotNull()
    )


def fit_category_levels(
    train_df: DataFrame, max_local: int = MAX_LOCAL_LEVELS
) -> DataFrame:
    """Assign a zero-based ``slot`` to each distinct training value, ordered by field and then by code point."""
    levels_df = unpivot_categorical_fields(train_df).distinct()
    sort_keys = [array_position(lit(list(FIELDS)), col("field")), "value"]
    head = levels_df.orderBy(*sort_keys).take(max_local + 1)
    if len(head) > max_local:
        return number_rows(levels_df, sort_keys, "slot").withColumn(
            "slot", col("slot").cast("int")
        )
    indexed_levels = [(field, value, slot) for slot, (field, value) in enumerate(head)]
    return local_frame(train_df.sparkSession, indexed_levels, LEVELS_SCHEMA)


def with_indicators(
    df: DataFrame,
    levels_df: DataFrame,
    first_slot: int,
    output_col: str,
    max_inline: int = MAX_INLINE_LEVELS,
) -> DataFrame:
    """Add a column of sparse one-hot entries. Null and unseen values produce no entry."""
    entries = transform(
        array_compact(array(*SLOT_COLUMNS)),
        lambda slot: entry(slot + first_slot, lit(1.0)),
    )
    return with_level_slots(df, levels_df, max_inline).select(
        *df.columns, entries.alias(output_col)
    )


def with_level_slots(
    df: DataFrame, levels_df: DataFrame, max_inline: int = MAX_INLINE_LEVELS
) -> DataFrame:
    """Add ``SLOT_COLUMNS`` by looking up each field's value in ``levels_df``. Unmatched values get a null slot."""
    result_df = df
    for field, column in FIELDS.items():
        lookup_df = (
            levels_df.where(col("field") == field)
            .select("value", "slot")
            .toDF(column, f"{field}_slot")
        )
        head = lookup_df.take(max_inline + 1)
        if len(head) > max_inline:
            result_df = join_lookup_table(result_df, lookup_df, column)
        else:
            slot_map = from_json(lit(json.dumps(dict(head))), "map<string,int>")
            result_df = result_df.withColumn(
                f"{field}_slot", try_element_at(slot_map, column)
            )
    return result_df
