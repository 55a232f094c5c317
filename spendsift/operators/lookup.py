"""Salted joins for skewed keys and lookup tables that may be too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from spendsift.workspace import task_count

_MIN_HOT_KEY_FRACTION = 1e-3


def join_lookup_table(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must be unique on ``join_key``.

    A frequent-items sketch finds up to 1,000 hot keys with more than one task's share of the rows. Their rows are
    salted across all tasks, and only their lookup rows are replicated. Streaming micro-batches are small and are
    not salted.
    """
    if df.isStreaming:
        return df.join(lookup_df, join_key, "left")
    num_tasks = task_count(df.sparkSession)
    [hot_keys] = df.freqItems(
        [join_key], max(1 / (num_tasks + 1), _MIN_HOT_KEY_FRACTION)
    ).first()
    num_salts = when(
        col(join_key).isNull() | col(join_key).isin(hot_keys), num_tasks
    ).otherwise(1)
    salted_df = df.withColumn("salt", pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "salt"], "left").drop("salt")
