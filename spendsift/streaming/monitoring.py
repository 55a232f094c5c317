"""Streaming jobs that maintain small metrics tables for dashboards and alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, to_date, trunc, year

from spendsift.functions.calendar import week_start
from spendsift.operators.cleaning import (
    validation_error_flags,
    parse_bank_cells,
    standardize_feed,
)
from spendsift.operators.profiling import count_rows
from spendsift.operators.rules import relabel_counts, with_relabel_rates
from spendsift.plans.cleaning import read_rulebook
from spendsift.schemas import BANK
from spendsift.sources.stored_table import StoredTable
from spendsift.sources.tables import read_table, stream_table
from spendsift.streaming.running import add_batch_counts, run_stream
from spendsift.workspace import cached, new_scratch_path

# These aggregates have low key cardinality at any input volume, and each partition needs its own state store.
_STATE_PARTITIONS = 4

_COVERAGE_SCHEMA = (
    "received_on date, evaluated bigint, matched bigint, changed bigint, "
    "coverage double, change_rate double, last_batch bigint"
)


def _upsert_streaming_aggregate(
    agg_df: DataFrame,
    keys: Sequence[str],
    out_dir: str,
    name: str,
    interval: str | None,
) -> DataFrame:
    """Upsert a streaming aggregate into a table. The first key must be a date. State holds one row per key."""
    table = StoredTable(
        agg_df.sparkSession, out_dir, name, agg_df.schema.toDDL(), year(keys[0])
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        with cached(updates_df):
            table.upsert(updates_df, keys)

    run_stream(agg_df, process_batch, out_dir, interval, "update", _STATE_PARTITIONS)
    return table.read()


def stream_category_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ledger row counts by month, source and category in ``monthly_counts``.

    Late-arriving rows update the month of their transaction date.
    """
    keys = ["month_start", "source_name", "category"]
    ledger_df = stream_table(spark, data_dir, "ledger", files_per_batch)
    counts_df = count_rows(
        ledger_df.withColumn("month_start", trunc("txn_date", "month")), *keys
    )
    return _upsert_streaming_aggregate(
        counts_df,
        keys,
        out_dir or new_scratch_path(spark, "summary-stream"),
        "monthly_counts",
        interval,
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the bank feed's weekly invalid field counts and maximum arrival lag in ``weekly_quality``."""
    received_on = to_date("received_at")
    metrics_df = (
        parse_bank_cells(stream_table(spark, data_dir, "bank_feed", files_per_batch))
        .groupBy(week_start(received_on).alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(flag).alias(f"{name}s")
                for name, flag in validation_error_flags(labelled=False).items()
            ),
            F.max(datediff(received_on, "txn_date")).alias("max_lag_days"),
        )
    )
    out_dir = out_dir or new_scratch_path(spark, "quality-stream")
    return _upsert_streaming_aggregate(
        metrics_df, ["week_start"], out_dir, "weekly_quality", interval
    )


def stream_rule_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the bank feed's daily rule coverage and label change rate in ``daily_coverage``.

    Matching a large rule table requires a join and a group-by, after which a streaming aggregation cannot
    be chained, so each batch adds its counts to the stored totals instead.
    """
    out_dir = out_dir or new_scratch_path(spark, "coverage-stream")
    taxonomy_df = read_table(spark, data_dir, "category_map")
    rulebook = read_rulebook(spark, data_dir)
    table = StoredTable(
        spark, out_dir, "daily_coverage", _COVERAGE_SCHEMA, year("received_on")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        relabelled_df = rulebook.relabel(
            standardize_feed(batch_df, BANK, taxonomy_df, keep=["received_at"])
        )
        grouped_by_day = relabelled_df.groupBy(
            to_date("received_at").alias("received_on")
        )
        with cached(grouped_by_day.agg(*relabel_counts())) as counts_df:
            add_batch_counts(
                table, counts_df, ["received_on"], batch_id, with_relabel_rates
            )

    run_stream(
        stream_table(spark, data_dir, "bank_feed", files_per_batch),
        process_batch,
        out_dir,
        interval,
    )
    return table.read().drop("last_batch")
