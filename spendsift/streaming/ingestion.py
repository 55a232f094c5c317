"""Streaming ingestion, cleaning and merging of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spendsift.operators.cleaning import (
    validation_error_flags,
    is_valid,
    standardize_feed,
    with_raw_cells,
)
from spendsift.operators.merging import feed_order, first_valid_rows
from spendsift.plans.cleaning import read_rulebook
from spendsift.schemas import (
    BANK,
    BUSINESS_KEY,
    FEED_TABLES,
    MERGED_COLUMNS,
    MERGED_SCHEMA,
)
from spendsift.sources.stored_table import StoredTable, month_partition_key
from spendsift.sources.tables import read_table, stream_table
from spendsift.sources.uploads import (
    RECORD_SCHEMA,
    parse_uploads,
    stream_inbox,
    unreadable_files,
    zero_byte_files,
)
from spendsift.streaming.running import append_batch, read_appended, run_stream
from spendsift.workspace import cached, new_scratch_path, materialize


def stream_feed_files(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Watch an inbox directory and ingest each CSV file once, in either feed layout.

    Appends parsed records to ``raw_records`` and rejected files to ``set_aside_files``. Zero-byte files
    never appear in a micro-batch, so each batch relists them in ``set_aside_files`` under batch ID -1.
    """
    out_dir = out_dir or new_scratch_path(spark, "inbox-stream")

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        with cached(files_df):
            append_batch(parse_uploads(files_df), out_dir, "raw_records", batch_id)
            append_batch(
                unreadable_files(files_df).hint("rebalance"),
                out_dir,
                "set_aside_files",
                batch_id,
            )
        append_batch(
            unreadable_files(zero_byte_files(spark, inbox)).hint("rebalance"),
            out_dir,
            "set_aside_files",
            -1,
        )

    run_stream(
        stream_inbox(spark, inbox, files_per_batch), process_batch, out_dir, interval
    )
    return read_appended(spark, out_dir, "raw_records", RECORD_SCHEMA)


def stream_clean_bank_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean, relabel and validate the bank feed stream.

    Appends valid rows to ``clean_rows``, and invalid rows with their raw cells and error flags to ``quarantine``.
    """
    out_dir = out_dir or new_scratch_path(spark, "cleaning-stream")
    taxonomy_df = read_table(spark, data_dir, "category_map")
    rulebook = read_rulebook(spark, data_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = rulebook.relabel(
            standardize_feed(
                with_raw_cells(batch_df), BANK, taxonomy_df, keep=["raw_cells"]
            )
        )
        with cached(
            df.select(
                *MERGED_COLUMNS, when(~is_valid(), col("raw_cells")).alias("raw_cells")
            )
        ) as df:
            invalid_df = (
                df.where(~is_valid())
                .withColumns(validation_error_flags())
                .select("row_no", "raw_cells", *validation_error_flags())
            )
            append_batch(
                df.where(is_valid()).select(*MERGED_COLUMNS),
                out_dir,
                "clean_rows",
                batch_id,
            )
            append_batch(invalid_df, out_dir, "quarantine", batch_id)

    run_stream(
        stream_table(spark, data_dir, "bank_feed", files_per_batch),
        process_batch,
        out_dir,
        interval,
    )
    return read_appended(spark, out_dir, "clean_rows", MERGED_SCHEMA).drop(
        "source_name"
    )


def stream_merge_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally merge both feeds into the deduplicated table ``merged``, regardless of arrival order.

    A duplicate can arrive months late and still take precedence, so the target table itself serves as
    the deduplication state. Each batch reads only the month partitions it touches, and rewrites only
    those in which it replaces an existing row.
    """
    out_dir = out_dir or new_scratch_path(spark, "merging-stream")
    taxonomy_df = read_table(spark, data_dir, "category_map")
    rulebook = read_rulebook(spark, data_dir)
    table = StoredTable(
        spark, out_dir, "merged", MERGED_SCHEMA, month_partition_key("txn_date")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _upsert_earliest(
            table,
            first_valid_rows(rulebook.relabel(batch_df).select(*MERGED_COLUMNS)).drop(
                "copies"
            ),
        )

    finance_df, bank_df = (
        standardize_feed(
            stream_table(spark, data_dir, table_name, files_per_batch),
            source,
            taxonomy_df,
        )
        for source, table_name in FEED_TABLES.items()
    )
    run_stream(finance_df.unionByName(bank_df), process_batch, out_dir, interval)
    return table.read()


def _upsert_earliest(table: StoredTable, incoming_df: DataFrame) -> None:
    """Idempotently upsert incoming rows that are new or precede their existing duplicate in feed order."""
    if not table.exists():
        table.append(incoming_df)
        return
    with cached(incoming_df):
        existing_df = table.read_around(incoming_df).select(
            *BUSINESS_KEY, feed_order().alias("stored_order")
        )
        joined_df = materialize(
            incoming_df.join(existing_df, list(BUSINESS_KEY), "left"), "arrivals"
        )
    table.upsert(
        joined_df.where(feed_order() < col("stored_order")).select(*MERGED_COLUMNS),
        BUSINESS_KEY,
    )
    table.append(joined_df.where(col("stored_order").isNull()).select(*MERGED_COLUMNS))
