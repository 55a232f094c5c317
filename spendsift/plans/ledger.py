"""Maintenance jobs for the transaction ledger.

The source ledger in ``data_dir`` is never modified. Jobs apply their changes to a copy in ``out_dir``,
partitioned by month, which is created on the first run and updated by later runs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, size, when

from spendsift.operators.merging import first_valid_rows, keep_first, unite_feeds
from spendsift.operators.ranking import (
    number_records,
    number_stored_rows,
    part_file_sort_key,
)
from spendsift.operators.rules import is_changed, relabel_counts
from spendsift.plans.cleaning import read_feeds, read_rulebook
from spendsift.schemas import (
    BANK,
    BUSINESS_KEY,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    MERGED_COLUMNS,
)
from spendsift.sources.reports import read_csv, write_csv, write_report
from spendsift.sources.stored_table import StoredTable, month_partition_key
from spendsift.sources.tables import read_table, write_table
from spendsift.workspace import (
    run_concurrently,
    new_scratch_path,
    local_frame,
    materialize,
    scratch_tables,
)

logger = logging.getLogger(__name__)


def open_ledger(spark: SparkSession, data_dir: str, out_dir: str) -> StoredTable:
    """Return the writable ledger table in ``out_dir``, copying it from ``data_dir`` if it does not exist."""
    table = StoredTable(
        spark, out_dir, "stored_ledger", LEDGER_SCHEMA, month_partition_key("txn_date")
    )
    table.load_once(read_table(spark, data_dir, "ledger"))
    return table


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger by business key, keeping the first row and counting copies and distinct labels."""
    copy_count = count("*").alias("copies")
    # The set size is bounded by the number of classes, regardless of the number of duplicates.
    label_count = size(collect_set("category")).cast("bigint").alias("label_count")
    return keep_first(
        read_table(spark, data_dir, "ledger"),
        BUSINESS_KEY,
        "txn_id",
        copy_count,
        label_count,
    )


def merge_into_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert feed transactions missing from the ledger, assigning new IDs, and return the inserted rows.

    Only the month partitions present in the feeds are checked for matches, and no existing file is rewritten.
    The merge anti-joins against the current table, so it is idempotent: reruns and restarts add only missing rows.
    Writes ``stored_ledger`` and ``merge_counts``.
    """
    out_dir = out_dir or new_scratch_path(spark, "merge")
    taxonomy_df = read_table(spark, data_dir, "category_map")
    feeds_df = unite_feeds(
        read_feeds(spark, data_dir), taxonomy_df, read_rulebook(spark, data_dir)
    )
    with scratch_tables(spark, "delivered") as write_scratch:
        table, incoming_df = run_concurrently(
            spark,
            lambda: open_ledger(spark, data_dir, out_dir),
            lambda: write_scratch(first_valid_rows(feeds_df).select(*MERGED_COLUMNS)),
        )
        existing_keys_df = (
            table.read_around(incoming_df).select(*BUSINESS_KEY).distinct()
        )
        new_df, (max_txn_id,), incoming_count = run_concurrently(
            spark,
            lambda: materialize(
                incoming_df.join(existing_keys_df, list(BUSINESS_KEY), "left_anti"),
                "new-rows",
            ),
            lambda: table.read().agg(coalesce(F.max("txn_id"), lit(0))).first(),
            incoming_df.count,
        )
    numbered_df = number_stored_rows(new_df, "position").withColumn(
        "txn_id", col("position") + max_txn_id + 1
    )
    _, inserted_count = run_concurrently(
        spark, lambda: table.append(numbered_df.select(*LEDGER_COLUMNS)), new_df.count
    )
    _report_counts(
        spark,
        {"inserted": inserted_count, "already_known": incoming_count - inserted_count},
        f"{out_dir}/merge_counts",
    )
    return new_df.select(*MERGED_COLUMNS)


def denoise_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str = BANK
) -> DataFrame:
    """Relabel one source's ledger rows using the merchant rules, and return every row's old and new label.

    Only month partitions with a changed label are rewritten. Writes ``stored_ledger``, the result as
    ``relabelled``, and ``relabel_counts``.
    """
    out_dir = out_dir or new_scratch_path(spark, "denoise")
    table = open_ledger(spark, data_dir, out_dir)
    rulebook = read_rulebook(spark, data_dir)
    observation = Observation()
    changed_months = collect_set(
        when(is_changed(), month_partition_key("txn_date"))
    ).alias("months")
    source_flag = (col("source_name") == source).cast("int")
    relabelled_df = rulebook.relabel(table.read(), source).observe(
        observation, changed_months, *relabel_counts(source_flag)
    )
    audit_df = write_table(
        relabelled_df.select("txn_id", "old_category", "category", "rule_no"),
        out_dir,
        "relabelled",
    )

    metrics = dict(observation.get)
    affected_partitions_df = table.read_partitions(list(metrics.pop("months")))
    run_concurrently(
        spark,
        lambda: table.replace_partitions(
            rulebook.relabel(affected_partitions_df, source).select(*LEDGER_COLUMNS)
        ),
        lambda: _report_counts(spark, metrics, f"{out_dir}/relabel_counts"),
    )
    return audit_df


def export_sorted_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ledger as CSV sorted by date, source and ID, and return the rows read back from the files.

    ``sort_no`` is the row's position across the files, so the result can be used to verify both the
    round trip and the sort order. Writes ``ledger_csv``.
    """
    path = f"{out_dir or new_scratch_path(spark, 'export')}/ledger_csv"
    write_csv(
        read_table(spark, data_dir, "ledger"),
        path,
        ["txn_date", "source_name", "txn_id"],
    )
    exported_df = number_records(
        read_csv(spark, path, LEDGER_SCHEMA), part_file_sort_key(), "position"
    )
    return exported_df.select(
        "txn_id", (col("position") + 1).alias("sort_no"), *LEDGER_COLUMNS[1:]
    )


def _report_counts(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    logger.info("Rows: %s", counts)
    schema = ", ".join(f"{name} bigint" for name in counts)
    write_report(local_frame(spark, [list(counts.values())], schema), path)
