"""CSV ingestion from an inbox of uploaded statements or from bulk exports of the two feeds."""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline_outer,
    lit,
    struct,
    when,
)

from spendsift.functions.cells import is_bad_amount, is_invalid_user_id, parse_decimal
from spendsift.lookups import starter_lookups
from spendsift.operators.filtering import where_computed
from spendsift.schemas import BANK, FINANCE, SOURCES
from spendsift.sources.exports import split_into_segments, export_records, read_export
from spendsift.sources.filesystem import exists
from spendsift.sources.reports import write_csv
from spendsift.sources.tables import read_table, table_path, write_table
from spendsift.sources.uploads import (
    HEADERS,
    check_uploads,
    parse_uploads,
    read_inbox,
    unreadable_files,
)
from spendsift.workspace import (
    run_concurrently,
    new_scratch_path,
    materialize,
    releasing,
)

logger = logging.getLogger(__name__)


def load_uploads(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    sources: tuple[str, ...] = SOURCES,
    strict: bool = False,
) -> DataFrame:
    """Parse the inbox files into records and write rejected files to the ``set_aside_files`` table."""
    files = read_inbox(spark, inbox, sources)
    write_table(unreadable_files(files).hint("rebalance"), out_dir, "set_aside_files")
    return parse_uploads(files, strict)


def read_finance_csv(
    spark: SparkSession, inbox: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the personal finance files in an inbox as typed raw rows, numbered within each file.

    All missing-value markers become null. Non-numeric amounts also become null, or raise an error
    if ``strict`` is set. Writes ``set_aside_files``.
    """
    records = load_uploads(
        spark, inbox, out_dir or new_scratch_path(spark, "uploads"), (FINANCE,), strict
    )
    return records.select("file_id", "record_no", *HEADERS[FINANCE])


def read_bank_csv(
    spark: SparkSession, inbox: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the bank files in an inbox as typed raw rows, numbered within each file.

    All missing-value markers become null, as do non-numeric amounts by default. With ``strict``,
    non-numeric amounts and fractional user IDs raise an error. Writes ``set_aside_files``.
    """
    records = load_uploads(
        spark, inbox, out_dir or new_scratch_path(spark, "uploads"), (BANK,), strict
    )
    return records.select("file_id", "record_no", *HEADERS[BANK])


def validate_feed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether each upload archived in ``feed_files`` would pass a strict load.

    The status is 'empty', 'missing_column', 'bad_amount' or 'ok'. Writes ``refused_files``.
    """
    validated = materialize(
        check_uploads(read_table(spark, data_dir, "feed_files")), "checked-files"
    )
    rejected = validated.where(col("status") != "ok")
    write_table(
        rejected, out_dir or new_scratch_path(spark, "validation"), "refused_files"
    )
    return validated.select("file_id", "record_count", "bad_amounts", "status")


def import_exports(
    spark: SparkSession,
    data_dir: str,
    finance_csv: str,
    bank_csv: str,
    strict: bool = False,
    received_at: str | None = None,
) -> DataFrame:
    """Initialize a data directory from one CSV export per feed and return the union of the imported rows.

    Bank rows get the ``received_at`` timestamp, which defaults to the export's modification time so that
    reruns are idempotent. Writes ``finance_feed`` and ``bank_feed``, plus the starter taxonomy and rules
    if they do not already exist.
    """
    with releasing(spark):
        finance, bank = run_concurrently(
            spark,
            lambda: read_export(spark, finance_csv, FINANCE, strict),
            lambda: read_export(spark, bank_csv, BANK, strict),
        )
        last_modified = (
            spark.read.format("binaryFile")
            .load(bank_csv)
            .agg(F.max("modificationTime").cast("string"))
        )
        received_ts = lit(received_at or last_modified.first()[0]).cast("timestamp_ntz")
        finance, bank = run_concurrently(
            spark,
            lambda: write_table(finance, data_dir, "finance_feed"),
            lambda: write_table(
                bank.withColumn("received_at", received_ts), data_dir, "bank_feed"
            ),
        )
    for name, lookup in starter_lookups(spark).items():
        if not exists(spark, table_path(data_dir, name)):
            logger.info("%s has no %s; writing the starter table", data_dir, name)
            write_table(lookup.hint("rebalance"), data_dir, name)
    bank_rows = bank.select(lit(BANK).alias("source_name"), "*")
    return bank_rows.unionByName(
        finance.withColumn("source_name", lit(FINANCE)), allowMissingColumns=True
    )


def find_invalid_cells(records: DataFrame) -> DataFrame:
    """Return the export cells that fail strict validation, each with its ``reason`` and location."""
    checks = {
        "bad_amount": (is_bad_amount(col("amount")), "amount"),
        "bad_user_id": (is_invalid_user_id(parse_decimal(col("user_id"))), "user_id"),
    }
    errors = array_compact(
        array(
            *(
                when(
                    is_invalid,
                    struct(lit(reason).alias("reason"), col(field).alias("cell")),
                )
                for reason, (is_invalid, field) in checks.items()
            )
        )
    )
    has_error = reduce(or_, (is_invalid for is_invalid, _ in checks.values()))
    invalid_cells = where_computed(records, has_error).select("*", inline_outer(errors))
    return invalid_cells.select(
        "source_name", "export_id", "record_no", "reason", "line_no", "cell"
    )


def strict_load_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the cells in ``export_blocks`` that fail a strict load: non-numeric amounts and fractional user IDs.

    Writes them to the ``load_errors`` table and, in file order, to the ``load_errors`` CSV report.
    """
    out_dir = out_dir or new_scratch_path(spark, "load-errors")
    with releasing(spark):
        records = export_records(
            split_into_segments(read_table(spark, data_dir, "export_blocks"))
        )
        errors = write_table(find_invalid_cells(records), out_dir, "load_errors")
    write_csv(
        errors,
        f"{out_dir}/load_errors",
        ["source_name", "export_id", "record_no", "reason"],
    )
    return errors
