"""Uploaded CSV statements: many small files, each with its own column order.

Spark's CSV source applies one header to all files, so each upload is read as a single value and split
into records and cells with column expressions. This requires no shuffle and also works on streams.

A file's source is determined by the source directory it is under, at any depth.
``<inbox>/personal_finance/upload-17.csv`` has ID 17; these IDs reflect upload order and come from a sequence
shared by both sources. Any other file is identified by a hash of its inbox-relative path. Every file is either
loaded or rejected with a reason, except for those whose names start with a dot or an underscore, which Spark
ignores as in-progress files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_repeat,
    coalesce,
    col,
    format_string,
    get,
    greatest,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    url_decode,
    when,
    xxhash64,
    zip_with,
)

from spendsift.functions.cells import (
    validate_user_id,
    is_bad_amount,
    null_if_missing,
    parse_decimal,
)
from spendsift.functions.csv_text import (
    first_record,
    split_cells,
    split_records,
    unquote,
)
from spendsift.schemas import BANK, FINANCE, SOURCES
from spendsift.sources.filesystem import qualify_path, require_path
from spendsift.workspace import local_frame

# Each upload is loaded as a single value. Larger files must use the bulk import, which splits them.
MAX_UPLOAD_BYTES = 2**26

# Per-source mapping of raw field names to CSV column headers.
HEADERS = {
    FINANCE: {
        "txn_date": "Date",
        "description": "Transaction Description",
        "category": "Category",
        "amount": "Amount",
        "txn_type": "Type",
    },
    BANK: {
        "user_id": "User ID",
        "txn_date": "Date",
        "description": "Description",
        "amount": "Amount",
        "txn_type": "Transaction Type",
        "category": "Category",
        "account_name": "Account Name",
    },
}

RECORD_SCHEMA = (
    "file_id bigint, record_no int, source_name string, user_id double, txn_date string, "
    "description string, amount double, txn_type string, category string, account_name string"
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_inbox(
    spark: SparkSession, inbox: str, sources: tuple[str, ...] = SOURCES
) -> DataFrame:
    """Return ``file_id, source_name, file_name, csv_text, refusal`` per file from ``sources`` or an unknown source.

    ``file_name`` is the inbox-relative path. ``csv_text`` is null for files with a ``refusal`` reason.
    """
    files = _load_inbox(spark, spark.read, inbox).unionByName(
        zero_byte_files(spark, inbox)
    )
    return files.where(col("source_name").isNull() | col("source_name").isin(*sources))


def stream_inbox(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming files with the same schema as :func:`read_inbox`, excluding :func:`zero_byte_files`."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_inbox(spark, reader, inbox)


def zero_byte_files(spark: SparkSession, inbox: str) -> DataFrame:
    """Return :func:`read_inbox` rows for zero-byte files, which Spark lists but never scans."""
    scanned = _scan(spark, spark.read, inbox)
    listed = local_frame(spark, zip(scanned.inputFiles()), "address string")
    names = listed.select(_relative_inbox_path(spark, inbox, col("address")))
    unscanned = names.join(
        scanned.select(_relative_inbox_path(spark, inbox, col("_metadata.file_path"))),
        "file_name",
        "anti",
    )
    return _with_file_metadata(unscanned.withColumn("csv_text", lit("")))


def _scan(spark: SparkSession, reader, inbox: str) -> DataFrame:
    reader = reader.format("binaryFile").schema(_FILE_SCHEMA)
    return reader.load(
        require_path(spark, inbox, "the inbox"), recursiveFileLookup=True
    )


def _load_inbox(spark: SparkSession, reader, inbox: str) -> DataFrame:
    files = _scan(spark, reader, inbox).withColumn(
        "file_name", _relative_inbox_path(spark, inbox, col("_metadata.file_path"))
    )
    within_limit = col("length") <= MAX_UPLOAD_BYTES
    loaded = files.where(within_limit).select(
        "file_name", col("content").cast("string").alias("csv_text")
    )
    return _with_file_metadata(
        loaded.unionByName(
            files.where(~within_limit).select("file_name"), allowMissingColumns=True
        )
    )


def _relative_inbox_path(spark: SparkSession, inbox: str, address: Column) -> Column:
    """Convert a file URI to its inbox-relative ``file_name``."""

    def decode_path(uri: Column) -> Column:
        path = regexp_replace(uri, r"\A[^/]*(?://[^/]*)?", "")
        return url_decode(replace(path, lit("+"), lit("%2B")))

    root = decode_path(lit(qualify_path(spark, inbox).rstrip("/")))
    return substr(decode_path(address), length(root) + 2).alias("file_name")


def _with_file_metadata(files: DataFrame) -> DataFrame:
    name = col("file_name")
    source_pattern = "|".join(SOURCES)
    source = nullif(regexp_extract(name, f"(?:^|/)({source_pattern})/", 1), lit(""))
    upload_id = regexp_extract(
        name, rf"\A(?:{source_pattern})/upload-(0|-?[1-9][0-9]*)\.csv\z", 1
    ).try_cast("bigint")
    rejection_reason = (
        when(source.isNull(), "unknown_source")
        .when(~lower(name).endswith(".csv"), "not_csv")
        .when(col("csv_text").isNull(), "too_large")
    )
    return files.select(
        coalesce(upload_id, xxhash64(name)).alias("file_id"),
        source.alias("source_name"),
        name,
        when(rejection_reason.isNull(), col("csv_text")).alias("csv_text"),
        rejection_reason.alias("refusal"),
    )


def _by_layout(finance: Column, bank: Column) -> Column:
    return when(col("source_name") == FINANCE, finance).otherwise(bank)


def _with_header(files: DataFrame) -> DataFrame:
    """Add ``header`` (the column names, or an empty array for an empty file) and ``missing_columns``."""
    column_names = transform(split_cells(first_record(col("csv_text"))), unquote)
    required_columns = _by_layout(
        *(lit(list(HEADERS[source].values())) for source in SOURCES)
    )
    return files.withColumn("header", coalesce(column_names, array())).withColumn(
        "missing_columns", array_except(required_columns, "header")
    )


def _column_index(header: Column) -> Column:
    """Return the zero-based index of a column in the file, or -1 if it is missing."""
    return coalesce(array_position("header", header), lit(0)).cast("int") - 1


def with_positions(files: DataFrame) -> DataFrame:
    """Add ``missing_columns`` and one column per raw field containing that field's column index in the file."""
    positions = {
        field: _column_index(
            _by_layout(*(lit(HEADERS[source].get(field)) for source in SOURCES))
        )
        for field in HEADERS[BANK]
    }
    return _with_header(files).withColumns(positions).drop("header")


def with_cells(records: DataFrame, record: Column) -> DataFrame:
    """Replace the column indexes from :func:`with_positions` with the corresponding cell values of ``record``."""
    cells = {field: unquote(get("cells", col(field))) for field in HEADERS[BANK]}
    return (
        records.withColumn("cells", split_cells(record))
        .withColumns(cells)
        .drop("cells")
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the rejected inbox files, each with its ``reason`` and any ``missing_columns``."""
    header_error = when(size("header") == 0, "empty").when(
        size("missing_columns") > 0, "missing_column"
    )
    validated = _with_header(files).withColumn(
        "reason", coalesce("refusal", header_error)
    )
    return validated.where(size("missing_columns") > 0).drop("header", "refusal")


def cast_raw_fields(
    records: DataFrame, error_location: Column, strict: bool
) -> DataFrame:
    """Convert missing-value markers in the raw fields to null and parse the numeric fields.

    Non-numeric amounts become null. With ``strict``, a non-numeric amount or a fractional user ID fails
    the job, with ``error_location`` in the error message.
    """
    fields = [field for field in HEADERS[BANK] if field in records.columns]
    normalized = records.withColumns(
        {field: null_if_missing(col(field)) for field in fields}
    )
    numeric_columns = {
        field: parse_decimal(col(field))
        for field in fields
        if field in ("user_id", "amount")
    }
    if strict:
        error_message = format_string(
            "Amount '%s' is not a number (%s)", "amount", error_location
        )
        numeric_columns["amount"] = when(
            col("amount").isNotNull(),
            coalesce(numeric_columns["amount"], raise_error(error_message)),
        )
        if "user_id" in numeric_columns:
            numeric_columns["user_id"] = validate_user_id(
                numeric_columns["user_id"], error_location
            )
    return normalized.withColumns(numeric_columns)


def parse_uploads(files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the files that have all required columns into rows of ``RECORD_SCHEMA``."""
    readable_records = when(
        size("missing_columns") == 0, split_records(col("csv_text"))
    )
    records = (
        with_positions(files)
        .select(
            "file_id",
            "source_name",
            *HEADERS[BANK],
            posexplode(readable_records).alias("record_no", "record"),
        )
        .where(col("record_no") > 0)
    )
    parsed = with_cells(records, col("record")).select(
        "file_id", "record_no", "source_name", *HEADERS[BANK]
    )
    return cast_raw_fields(
        parsed, format_string("file %d, record %d", "file_id", "record_no"), strict
    )


def check_uploads(files: DataFrame) -> DataFrame:
    """Compute each file's ``record_count``, ``bad_amounts`` count and strict validation ``status``."""

    def get_amount_cell(record: Column, position: Column) -> Column:
        return get(split_cells(record), position)

    record_count = greatest(size("records") - 1, lit(0))
    positions = array_repeat(_column_index(lit("Amount")), record_count)
    amounts = transform(
        zip_with(F.slice("records", 2, record_count), positions, get_amount_cell),
        unquote,
    )
    status = (
        when(size("header") == 0, "empty")
        .when(size("missing_columns") > 0, "missing_column")
        .when(col("bad_amounts") > 0, "bad_amount")
        .otherwise("ok")
    )
    return (
        _with_header(files)
        .withColumn("records", split_records(col("csv_text")))
        .withColumn("record_count", record_count.cast("bigint"))
        .withColumn(
            "bad_amounts", size(F.filter(amounts, is_bad_amount)).cast("bigint")
        )
        .withColumn("status", status)
        .drop("csv_text", "header", "records")
    )
