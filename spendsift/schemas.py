"""Names and declared schemas of the tables that the jobs read."""

FINANCE = "personal_finance"
BANK = "personal_transactions"

# In order of precedence: deduplication keeps the transaction from the source listed first.
SOURCES = (FINANCE, BANK)
FEED_TABLES = {FINANCE: "finance_feed", BANK: "bank_feed"}

DEFAULT_SEED = 42

# Cleaned rows that match on these columns are duplicates of the same transaction.
BUSINESS_KEY = ("txn_date", "description", "amount", "txn_type", "user_id", "account")

TRANSACTION_COLUMNS = (
    "txn_date",
    "description",
    "category",
    "amount",
    "txn_type",
    "user_id",
    "account",
)
LEDGER_COLUMNS = ("txn_id", *TRANSACTION_COLUMNS, "source_name")
MERGED_COLUMNS = ("source_name", "row_no", *TRANSACTION_COLUMNS)

TRANSACTION_FIELDS = (
    "txn_date date, description string, category string, amount double, "
    "txn_type string, user_id string, account string"
)
LEDGER_SCHEMA = f"txn_id bigint, {TRANSACTION_FIELDS}, source_name string"
MERGED_SCHEMA = f"source_name string, row_no bigint, {TRANSACTION_FIELDS}"

# A sparse vector, stored as (slot, weight) entries in ascending slot order.
ENTRIES_TYPE = "array<struct<slot:int,weight:double>>"

TABLE_SCHEMAS = {
    "bank_feed": (
        "row_no bigint, user_id double, txn_date string, description string, amount double, "
        "txn_type string, category string, account_name string, received_at timestamp_ntz"
    ),
    "finance_feed": (
        "row_no bigint, txn_date string, description string, category string, amount double, txn_type string"
    ),
    "feed_files": "file_id bigint, source_name string, file_name string, csv_text string",
    "export_blocks": "block_id bigint, export_id bigint, source_name string, csv_text string",
    "category_map": "raw_label string, category string",
    "merchant_rules": "rule_no bigint, match_text string, category string, priority int",
    "ledger": LEDGER_SCHEMA,
    "train_set": LEDGER_SCHEMA,
    "test_set": LEDGER_SCHEMA,
    "feature_rows": f"row_id bigint, class_code int, entries {ENTRIES_TYPE}",
    "model_runs": (
        "run_id bigint, model_name string, denoised boolean, candidate_no int, fold_no int, "
        "params string, train_seconds double, predict_seconds double"
    ),
    "prediction_log": (
        "txn_id bigint, run_id bigint, source_name string, true_category string, predicted_category string"
    ),
}
