"""DuckDB reference queries for the expected streaming outputs once all input has been processed."""

from spendsift.plans.cleaning_sql import (
    BANK_ROWS,
    IS_VALID,
    RELABELLED_BANK_ROWS,
    TRANSACTION_COLUMNS_SQL,
    with_rule,
)
from spendsift.plans.evaluation_sql import RUN_SCORES
from spendsift.plans.rules_sql import RELABEL_METRICS

VALID_BANK_ROWS = f"SELECT row_no, {TRANSACTION_COLUMNS_SQL} FROM ({RELABELLED_BANK_ROWS}) WHERE {IS_VALID}"

MONTHLY_COUNTS = """
SELECT date_trunc('month', txn_date)::DATE AS month_start, source_name, category, count(*) AS row_count
FROM ledger GROUP BY ALL
"""

DAILY_COVERAGE = f"SELECT received_at::DATE AS received_on, {RELABEL_METRICS} FROM ({with_rule(BANK_ROWS)}) GROUP BY 1"

WEEKLY_QUALITY = f"""
SELECT date_trunc('week', received_at)::DATE AS week_start, count(*) AS row_count,
    count(*) FILTER (txn_date IS NULL) AS bad_dates, count(*) FILTER (description = '') AS bad_descriptions,
    count(*) FILTER (coalesce(amount, 0) = 0) AS bad_amounts, count(*) FILTER (txn_type IS NULL) AS bad_types,
    max(received_at::DATE - txn_date)::INT AS max_lag_days
FROM ({BANK_ROWS}) GROUP BY 1
"""

CURRENT_RUN_SCORES = f"""
SELECT run_id, row_count, accuracy, precision_macro, recall_macro, f1_macro, composite FROM ({RUN_SCORES})
"""
