"""DuckDB SQL equivalents of the ledger jobs."""

from spendsift.plans.cleaning_sql import (
    BUSINESS_KEY,
    MERGED_ROWS,
    TRANSACTION_COLUMNS_SQL,
    with_rule,
)

DEDUPLICATED_LEDGER = f"""
SELECT txn_id, {TRANSACTION_COLUMNS_SQL}, source_name, copies, label_count
FROM ledger JOIN (
    SELECT min(txn_id) AS txn_id, count(*) AS copies, count(DISTINCT category) AS label_count
    FROM ledger GROUP BY {BUSINESS_KEY}
) USING (txn_id)
"""

NEW_TRANSACTIONS = (
    f"SELECT * FROM ({MERGED_ROWS}) ANTI JOIN ledger USING ({BUSINESS_KEY})"
)

SORTED_LEDGER = f"""
SELECT txn_id, row_number() OVER (ORDER BY txn_date, source_name, txn_id) AS sort_no, {TRANSACTION_COLUMNS_SQL}, source_name
FROM ledger
"""

CORRECTED_LABELS = f"""
SELECT txn_id, category AS old_category, coalesce(rule_category, category) AS category, rule_no
FROM ({with_rule("SELECT * FROM ledger WHERE source_name = 'personal_transactions'")})
UNION ALL
SELECT txn_id, category, category, NULL FROM ledger WHERE source_name <> 'personal_transactions'
"""
