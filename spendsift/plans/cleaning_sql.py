"""DuckDB SQL reference implementations of the cleaning jobs, plus fragments shared with the other SQL modules."""


def normalize_text_sql(expr: str) -> str:
    """Return SQL that normalises text. DuckDB drops the dot of a capital İ; full lower-casing keeps it as a combining mark."""
    return f"trim(regexp_replace(lower(replace(coalesce({expr}, ''), 'İ', 'i ')), '[^a-z0-9&]+', ' ', 'g'))"


def with_rule(query: str) -> str:
    """Return SQL that adds the first matching rule's ``rule_no`` and ``rule_category`` to each row of ``query``."""
    return f"""
    SELECT t.*, r.category AS rule_category
    FROM (
        SELECT *, (
            SELECT min(rule_no) FROM merchant_rules WHERE t.description <> '' AND contains(t.description, match_text)
        ) AS rule_no
        FROM ({query}) t
    ) t LEFT JOIN merchant_rules r USING (rule_no)"""


def _standardize_feed_sql(feed_table: str, feed_columns_sql: str) -> str:
    return f"""
    SELECT f.row_no, {feed_columns_sql},
        {normalize_text_sql("f.description")} AS description,
        {normalize_text_sql("f.category")} AS raw_label,
        CASE WHEN {normalize_text_sql("f.category")} <> '' THEN coalesce(m.category, 'Other') END AS category,
        CASE WHEN NOT isnan(f.amount) THEN abs(f.amount) END AS amount,
        CASE WHEN {normalize_text_sql("f.txn_type")} IN ('expense', 'debit') THEN 'expense'
             WHEN {normalize_text_sql("f.txn_type")} IN ('income', 'credit') THEN 'income' END AS txn_type
    FROM {feed_table} f LEFT JOIN category_map m ON m.raw_label = {normalize_text_sql("f.category")}"""


FINANCE_ROWS = _standardize_feed_sql(
    "finance_feed",
    """CASE WHEN regexp_full_match(f.txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f.txn_date NOT LIKE '0000%'
            THEN try_cast(f.txn_date AS DATE) END AS txn_date,
        'unknown' AS user_id, 'unknown' AS account, 'personal_finance' AS source_name""",
)

BANK_ROWS = _standardize_feed_sql(
    "bank_feed",
    f"""CASE WHEN regexp_full_match(f.txn_date, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}') AND f.txn_date NOT LIKE '%0000'
            THEN try_strptime(f.txn_date, '%m/%d/%Y')::DATE END AS txn_date,
        coalesce(CASE WHEN f.user_id = floor(f.user_id) THEN 'u' || try_cast(f.user_id AS BIGINT) END, 'unknown')
            AS user_id,
        coalesce(nullif({normalize_text_sql("f.account_name")}, ''), 'unknown') AS account,
        'personal_transactions' AS source_name, f.received_at""",
)

TRANSACTION_COLUMNS_SQL = (
    "txn_date, description, category, amount, txn_type, user_id, account"
)
BUSINESS_KEY = "txn_date, description, amount, txn_type, user_id, account"
IS_VALID = """coalesce(
    txn_date IS NOT NULL AND description <> '' AND category IS NOT NULL AND txn_type IS NOT NULL AND amount > 0, false
)"""

CLEAN_FINANCE_ROWS = (
    f"SELECT row_no, {TRANSACTION_COLUMNS_SQL}, source_name FROM ({FINANCE_ROWS})"
)
CLEAN_BANK_ROWS = (
    f"SELECT row_no, {TRANSACTION_COLUMNS_SQL}, source_name FROM ({BANK_ROWS})"
)

RELABELLED_BANK_ROWS = f"""
SELECT * EXCLUDE (rule_no, rule_category) REPLACE (coalesce(rule_category, category) AS category)
FROM ({with_rule(CLEAN_BANK_ROWS)})
"""


def _deduplicate_valid_rows_sql(bank_query: str) -> str:
    return f"""
    SELECT source_name, row_no, {TRANSACTION_COLUMNS_SQL}
    FROM ({CLEAN_FINANCE_ROWS} UNION ALL {bank_query})
    WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY {BUSINESS_KEY} ORDER BY source_name, row_no) = 1"""


MERGED_ROWS = _deduplicate_valid_rows_sql(RELABELLED_BANK_ROWS)

CLASS_COUNTS_WITHOUT_RULES = f"""
SELECT source_name, category, count(*) AS row_count FROM ({_deduplicate_valid_rows_sql(CLEAN_BANK_ROWS)}) GROUP BY ALL
"""

SPELLINGS_PER_DESCRIPTION = f"""
SELECT {normalize_text_sql("spelling")} AS description, count(*) AS row_count,
    count(DISTINCT spelling) AS spellings, min(spelling) AS first_spelling
FROM (SELECT description AS spelling FROM finance_feed UNION ALL SELECT description FROM bank_feed)
GROUP BY 1
"""

LABEL_OUTCOMES = f"""
SELECT source_name, raw_label,
    CASE WHEN raw_label = '' THEN 'blank'
         WHEN raw_label IN (SELECT raw_label FROM category_map) THEN 'mapped'
         ELSE 'unlisted' END AS outcome,
    category, count(*) AS row_count
FROM ({FINANCE_ROWS} UNION ALL BY NAME {BANK_ROWS})
GROUP BY source_name, raw_label, category
"""

REJECTED_ROWS = f"""
SELECT source_name, row_no, txn_date IS NULL AS bad_date, description = '' AS bad_description,
    category IS NULL AS bad_category, coalesce(amount, 0) = 0 AS bad_amount, txn_type IS NULL AS bad_type
FROM ({CLEAN_FINANCE_ROWS} UNION ALL {RELABELLED_BANK_ROWS})
WHERE NOT {IS_VALID}
"""

ROW_OUTCOMES = f"""
WITH fates AS (
    SELECT source_name, {IS_VALID} AS valid,
        row_number() OVER (PARTITION BY {IS_VALID}, {BUSINESS_KEY} ORDER BY source_name, row_no) AS copy_no
    FROM ({CLEAN_FINANCE_ROWS} UNION ALL {RELABELLED_BANK_ROWS})
)
SELECT source_name, count(valid) AS rows_read, count(*) FILTER (NOT valid) AS rows_invalid,
    count(*) FILTER (valid AND copy_no > 1) AS rows_duplicate, count(*) FILTER (valid AND copy_no = 1) AS rows_kept
FROM (VALUES ('personal_finance'), ('personal_transactions')) sources(source_name) LEFT JOIN fates USING (source_name)
GROUP BY source_name
"""
