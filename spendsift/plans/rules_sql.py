"""DuckDB SQL equivalents of the merchant rule reports."""

from spendsift.plans.cleaning_sql import BANK_ROWS, with_rule

_STORED_BANK_ROWS = "SELECT * FROM ledger WHERE source_name = 'personal_transactions'"

_CHANGED = (
    "count(*) FILTER (rule_no IS NOT NULL AND rule_category IS DISTINCT FROM category)"
)
RELABEL_METRICS = f"""
    count(*) AS evaluated, count(rule_no) AS matched, {_CHANGED} AS changed,
    count(rule_no) / greatest(count(*), 1) AS coverage, {_CHANGED} / greatest(count(rule_no), 1) AS change_rate
"""

RELABEL_TOTALS = f"SELECT {RELABEL_METRICS} FROM ({with_rule(BANK_ROWS)})"

CLASS_PER_DESCRIPTION = f"""
SELECT description, rule_category, count(*) AS row_count
FROM ({with_rule("SELECT * FROM ledger WHERE description IS NOT NULL")})
GROUP BY ALL
"""

USAGE_PER_RULE = f"""
SELECT r.rule_no, r.match_text, count(t.txn_id) AS matches, count(*) FILTER (t.rule_no = r.rule_no) AS wins,
    count(*) FILTER (t.rule_no = r.rule_no AND t.category <> r.category) AS changes
FROM merchant_rules r
LEFT JOIN ({with_rule(_STORED_BANK_ROWS)}) t ON t.description <> '' AND contains(t.description, r.match_text)
GROUP BY ALL
"""

PRIORITY_CONFLICTS = f"""
SELECT description,
    first(rule_no ORDER BY rule_no) AS order_rule_no,
    first(category ORDER BY rule_no) AS order_category,
    first(rule_no ORDER BY priority, rule_no) AS priority_rule_no,
    first(category ORDER BY priority, rule_no) AS priority_category,
    row_count
FROM (SELECT description, count(*) AS row_count FROM ({_STORED_BANK_ROWS}) WHERE description <> '' GROUP BY ALL)
JOIN merchant_rules ON contains(description, match_text)
GROUP BY description, row_count
HAVING order_category <> priority_category
"""

LABEL_NOISE = f"""
SELECT description, sum(n)::BIGINT AS row_count, sum(labels)::BIGINT AS raw_labels, count(*) AS classes,
    first(category ORDER BY n DESC, category) AS top_category, max(n) / sum(n) AS top_share
FROM (
    SELECT description, category, count(*) AS n, count(DISTINCT raw_label) AS labels
    FROM ({BANK_ROWS}) WHERE description <> '' AND category IS NOT NULL GROUP BY ALL
)
GROUP BY description
"""

LABEL_TRANSITIONS = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY old_category) AS share_of_old
FROM (
    SELECT category AS old_category, coalesce(rule_category, category) AS new_category,
        count(*) AS row_count, count(rule_no) AS by_rule
    FROM ({with_rule(_STORED_BANK_ROWS)}) GROUP BY ALL
)
"""

TOP_UNMATCHED_DESCRIPTIONS = f"""
WITH per_class AS (
    SELECT description, category, count(*) AS n
    FROM ({with_rule(_STORED_BANK_ROWS)}) WHERE description <> '' AND rule_no IS NULL GROUP BY ALL
), uncovered AS (
    SELECT description, sum(n)::BIGINT AS row_count, first(category ORDER BY n DESC, category) AS top_category
    FROM per_class GROUP BY description
)
SELECT (row_number() OVER ranking)::INT AS place, *,
    sum(row_count) OVER ranking / sum(row_count) OVER () AS cumulative_share
FROM uncovered
WINDOW ranking AS (ORDER BY row_count DESC, description)
QUALIFY place <= 100
"""
