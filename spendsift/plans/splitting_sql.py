"""DuckDB SQL equivalent of the train/test split balance check."""

from spendsift.schemas import BUSINESS_KEY

_BUSINESS_KEY_MATCH = " AND ".join(
    f"known.{column} IS NOT DISTINCT FROM t.{column}" for column in BUSINESS_KEY
)

SPLIT_BALANCE = f"""
SELECT category, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
    count(*) FILTER (is_test) / count(*) AS test_share, count(*) FILTER (is_shared) AS shared_rows
FROM (
    SELECT category, false AS is_test, false AS is_shared FROM train_set
    UNION ALL
    SELECT category, true, EXISTS (SELECT 1 FROM train_set known WHERE {_BUSINESS_KEY_MATCH}) FROM test_set t
)
GROUP BY category
"""
