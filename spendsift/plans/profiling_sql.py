"""DuckDB SQL equivalents of the exact profiling jobs."""

RANKED_CLASS_COUNTS = """
SELECT source_name, category, count(*) AS row_count,
    (row_number() OVER (PARTITION BY source_name ORDER BY count(*) DESC, category))::INT AS place
FROM ledger GROUP BY source_name, category
"""

AMOUNT_BOX_STATS = """
WITH amounts AS (
    SELECT category, amount FROM ledger WHERE isfinite(amount)
), quartiles AS (
    SELECT category, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
        quantile_cont(amount, 0.75) AS q3
    FROM amounts GROUP BY category
), fenced AS (
    SELECT *, amount BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM amounts JOIN quartiles USING (category)
)
SELECT category, count(*) AS row_count, least(min(amount) FILTER (inside), q1) AS whisker_low, q1, median, q3,
    greatest(max(amount) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY category, q1, median, q3
"""

TOP_DESCRIPTIONS = """
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, description))::INT AS place,
    description, count(*) AS row_count
FROM ledger WHERE description IS NOT NULL GROUP BY category, description
QUALIFY place <= 5
"""

CLASS_PROFILES = f"""
SELECT sizes.*, q1, median, q3, description AS top_description
FROM (
    SELECT category, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
        count(*) FILTER (source_name = 'personal_finance') AS finance_rows,
        count(*) FILTER (source_name = 'personal_transactions') AS bank_rows
    FROM ledger GROUP BY category
) sizes
LEFT JOIN ({AMOUNT_BOX_STATS}) USING (category)
LEFT JOIN (SELECT * FROM ({TOP_DESCRIPTIONS}) WHERE place = 1) USING (category)
"""
