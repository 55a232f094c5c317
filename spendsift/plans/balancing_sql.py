"""DuckDB SQL reference implementations of the class weights and the oversampling plan."""

BALANCING_WEIGHTS = """
SELECT category, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight, count(*) < 2 AS is_rare
FROM train_set GROUP BY category
"""

OVERSAMPLING_QUOTAS = """
SELECT class_code, row_count, final_count - row_count AS to_add, final_count, neighbors
FROM (
    SELECT class_code, count(*) AS row_count, nullif(least(5, min(count(*)) OVER () - 1), 0)::INT AS neighbors,
        CASE WHEN min(count(*)) OVER () > 1 THEN max(count(*)) OVER () ELSE count(*) END AS final_count
    FROM feature_rows GROUP BY class_code
)
"""
