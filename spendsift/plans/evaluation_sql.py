"""DuckDB SQL reference implementations of the evaluation jobs."""

_LOG = "SELECT DISTINCT * FROM prediction_log WHERE true_category IS NOT NULL AND predicted_category IS NOT NULL"


def _class_scores(group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, category, support, hits, hits / greatest(guesses, 1) AS precision,
        hits / greatest(support, 1) AS recall, 2 * hits / (guesses + support) AS f1
    FROM (
        SELECT {group_cols}, category, count(*) FILTER (category = true_category) AS support,
            count(*) FILTER (category = predicted_category) AS guesses,
            count(*) FILTER (true_category = predicted_category) AS hits
        FROM (SELECT *, unnest(list_distinct([true_category, predicted_category])) AS category FROM ({_LOG}))
        GROUP BY {group_cols}, category
    )"""


RUN_SCORES = f"""
SELECT *, 0.4 * f1_macro + 0.25 * precision_macro + 0.25 * recall_macro + 0.1 * accuracy AS composite
FROM (
    SELECT run_id, sum(support)::BIGINT AS row_count, sum(hits) / sum(support) AS accuracy,
        avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro,
        sum(precision * support) / sum(support) AS precision_weighted,
        sum(recall * support) / sum(support) AS recall_weighted, sum(f1 * support) / sum(support) AS f1_weighted
    FROM ({_class_scores("run_id")}) GROUP BY run_id
)
"""

RUN_METRICS = f"""
SELECT run_id, model_name, scores.* EXCLUDE (run_id), train_seconds, predict_seconds
FROM ({RUN_SCORES}) scores LEFT JOIN model_runs USING (run_id)
"""

CLASSIFICATION_REPORT = f"""
WITH scores AS ({RUN_SCORES})
SELECT run_id, false AS is_summary, category AS line, precision, recall, f1, support::DOUBLE AS support
FROM ({_class_scores("run_id")})
UNION ALL SELECT run_id, true, 'accuracy', accuracy, accuracy, accuracy, accuracy FROM scores
UNION ALL SELECT run_id, true, 'macro avg', precision_macro, recall_macro, f1_macro, row_count FROM scores
UNION ALL SELECT run_id, true, 'weighted avg', precision_weighted, recall_weighted, f1_weighted, row_count FROM scores
"""

CONFUSION_MATRICES = f"""
WITH logged AS ({_LOG}), runs AS (
    SELECT DISTINCT run_id, (SELECT list(DISTINCT category) FROM category_map) AS classes FROM logged
), cells AS (
    SELECT run_id, true_category, unnest(classes) AS predicted_category
    FROM (SELECT *, unnest(classes) AS true_category FROM runs)
)
SELECT run_id, true_category, predicted_category, count(txn_id) AS row_count
FROM cells LEFT JOIN logged USING (run_id, true_category, predicted_category)
GROUP BY ALL
"""

RANKED_CANDIDATES = f"""
SELECT *, (rank() OVER (PARTITION BY model_name, denoised ORDER BY round(mean_f1, 9) DESC))::INT AS place,
    row_number() OVER (PARTITION BY model_name, denoised ORDER BY round(mean_f1, 9) DESC, candidate_no) = 1 AS is_best
FROM (
    SELECT model_name, denoised, candidate_no, count(*) AS folds, avg(f1_macro) AS mean_f1,
        stddev_pop(f1_macro) AS std_f1
    FROM ({RUN_SCORES}) JOIN model_runs USING (run_id)
    WHERE candidate_no IS NOT NULL AND fold_no IS NOT NULL GROUP BY ALL
)
"""

GAINS_FROM_RULES = f"""
WITH latest AS (
    SELECT model_name, denoised,
        unnest(['accuracy', 'precision_macro', 'recall_macro', 'f1_macro', 'f1_weighted', 'composite']) AS metric,
        unnest([accuracy, precision_macro, recall_macro, f1_macro, f1_weighted, composite]) AS value
    FROM (
        SELECT * FROM ({RUN_SCORES}) JOIN model_runs USING (run_id) WHERE fold_no IS NULL
        QUALIFY run_id = max(run_id) OVER (PARTITION BY model_name, denoised)
    )
)
SELECT model_name, metric, noisy.value AS without_rules, clean.value AS with_rules, clean.value - noisy.value AS delta
FROM latest noisy JOIN latest clean USING (model_name, metric)
WHERE clean.denoised AND NOT noisy.denoised
"""

LEADERBOARD = f"""
SELECT run_id, model_name, denoised, composite,
    (row_number() OVER (PARTITION BY denoised ORDER BY round(composite, 9) DESC, run_id))::INT AS place,
    weakest_class, weakest_f1
FROM ({RUN_SCORES}) JOIN model_runs USING (run_id) JOIN (
    SELECT run_id, first(category ORDER BY f1, category) AS weakest_class, min(f1) AS weakest_f1
    FROM ({_class_scores("run_id")}) WHERE support > 0 GROUP BY run_id
) USING (run_id)
WHERE fold_no IS NULL
"""

CLASS_SCORES_BY_SOURCE = f"""
SELECT * FROM ({_class_scores("run_id, source_name")})
WHERE run_id IN (SELECT run_id FROM model_runs WHERE fold_no IS NULL)
"""

PAIRED_RUNS = f"""
WITH answers AS (
    SELECT txn_id, run_id, denoised, true_category, predicted_category, true_category = predicted_category AS is_right
    FROM ({_LOG}) JOIN model_runs USING (run_id)
    WHERE fold_no IS NULL
    QUALIFY count(*) OVER (PARTITION BY run_id, txn_id) = 1
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_rows,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    count(*) FILTER (a.predicted_category = b.predicted_category) AS same_prediction,
    (only_a - only_b) / shared_rows AS accuracy_gap,
    pow(only_a - only_b, 2) / greatest(only_a + only_b, 1) AS chi_square, chi_square > 3.841 AS is_significant
FROM answers a JOIN answers b USING (txn_id, denoised, true_category)
WHERE a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
"""
