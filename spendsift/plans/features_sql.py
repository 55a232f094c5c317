"""DuckDB SQL equivalents of the feature engineering jobs."""

from spendsift.plans.cleaning_sql import BANK_ROWS

_NUMERIC_FEATURES = {
    "amount": "CASE WHEN isfinite(amount) THEN amount END",
    "day_of_week": "(isodow(txn_date) - 1)::DOUBLE",
    "day_of_month": "day(txn_date)::DOUBLE",
    "month": "month(txn_date)::DOUBLE",
    "is_weekend": "coalesce(isodow(txn_date) >= 6, false)::DOUBLE",
}

_CLASS_CODES = "SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS label FROM train_set GROUP BY 1"


def _terms(table: str) -> str:
    return f"""
    SELECT txn_id, unnest(words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]))
        AS term
    FROM (
        SELECT txn_id, regexp_extract_all(lower(replace(description, 'İ', 'i ')), '[a-z0-9][a-z0-9]+') AS words
        FROM {table}
    )"""


def _vocabulary(max_terms: int) -> str:
    return f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS slot, doc_count, occurrences,
        1 + ln((1 + (SELECT count(*) FROM train_set)) / (1 + doc_count)) AS idf
    FROM (
        SELECT term, count(DISTINCT txn_id) AS doc_count, count(*) AS occurrences
        FROM ({_terms("train_set")}) GROUP BY term HAVING doc_count >= 2
        ORDER BY occurrences DESC, term LIMIT {max_terms}
    )"""


def _term_weights(table: str, max_terms: int) -> str:
    return f"""
    SELECT txn_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY txn_id)) AS weight
    FROM (
        SELECT txn_id, term, (1 + ln(count(*))) * idf AS raw
        FROM ({_terms(table)}) JOIN ({_vocabulary(max_terms)}) USING (term) GROUP BY txn_id, term, idf
    )"""


def _coverage(max_terms: int) -> str:
    return f"""
    SELECT {max_terms} AS cap, category, count(*) AS test_rows, count(*) FILTER (hits = 0) AS blank_rows,
        sum(terms)::BIGINT AS occurrences, sum(hits)::BIGINT AS known, sum(hits) / greatest(sum(terms), 1) AS coverage
    FROM (
        SELECT txn_id, category, count(term) AS terms, count(slot) AS hits
        FROM test_set LEFT JOIN ({_terms("test_set")}) USING (txn_id) LEFT JOIN ({_vocabulary(max_terms)}) USING (term)
        GROUP BY txn_id, category
    )
    GROUP BY category"""


def _field_values(table: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT txn_id, unnest([1, 2, 3]) AS field_no, unnest(['type', 'account', 'source']) AS field,
            unnest([txn_type, account, source_name]) AS value
        FROM {table}
    ) WHERE value IS NOT NULL"""


_LEVELS = f"""
SELECT field, value, (row_number() OVER (ORDER BY field_no, value) - 1)::INT AS slot, count(*) AS train_rows
FROM ({_field_values("train_set")}) GROUP BY field_no, field, value
"""


def _scaled_features(table: str) -> str:
    columns = (f"""coalesce(({expr} - (SELECT avg({expr}) FROM train_set)) / (
            SELECT CASE WHEN min({expr}) < max({expr}) THEN stddev_pop({expr}) ELSE 1 END FROM train_set
        ), 0) AS {name}_z""" for name, expr in _NUMERIC_FEATURES.items())
    return f"SELECT txn_id, {', '.join(columns)} FROM {table}"


def _feature_values(table: str) -> str:
    return f"""
    SELECT txn_id, 'text__' || term AS feature, weight AS value FROM ({_term_weights(table, 5_000)})
    UNION ALL
    SELECT txn_id, 'categorical__' || field || '_' || value, 1
    FROM ({_field_values(table)}) JOIN ({_LEVELS}) USING (field, value)
    UNION ALL
    SELECT txn_id, 'numeric__' || unnest({list(_NUMERIC_FEATURES)}), unnest([{", ".join(f"{name}_z" for name in _NUMERIC_FEATURES)}])
    FROM ({_scaled_features(table)})"""


CALENDAR_FEATURES = f"""
SELECT row_no, txn_date, {", ".join(f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items() if name != "amount")}
FROM ({BANK_ROWS})
"""

ENCODED_LABELS = f"""
SELECT split, txn_id, label, codes.category AS decoded
FROM (SELECT 'train' AS split, * FROM train_set UNION ALL SELECT 'test', * FROM test_set)
LEFT JOIN ({_CLASS_CODES}) codes USING (category)
"""

VOCABULARY = _vocabulary(5_000)

TEST_TERM_WEIGHTS = _term_weights("test_set", 10_000)

COVERAGE_PER_CAP = f"{_coverage(5_000)} UNION ALL {_coverage(10_000)}"

ONE_HOT_LEVELS = f"""
SELECT field, value, slot, coalesce(train_rows, 0) AS train_rows, coalesce(test_rows, 0) AS test_rows
FROM ({_LEVELS})
FULL JOIN (SELECT field, value, count(*) AS test_rows FROM ({_field_values("test_set")}) GROUP BY ALL)
USING (field, value)
"""

SCALED_TEST_FEATURES = _scaled_features("test_set")

FEATURE_NAMES = f"""
SELECT (row_number() OVER (ORDER BY part, place) - 1)::INT AS slot, feature
FROM (
    SELECT 1 AS part, slot AS place, 'text__' || term AS feature FROM ({VOCABULARY})
    UNION ALL SELECT 2, slot, 'categorical__' || field || '_' || value FROM ({_LEVELS})
    UNION ALL SELECT 3, unnest(range({len(_NUMERIC_FEATURES)})), 'numeric__' || unnest({list(_NUMERIC_FEATURES)})
)
"""

LEDGER_FEATURE_VALUES = f"""
SELECT txn_id, slot, value FROM ({_feature_values("ledger")}) JOIN ({FEATURE_NAMES}) USING (feature)
"""

SPLIT_FEATURE_VALUES = " UNION ALL ".join(f"""
    SELECT '{split}' AS split, txn_id, feature, value, label
    FROM ({_feature_values(f"{split}_set")}) JOIN {split}_set USING (txn_id) LEFT JOIN ({_CLASS_CODES}) USING (category)
    """ for split in ("train", "test"))
