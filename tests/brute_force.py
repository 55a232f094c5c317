"""Brute-force reference implementations and assertions for the library's non-SQL computations.

Each ``check_*`` function takes a job's output rows as dictionaries and, where needed, the job's input directory.
"""

import csv
import io
import math
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np

from spendsift.functions.cells import NULL_MARKERS
from spendsift.plans.cleaning_sql import BANK_ROWS, MERGED_ROWS, with_rule
from spendsift.schemas import BANK, FEED_TABLES, LEDGER_COLUMNS
from spendsift.sources.uploads import HEADERS
from tests.support import assert_same_rows, read_rows, run_sql, write_rows


def _parse_number(cell):
    return (
        float(cell)
        if cell
        and re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII)
        else None
    )


def _header_and_records(file):
    reader = csv.reader(
        io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline="")
    )
    header, *raw_records = [line for line in reader if line] or [[]]
    records = [
        {name: cell for name, cell in zip(header, line) if cell not in NULL_MARKERS}
        for line in raw_records
    ]
    return header, records


def uploaded_records(files, source=None):
    """Return typed records from all readable files, restricted to the files and fields of ``source`` if given."""
    rows = []
    for file in files:
        header, records = _header_and_records(file)
        column_map = HEADERS[file["source_name"]]
        if source not in (None, file["source_name"]) or not set(
            column_map.values()
        ) <= set(header):
            continue
        for record_no, record in enumerate(records, 1):
            fields = {
                field: record.get(column_map.get(field))
                for field in HEADERS[source or BANK]
            }
            numeric_fields = {
                field: _parse_number(fields[field])
                for field in ("amount", "user_id")
                if field in fields
            }
            source_field = {} if source else {"source_name": file["source_name"]}
            rows.append(
                {
                    "file_id": file["file_id"],
                    "record_no": record_no,
                    **source_field,
                    **fields,
                    **numeric_fields,
                }
            )
    return rows


def upload_status(file):
    header, records = _header_and_records(file)
    bad_amounts = sum(
        "Amount" in record and _parse_number(record["Amount"]) is None
        for record in records
    )
    error_flags = {
        "empty": not header,
        "missing_column": not set(HEADERS[file["source_name"]].values()) <= set(header),
        "bad_amount": bad_amounts,
    }
    status = next((name for name, has_error in error_flags.items() if has_error), "ok")
    return {
        "file_id": file["file_id"],
        "record_count": len(records),
        "bad_amounts": bad_amounts,
        "status": status,
    }


def export_files(data_dir):
    """Reassemble export blocks from known sources into files, ordered by source and export ID."""
    blocks = sorted(
        read_rows(data_dir, "export_blocks"), key=lambda block: block["block_id"]
    )
    return [
        {
            "file_id": export_id,
            "source_name": source,
            "csv_text": "".join(block["csv_text"] for block in file_blocks),
        }
        for (source, export_id), file_blocks in sorted(
            group_rows(blocks, "source_name", "export_id").items()
        )
        if source in HEADERS
    ]


def _record_start_lines(file):
    reader = csv.reader(
        io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline="\n")
    )
    line_no = 1
    for record in reader:
        yield from [line_no] if record else []
        line_no = reader.line_num + 1


def check_load_errors(rows, data_dir):
    expected = []
    for file in export_files(data_dir):
        header, records = _header_and_records(file)
        if set(HEADERS[file["source_name"]].values()) <= set(header):
            for record_no, (record, line_no) in enumerate(
                zip(records, list(_record_start_lines(file))[1:]), 1
            ):
                key = (file["source_name"], file["file_id"], record_no)
                user_id = _parse_number(record.get("User ID"))
                if "Amount" in record and _parse_number(record["Amount"]) is None:
                    expected.append((*key, "bad_amount", line_no, record["Amount"]))
                if user_id is not None and not (
                    user_id.is_integer() and -(2**63) <= user_id < 2**63
                ):
                    expected.append((*key, "bad_user_id", line_no, record["User ID"]))
    assert sorted(tuple(row.values()) for row in rows) == expected


def check_published_dataset(rows, data_dir):
    with tempfile.TemporaryDirectory() as temp_dir:
        for source, table in FEED_TABLES.items():
            records = enumerate(uploaded_records(export_files(data_dir), source))
            received_at = [None] if source == BANK else []
            write_rows(
                temp_dir,
                table,
                [
                    (i, *list(record.values())[2:], *received_at)
                    for i, record in records
                ],
            )
        for table in ("category_map", "merchant_rules"):
            write_rows(
                temp_dir,
                table,
                [tuple(row.values()) for row in read_rows(data_dir, table)],
            )
        sort_no_sql = (
            "row_number() OVER (ORDER BY txn_date, source_name, row_no) AS sort_no"
        )
        expected = run_sql(
            f"SELECT {sort_no_sql}, {', '.join(LEDGER_COLUMNS[1:])} FROM ({MERGED_ROWS})",
            temp_dir,
        )
    assert_same_rows(
        [{name: row[name] for name in expected.column_names} for row in rows],
        expected.to_pylist(),
    )
    check_split(rows)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def accuracy_and_f1(predictions):
    true_counts, pred_counts = (
        Counter(row[column] for row in predictions)
        for column in ("category", "predicted")
    )
    true_positives = Counter(
        row["category"] for row in predictions if row["category"] == row["predicted"]
    )
    f1 = [
        2 * true_positives[label] / (true_counts[label] + pred_counts[label])
        for label in true_counts | pred_counts
    ]
    return true_positives.total() / len(predictions), sum(f1) / len(f1)


def check_predictions(rows, data_dir, min_accuracy=0.75, min_f1=0.65, table="test_set"):
    """Assert that every row is assigned a training class and that accuracy and macro F1 meet the thresholds."""
    expected = sorted(
        (row["txn_id"], row["category"]) for row in read_rows(data_dir, table)
    )
    assert sorted((row["txn_id"], row["category"]) for row in rows) == expected
    assert {row["predicted"] for row in rows} <= {
        row["category"] for row in read_rows(data_dir, "train_set")
    }
    accuracy, f1 = accuracy_and_f1(rows)
    assert accuracy >= min_accuracy and f1 >= min_f1, (accuracy, f1)


def check_scored_feed(rows, data_dir):
    """Assert that exactly the valid rows are scored, with at least 90% agreement with the merchant rules."""
    cleaned = run_sql(with_rule(BANK_ROWS), data_dir).to_pylist()
    valid = [
        row
        for row in cleaned
        if all(row[name] for name in ("txn_date", "description", "amount", "txn_type"))
    ]
    predicted = {row["row_no"]: row["predicted"] for row in rows if row["predicted"]}
    assert len(rows) == len(cleaned) and predicted.keys() == {
        row["row_no"] for row in valid
    }
    agreement = np.mean(
        [
            predicted[row["row_no"]] == row["rule_category"]
            for row in valid
            if row["rule_category"]
        ]
    )
    assert agreement >= 0.9, agreement


def check_split(rows, parts=5):
    """Assert that one in ``parts`` rows is in the test set, stratified by the largest remainder method."""
    class_sizes = Counter(row["category"] for row in rows)
    test_counts = Counter(row["category"] for row in rows if row["split"] == "test")
    assert {row["split"] for row in rows} <= {"train", "test"}
    assert test_counts.total() == math.ceil(len(rows) / parts)
    if min(class_sizes.values()) > 1:
        remainders = {0: [0], 1: [len(rows)]}
        for category, size in class_sizes.items():
            base_quota, remainder = divmod(size * test_counts.total(), len(rows))
            remainders[test_counts[category] - base_quota].append(remainder)
        assert max(remainders[0]) <= min(remainders[1])


def check_folds(rows, folds=3):
    for group in [rows, *group_rows(rows, "category").values()]:
        fold_sizes = [
            sum(row["fold_no"] == fold_no for row in group)
            for fold_no in range(1, folds + 1)
        ]
        assert (
            sum(fold_sizes) == len(group) and max(fold_sizes) - min(fold_sizes) <= 1
        ), fold_sizes


def check_quartile_estimates(rows, data_dir):
    finite_rows = [
        row for row in read_rows(data_dir, "ledger") if math.isfinite(row["amount"])
    ]
    groups = group_rows(finite_rows, "source_name", "category")
    assert len(rows) == len(groups)
    for row in rows:
        amounts = np.array(
            [txn["amount"] for txn in groups[row["source_name"], row["category"]]]
        )
        assert (row["row_count"], row["min_amount"], row["max_amount"]) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert (amounts < row[name]).sum() <= (quantile + 0.001) * len(amounts) + 1
            assert (amounts <= row[name]).sum() >= (quantile - 0.001) * len(amounts) - 1


def check_frequent_descriptions(rows, data_dir):
    non_null_rows = [
        row for row in read_rows(data_dir, "ledger") if row["description"] is not None
    ]
    class_sizes = Counter(row["category"] for row in non_null_rows)
    exact_counts = Counter(
        (row["category"], row["description"]) for row in non_null_rows
    )
    actual = {(row["category"], row["description"]): row for row in rows}
    assert {
        key for key, count in exact_counts.items() if count > 0.01 * class_sizes[key[0]]
    } <= actual.keys()
    for key, row in actual.items():
        assert row["category_rows"] == class_sizes[key[0]]
        assert (
            abs(row["estimate"] - exact_counts[key])
            <= 0.005 * class_sizes[key[0]]
            <= exact_counts[key]
        )


def check_distinct_estimates(rows, data_dir):
    ledger = read_rows(data_dir, "ledger")
    groups = group_rows(ledger, "source_name", "category") | group_rows(
        ledger, "source_name"
    )
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[
            (
                (row["source_name"],)
                if row["is_total"]
                else (row["source_name"], row["category"])
            )
        ]
        distinct_count = len({txn["description"] for txn in group} - {None})
        assert row["row_count"] == len(group)
        assert abs(row["descriptions"] - distinct_count) <= max(
            0.05 * distinct_count, 2
        )


class DenseMatrix:
    """Dense NumPy representation of the ``feature_rows`` table."""

    def __init__(self, data_dir):
        rows = read_rows(data_dir, "feature_rows")
        sparse_vectors = [self._summed(row["entries"]) for row in rows]
        slots = sorted(
            {
                slot
                for vector in sparse_vectors
                for slot, weight in vector.items()
                if weight
            }
        )
        self.column_of = {slot: column for column, slot in enumerate(slots)}
        self.index_of = {row["row_id"]: index for index, row in enumerate(rows)}
        self.labels = np.array([row["class_code"] for row in rows])
        self.values = np.array([self.vector(row["entries"]) for row in rows])

    @staticmethod
    def _summed(entries):
        sums = defaultdict(float)
        for entry in filter(None, entries):
            if None not in entry.values() and math.isfinite(entry["weight"]):
                sums[entry["slot"]] += entry["weight"]
        return sums

    def vector(self, entries):
        dense = np.zeros(len(self.column_of))
        for slot, weight in self._summed(entries).items():
            if weight:
                dense[self.column_of[slot]] = weight
        return dense

    def row(self, row_id):
        return self.values[self.index_of[row_id]]

    def label(self, row_id):
        return self.labels[self.index_of[row_id]]

    def nearest_distances(self, k):
        """Map each row ID to the distances to its ``k`` nearest neighbors in the same class."""
        row_ids = np.array(list(self.index_of))
        distances = {}
        for label in set(self.labels):
            class_vectors = self.values[self.labels == label]
            class_vectors = class_vectors[:, class_vectors.any(axis=0)]
            for row_id, vector in zip(row_ids[self.labels == label], class_vectors):
                distances[row_id] = np.sort(
                    np.linalg.norm(class_vectors - vector, axis=1)
                )[1 : k + 1]
        return distances


def check_neighbors(rows, data_dir, min_recall=1.0, k=5):
    matrix = DenseMatrix(data_dir)
    edges_by_row = group_rows(sorted(rows, key=lambda row: row["place"]), "row_id")
    recall_hits = 0
    for row_id, exact_distances in matrix.nearest_distances(k).items():
        edges = edges_by_row[(row_id,)]
        neighbor_ids, actual = [edge["neighbor_id"] for edge in edges], [
            edge["distance"] for edge in edges
        ]
        assert [edge["place"] for edge in edges] == list(
            range(1, len(exact_distances) + 1)
        )
        assert len({row_id, *neighbor_ids}) == len(edges) + 1
        assert all(
            matrix.label(neighbor_id) == matrix.label(row_id)
            for neighbor_id in neighbor_ids
        )
        assert actual == sorted(actual)
        recomputed = [
            np.linalg.norm(matrix.row(neighbor_id) - matrix.row(row_id))
            for neighbor_id in neighbor_ids
        ]
        np.testing.assert_allclose(actual, recomputed, rtol=1e-9)
        if min_recall == 1:
            np.testing.assert_allclose(actual, exact_distances, rtol=1e-9)
        recall_hits += sum(
            distance <= exact_distances[-1] + 1e-6 for distance in actual
        )
    assert recall_hits >= min_recall * len(rows), recall_hits / len(rows)


def check_synthetic_rows(rows, data_dir):
    matrix = DenseMatrix(data_dir)
    class_sizes = Counter(matrix.labels)
    k = min(5, min(class_sizes.values()) - 1)
    expected = [
        (code, i)
        for code, size in class_sizes.items()
        for i in range(1, max(class_sizes.values()) - size + 1)
        if k
    ]
    assert sorted((row["class_code"], row["synthetic_no"]) for row in rows) == sorted(
        expected
    )

    exact_distances = matrix.nearest_distances(k)
    recall_misses = 0
    for row in rows:
        base = matrix.row(row["base_id"])
        neighbor = matrix.row(row["neighbor_id"])
        assert (
            matrix.label(row["base_id"])
            == matrix.label(row["neighbor_id"])
            == row["class_code"]
        )
        assert row["base_id"] != row["neighbor_id"] and 0 <= row["gap"] < 1
        slots = [entry["slot"] for entry in row["entries"]]
        assert slots == sorted(set(slots)) and all(
            entry["weight"] for entry in row["entries"]
        )
        assert np.allclose(
            matrix.vector(row["entries"]),
            base + row["gap"] * (neighbor - base),
            rtol=0,
            atol=1e-9,
        )
        recall_misses += (
            np.linalg.norm(neighbor - base) > exact_distances[row["base_id"]][-1] + 1e-6
        )
    assert recall_misses <= 0.1 * len(rows)


def check_singular_directions(rows, data_dir, components=200):
    matrix = DenseMatrix(data_dir)
    expected = np.linalg.svd(matrix.values, compute_uv=False)[:components]
    rows = sorted(rows, key=lambda row: row["component_no"])
    singular_vectors = np.array([matrix.vector(row["loadings"]) for row in rows])
    actual = [row["singular_value"] for row in rows]
    assert [row["component_no"] for row in rows] == list(range(1, len(expected) + 1))
    assert actual == sorted(actual, reverse=True)
    np.testing.assert_allclose(
        singular_vectors @ singular_vectors.T, np.eye(len(rows)), atol=1e-6
    )
    for values in (actual, np.linalg.norm(matrix.values @ singular_vectors.T, axis=0)):
        assert np.all(
            abs(values - expected) <= np.maximum(0.05 * expected, 1e-6 * expected[0])
        )


def check_projection(rows, data_dir, components=200):
    matrix = DenseMatrix(data_dir)
    singular_values = np.linalg.svd(matrix.values, compute_uv=False)[:components]
    rows = sorted(rows, key=lambda row: matrix.index_of[row["row_id"]])
    coordinates = np.array([row["coordinates"] for row in rows])
    assert [row["class_code"] for row in rows] == list(matrix.labels)
    assert coordinates.shape == (len(matrix.values), len(singular_values))
    assert (coordinates**2).sum() >= 0.99 * (singular_values**2).sum()
    assert np.all(
        np.linalg.norm(coordinates, axis=1)
        <= np.linalg.norm(matrix.values, axis=1) + 1e-6
    )


def check_kernel_features(rows, data_dir):
    matrix = DenseMatrix(data_dir)
    rows = sorted(rows, key=lambda row: matrix.index_of[row["row_id"]])
    features = np.array([row["mapped"] for row in rows])
    assert len(features) == len(matrix.values) and features.shape[1] <= 1_024
    left_idx, right_idx = np.random.default_rng(0).integers(len(rows), size=(2, 2_000))
    kernel = np.exp(
        -0.1 * ((matrix.values[left_idx] - matrix.values[right_idx]) ** 2).sum(axis=1)
    )
    assert (
        abs((features[left_idx] * features[right_idx]).sum(axis=1) - kernel).mean()
        <= 0.05
    )


def svm_lower_bound(kernel, signs, costs, target_bound):
    """Return an SVM dual objective value, which is a lower bound on the primal objective.

    Runs sequential minimal optimization (SMO) until the bound reaches ``target_bound`` or the solver converges.
    """
    dual_coefs = np.zeros(len(signs))
    gradient = signs.copy()
    lower = np.minimum(signs * costs, 0)
    upper = np.maximum(signs * costs, 0)
    while (bound := dual_coefs @ (signs + gradient) / 2) < target_bound:
        i = np.where(dual_coefs < upper, gradient, -np.inf).argmax()
        curvatures = np.maximum(kernel[i, i] + kernel.diagonal() - 2 * kernel[i], 1e-12)
        violations = np.where(dual_coefs > lower, gradient[i] - gradient, 0).clip(0)
        if violations.max() < 1e-6:
            break
        j = (violations**2 / curvatures).argmax()
        step = min(
            violations[j] / curvatures[j],
            upper[i] - dual_coefs[i],
            dual_coefs[j] - lower[j],
        )
        dual_coefs[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])
    return bound


def check_svm_weights(rows, data_dir):
    matrix = DenseMatrix(data_dir)
    kernel = matrix.values @ matrix.values.T
    num_rows = len(matrix.labels)
    assert {row["class_code"]: row["positives"] for row in rows} == Counter(
        matrix.labels
    )
    for row in rows:
        signs = np.where(matrix.labels == row["class_code"], 1.0, -1.0)
        costs = (
            0.1
            * num_rows
            / 2
            / np.where(signs > 0, row["positives"], num_rows - row["positives"])
        )
        weights = matrix.vector(row["weights"])
        hinge_losses = (1 - signs * (matrix.values @ weights + row["intercept"])).clip(
            0
        )
        assert math.isclose(
            row["objective"], weights @ weights / 2 + costs @ hinge_losses, rel_tol=1e-9
        )
        bound = svm_lower_bound(kernel, signs, costs, row["objective"] / 1.05)
        assert row["objective"] / 1.05 <= bound, row["objective"] / bound


def check_learning_curve(rows, min_accuracy=0.7):
    rows = sorted(rows, key=lambda row: row["epoch_no"])
    accuracies = [row["validation_accuracy"] for row in rows]
    assert [row["epoch_no"] for row in rows] == list(range(1, len(rows) + 1))
    assert (
        all(math.isfinite(row["train_loss"]) for row in rows)
        and max(accuracies) >= min_accuracy
    )
    assert [row["epoch_no"] for row in rows if row["is_best"]] == [
        accuracies.index(max(accuracies)) + 1
    ]
    stall_flags = "".join(
        "s" if i and score < max(accuracies[:i]) + 1e-4 else "-"
        for i, score in enumerate(accuracies)
    )
    assert "s" * 10 not in stall_flags[:-1] and (
        stall_flags.endswith("s" * 10) or len(stall_flags) == 300
    ), stall_flags


def check_search(rows, candidates, min_f1=0.65, folds=3):
    [best] = [row for row in rows if row["is_best"]]
    assert len(rows) == candidates
    assert best["mean_f1"] == max(row["mean_f1"] for row in rows) >= min_f1, best
    for row in rows:
        assert len(row["fold_f1"]) == folds and math.isclose(
            row["mean_f1"], sum(row["fold_f1"]) / folds
        )


def check_feature_search(rows, data_dir, candidates=12, folds=3):
    check_search(rows, candidates, folds=folds)
    docs = [
        re.findall("[a-z0-9]{2,}", (row["description"] or "").lower())
        for row in read_rows(data_dir, "train_set")
    ]
    for row in rows:
        ngram_sizes = range(1, row["max_words"] + 1)
        doc_terms = [
            [
                " ".join(doc[i : i + n])
                for n in ngram_sizes
                for i in range(len(doc) - n + 1)
            ]
            for doc in docs
        ]
        term_freq, doc_freq = (
            Counter(term for terms in doc_terms for term in container(terms))
            for container in (list, set)
        )
        ranked = sorted(
            (-term_freq[term], term)
            for term in doc_freq
            if doc_freq[term] >= row["min_rows"]
        )
        vocab_doc_freqs = [doc_freq[term] for _, term in ranked[: row["cap"]]]
        assert (row["terms"], row["text_entries"]) == (
            len(vocab_doc_freqs),
            sum(vocab_doc_freqs),
        )
