"""Test evaluation metrics against hand-computed values and check the per-run output files."""

import pytest

from spendsift.plans import evaluation
from spendsift.schemas import BANK
from tests.support import read_documents, read_report


@pytest.fixture
def logged_dir(make_tables):
    label_pairs = [
        ("A", "A"),
        ("A", "A"),
        ("A", "B.b"),
        ("B.b", "B.b"),
        ("B.b", "C"),
        (None, "A"),
    ]
    predictions = [(i, 7, BANK, *pair) for i, pair in enumerate(label_pairs)]
    return make_tables(
        prediction_log=[*predictions, predictions[0], (1, 8, BANK, "A", "A")],
        model_runs=[(7, "svm", True, None, None, '{"c": 1}', 2.0, 0.5)],
        category_map=[("a", "A"), ("also a", "A"), ("b", "B.b"), ("d", "D")],
    )


def test_macro_averages_include_predicted_class_with_zero_support(
    spark, logged_dir, out_dir
):
    metrics = (
        evaluation.model_metrics(spark, logged_dir, out_dir).where("run_id = 7").first()
    )
    precision = (1 + 1 / 2) / 3
    recall = (2 / 3 + 1 / 2) / 3
    f1 = (4 / 5 + 1 / 2) / 3
    assert (metrics.row_count, metrics.accuracy, metrics.f1_weighted) == pytest.approx(
        (5, 0.6, 0.68)
    )
    assert metrics.composite == pytest.approx(
        0.4 * f1 + 0.25 * precision + 0.25 * recall + 0.1 * 0.6
    )

    [document] = read_documents(out_dir, "run_metrics/run_id=7")
    assert document["params"] == '{"c": 1}'
    assert [(entry["category"], entry["support"]) for entry in document["classes"]] == [
        ("A", 3),
        ("B.b", 2),
        ("C", 0),
    ]


def test_writes_classification_report_per_run_with_summary_rows_last(
    spark, logged_dir, out_dir
):
    evaluation.classification_report(spark, logged_dir, out_dir)
    support = {
        row["line"]: float(row["support"])
        for row in read_report(out_dir, "classification_report/run_id=7")
    }
    assert list(support) == ["A", "B.b", "C", "accuracy", "macro avg", "weighted avg"]
    assert list(support.values()) == [3, 2, 0, 0.6, 5, 5]


def test_writes_confusion_matrix_per_run_over_mapped_categories(
    spark, logged_dir, out_dir
):
    evaluation.confusion_matrix(spark, logged_dir, out_dir)
    assert read_report(out_dir, "confusion_matrix/run_id=7") == [
        {"true_category": "A", "A": "2", "B.b": "1", "D": "0"},
        {"true_category": "B.b", "A": "0", "B.b": "1", "D": "0"},
        {"true_category": "D", "A": "0", "B.b": "0", "D": "0"},
    ]
