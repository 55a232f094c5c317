"""Test nearest-neighbour search and oversampling against brute-force pairwise distances."""

from collections import Counter

import numpy as np
import pytest
from spendsift.plans import balancing
from tests.brute_force import check_neighbors, check_synthetic_rows
from tests.support import read_rows, collect_rows


def flatten_neighbors(neighbors_df):
    return [
        {"row_id": row["row_id"], "place": rank, **neighbor}
        for row in collect_rows(neighbors_df)
        for rank, neighbor in enumerate(row["neighbors"], 1)
    ]


def make_class_points(*class_sizes):
    """Generate random 2D points for each class, with one extra sparse feature per point."""
    rng = np.random.default_rng(5)
    class_codes = [code for code, size in enumerate(class_sizes) for _ in range(size)]
    return [
        (
            row_id,
            code,
            [(0, rng.normal()), (1, rng.normal()), (int(rng.integers(2, 40)), 0.2)],
        )
        for row_id, code in enumerate(class_codes)
    ]


@pytest.fixture
def crowded_dir(make_tables):
    """Dataset with one-third duplicate vectors, some outliers and two classes smaller than the neighbour count."""
    duplicates = [(10_000 + i, 0, [(0, 0.25), (1, 0.25)]) for i in range(400)]
    outliers = [(20_000 + i, 0, [(0, 1e4 + i * 1e-4)]) for i in range(12)]
    return make_tables(
        feature_rows=make_class_points(800, 3, 1) + duplicates + outliers
    )


@pytest.mark.parametrize(
    ("job", "recall"),
    [(balancing.class_neighbors, 1), (balancing.class_neighbors_approx, 0.99)],
)
def test_neighbor_search_handles_edge_case_vectors(spark, data_dir, job, recall):
    check_neighbors(collect_rows(job(spark, data_dir)), data_dir, recall)


def test_approx_search_maintains_recall_across_windows_and_warns_on_narrow_window(
    spark, crowded_dir, caplog
):
    check_neighbors(
        collect_rows(balancing.class_neighbors_approx(spark, crowded_dir, window=256)),
        crowded_dir,
        0.9,
    )
    assert "widen" not in caplog.text
    balancing.class_neighbors_approx(spark, crowded_dir, window=2)
    assert "widen" in caplog.text


def test_oversampling_uses_near_neighbors_when_classes_span_many_windows(
    spark, larger_dir
):
    check_synthetic_rows(
        collect_rows(balancing.smote_oversample(spark, larger_dir, window=64)),
        larger_dir,
    )


def test_oversampling_balances_classes_and_preserves_original_rows(
    spark, data_dir, out_dir
):
    synthetic_rows = collect_rows(balancing.smote_oversample(spark, data_dir, out_dir))
    check_synthetic_rows(synthetic_rows, data_dir)
    balanced_rows = read_rows(out_dir, "balanced_rows")
    assert len(set(Counter(row["class_code"] for row in balanced_rows).values())) == 1
    original_entries = {
        row["row_id"]: repr(row["entries"])
        for row in balanced_rows
        if row["synthetic_no"] is None
    }
    assert original_entries == {
        row["row_id"]: repr(row["entries"])
        for row in read_rows(data_dir, "feature_rows")
    }


@pytest.mark.parametrize(
    ("sizes", "oversample", "warns"), [((5, 1), True, True), ((5, 3), False, False)]
)
def test_skipped_oversampling_passes_input_through(
    spark, make_tables, out_dir, caplog, sizes, oversample, warns
):
    data_dir = make_tables(feature_rows=make_class_points(*sizes))
    assert balancing.smote_oversample(spark, data_dir, out_dir, oversample).count() == 0
    assert len(read_rows(out_dir, "balanced_rows")) == sum(sizes)
    assert ("single row" in caplog.text) == warns
