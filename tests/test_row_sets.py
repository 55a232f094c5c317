"""Tests that batched forest traversal matches stepwise, per-row traversal."""

from functools import partial

import numpy as np
import pytest

from spendsift.linalg.sparse import SparseRows
from spendsift.models.forest import ForestModel
from spendsift.models.trees import TreeGrower, draw_distinct


def make_random_sparse_rows(rng, num_rows, density):
    dense = rng.normal(size=(num_rows, 6)).round(1) * (
        rng.random((num_rows, 6)) < density
    )
    return SparseRows.of_lengths(
        (dense != 0).sum(axis=1), dense.nonzero()[1], dense[dense != 0]
    )


@pytest.mark.parametrize(
    ("count", "filled", "classes"),
    [(1024, 0.3, 3), (10001, 0.9, 3), (1000, 0, 3), (1000, 1, 1)],
)
def test_large_batch_predictions_match_without_stepwise_traversal(
    monkeypatch, count, filled, classes
):
    rng = np.random.default_rng(0)
    class_weights = np.array([0.5, 1.0, 3.0])
    grower = TreeGrower(
        make_random_sparse_rows(rng, 300, 0.4),
        rng.integers(classes, size=300),
        class_weights,
        6,
    )
    sample_features = partial(draw_distinct, rng, 6, 3)
    trees = [
        grower.grow(weights, sample_features, 30, 1)
        for weights in rng.poisson(size=(5, 300)).astype(float)
    ]
    tree_sizes = [len(tree.slot) for tree in trees]
    roots = np.cumsum(tree_sizes) - tree_sizes
    members = [(0, 5, 30), (0, 3, 30), (0, 3, 5), (3, 2, 1)]
    slot, threshold, child, counts = map(np.concatenate, zip(*trees))
    model = ForestModel(
        roots,
        slot,
        threshold,
        child + roots.repeat(tree_sizes),
        counts,
        class_weights,
        members,
    )
    rows = make_random_sparse_rows(rng, count, filled)
    stepwise_predictions = [
        model.predict(rows.within(slice(start, start + 500)))
        for start in range(0, count, 500)
    ]

    monkeypatch.delattr(ForestModel, "_step")
    np.testing.assert_array_equal(model.predict(rows), np.vstack(stepwise_predictions))
