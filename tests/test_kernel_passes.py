"""Test computation reuse within a training pass of Gaussian-kernel (RBF) SVMs."""

import numpy as np
import pytest

from spendsift.features import kernels
from spendsift.linalg.sharded import Block
from spendsift.linalg.sparse import SparseRows
from spendsift.models import svm

COSTS = svm.row_costs(svm.SvmSettings(), [20, 10, 10])


def make_block_and_weights():
    rng = np.random.default_rng(0)
    rows = SparseRows.of_lengths(
        np.full(40, 2), np.tile([0, 1], 40), rng.normal(size=80)
    )
    weights = list(rng.normal(size=(3, 41, 3)).astype(np.float32))
    return Block(0, rng.integers(3, size=40), np.zeros(40, bool), rows), weights


def test_landmark_index_is_built_once_per_pass(monkeypatch):
    (block, weights), index_cls, calls = make_block_and_weights(), svm.DistanceIndex, []
    monkeypatch.setattr(
        svm, "DistanceIndex", lambda *args: calls.append(args) or index_cls(*args)
    )
    model = svm.SvmModel([0.1], weights[:1], block.vectors)
    first, second = (svm._block_losses(model, [COSTS], 0.4, block) for _ in range(2))
    np.testing.assert_equal(first, second)
    assert len(calls) == 1


def test_candidates_with_same_gamma_share_matmul_and_match_standalone_models():
    rng, num_classes = np.random.default_rng(0), 12
    rows = SparseRows.of_lengths(
        np.full(600, 2), np.tile([0, 1], 600), rng.normal(size=1_200)
    )
    block = Block(0, rng.integers(num_classes, size=600), np.zeros(600, bool), rows)
    gammas = [0.1, 0.5, 0.1, 0.1]
    landmarks = rows.within(slice(0, 512))
    weights = list(
        rng.normal(scale=0.05, size=(4, 513, num_classes)).astype(np.float32)
    )
    costs = [
        svm.row_costs(svm.SvmSettings(c=c), np.bincount(block.labels))
        for c in (1, 1, 10, 100)
    ]
    grid_model = svm.SvmModel(gammas, weights, landmarks)
    # The matrix multiplications for the last few rows are too small to batch across candidates.
    assert [
        scores.shape[1] // num_classes for *_, scores in grid_model.scores(rows)
    ] == [3, 1, 1, 1, 1, 1]

    grid_losses = svm._block_losses(grid_model, costs, 0.4, block)
    for i, gamma in enumerate(gammas):
        single_model = svm.SvmModel([gamma], [weights[i]], landmarks)
        np.testing.assert_array_equal(
            grid_model.predict(rows)[:, [i]], single_model.predict(rows)
        )
        for actual, expected in zip(
            grid_losses[i :: len(gammas)],
            svm._block_losses(single_model, [costs[i]], 0.4, block),
        ):
            np.testing.assert_allclose(
                actual, expected, atol=1e-6 * abs(expected).max()
            )


@pytest.mark.parametrize("outlier", [1.0, -1e-3, 1e4])
def test_multi_gamma_kernels_match_single_gamma_kernels(outlier):
    squared_distances = np.random.default_rng(0).random((300, 500), np.float32) * 30
    gammas = [0.01, 0.1, 2.0]
    squared_distances[-1, 7] = outlier
    for gamma, kernel in zip(
        gammas, kernels.gaussian_kernels(squared_distances, gammas), strict=True
    ):
        np.testing.assert_array_equal(
            kernel, kernels.gaussian_kernel(squared_distances, gamma)
        )
