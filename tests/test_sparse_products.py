"""Tests for the sparse-dense matrix products used to compute the SVD."""

import tracemalloc

import numpy as np
import pytest

from spendsift.linalg.sparse import SparseRows


def test_matmul_with_fully_populated_column_does_not_copy_dense_operand():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(4_000, 4)) * (rng.random((4_000, 4)) < [1, 0.01, 1, 0])
    columns = SparseRows.of_lengths(
        (dense != 0).sum(axis=1), dense.nonzero()[1], dense[dense != 0]
    ).transposed(4)
    coordinates = rng.normal(size=(4_000, 300))
    tracemalloc.start()
    product = columns @ coordinates
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(product, dense.T @ coordinates, rtol=0, atol=1e-10)
    assert peak_bytes < coordinates.nbytes / 4


@pytest.mark.parametrize("slots", [[0, 1, 2], [2, 0, 1], [0, 0, 2]])
def test_matmul_respects_column_indices_when_entry_count_equals_width(slots):
    factors = np.arange(6.0).reshape(2, 3).T
    weights = np.array([1.0, 10.0, 100.0])
    row = SparseRows.of_lengths([3], np.array(slots), weights)
    np.testing.assert_array_equal(row @ factors, [weights @ factors[slots]])
