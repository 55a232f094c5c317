"""Truncated singular value decomposition of a sparse matrix, without centering.

Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011). Each pass multiplies X'X by all basis
vectors at once, whereas ``RowMatrix.computeSVD`` needs one pass per vector or collects X'X on the driver.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

import numpy as np

from spendsift.linalg.sharded import Block, ShardedMatrix
from spendsift.linalg.sparse import SparseRows
from spendsift.tasks import release_memory

_ITERATIONS = 4
_ROWS_PER_CHUNK = 16_384

# Each fit holds several dense copies of its basis, so run one fit at a time to limit memory usage.
_fit_lock = threading.Lock()


@dataclass(frozen=True)
class Projection:
    """Orthonormal ``directions`` over the slots in ``columns``, stored column-wise by descending singular value."""

    columns: np.ndarray
    directions: np.ndarray
    singular_values: np.ndarray

    def apply(self, vectors: SparseRows) -> np.ndarray:
        """Project each row onto ``directions``. Slots not seen during fitting are ignored."""
        return vectors.on_columns(self.columns) @ self.directions


def fit_projection(matrix: ShardedMatrix, components: int) -> Projection:
    """Compute the top ``min(components, rows, columns)`` right singular vectors of ``matrix``."""
    rank = min(components, matrix.rows, matrix.width)
    if not rank:
        return Projection(matrix.columns, np.zeros((matrix.width, 0)), np.zeros(0))
    with _fit_lock:
        projection = _run_subspace_iteration(matrix, rank)
        release_memory()
    return projection


def _run_subspace_iteration(matrix: ShardedMatrix, rank: int) -> Projection:
    # Oversample to speed up convergence of the last requested components.
    subspace_dim = min(rank + rank // 3 + 10, matrix.width)
    basis = np.random.default_rng(matrix.seed).standard_normal(
        (matrix.width, subspace_dim)
    )
    for _ in range(_ITERATIONS):
        [basis] = matrix.total(partial(_multiply_by_gram, basis))
        basis = _orthonormalize(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(
        *matrix.total(partial(_projected_gram, basis))
    )
    top_indices = np.argsort(-eigenvalues, kind="stable")[:rank]
    return Projection(
        matrix.columns,
        basis @ eigenvectors[:, top_indices],
        np.sqrt(eigenvalues[top_indices].clip(0)),
    )


def _orthonormalize(columns: np.ndarray) -> np.ndarray:
    """Orthonormalize the columns using Cholesky if they are well-conditioned, falling back to the slower QR."""
    with suppress(np.linalg.LinAlgError):
        basis = columns @ np.linalg.inv(
            np.linalg.cholesky(columns.T @ columns, upper=True)
        )
        if np.allclose(basis.T @ basis, np.eye(basis.shape[1]), rtol=0, atol=1e-9):
            return basis
        del basis
    return np.ascontiguousarray(np.linalg.qr(columns).Q)


def _runs(vectors: SparseRows) -> Iterator[SparseRows]:
    """Split rows into consecutive chunks small enough for their dense projections to fit in memory."""
    return (
        vectors.within(slice(start, start + _ROWS_PER_CHUNK))
        for start in range(0, len(vectors), _ROWS_PER_CHUNK)
    )


def _multiply_by_gram(basis: np.ndarray, block: Block) -> list[np.ndarray]:
    return [
        sum(
            chunk.transposed(len(basis)) @ (chunk @ basis)
            for chunk in _runs(block.vectors)
        )
    ]


def _projected_gram(basis: np.ndarray, block: Block) -> list[np.ndarray]:
    return [
        sum(
            projected.T @ projected
            for projected in (chunk @ basis for chunk in _runs(block.vectors))
        )
    ]
