"""Task-local pairwise Euclidean distances between two blocks of sparse rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from spendsift.linalg.sparse import SparseRows

# Columns with at least this fraction of non-zero values are cheaper to multiply in dense form.
_DENSITY_THRESHOLD = 1 / 12

_CELLS_PER_CHUNK = 300_000

# Error bound of the dot-product distance formula, relative to a row's squared norm. Results below
# _ERROR_SAFETY_FACTOR times that error are recomputed from element-wise differences.
_ROUNDING_ERROR = 1e-14
_ERROR_SAFETY_FACTOR = 1e9


class DistanceIndex:
    """An index over a block of target rows for computing distances from query rows.

    Dense columns are centred and handled by a single matrix product. Sparse columns use an
    inverted index, so only pairs of rows that share a slot are multiplied.
    """

    def __init__(self, targets: SparseRows, dtype: type = np.float64):
        columns, nonzero_counts = np.unique(targets.slots, return_counts=True)
        self._columns = columns
        self._is_dense = nonzero_counts >= _DENSITY_THRESHOLD * len(targets)
        dense, sparse, sparse_norms = self._separate(targets)
        self._centre = np.median(dense, axis=0)
        self._postings = sparse.transposed(len(columns))
        dense -= self._centre
        norms = (dense**2).sum(axis=1) + sparse_norms
        self._factors = np.vstack(
            [-2 * dense.T, np.ones(len(targets)), norms], dtype=dtype
        )

    def squared_distances(
        self, rows: SparseRows
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, ``|row|^2 + |target|^2 - 2 row.target`` and centred ``|row|^2`` for each chunk."""
        dense, sparse, sparse_norms = self._separate(rows)
        dense -= self._centre
        norms = (dense**2).sum(axis=1) + sparse_norms
        factors = np.column_stack([dense, norms, np.ones(len(rows))]).astype(
            self._factors.dtype
        )
        num_targets = self._factors.shape[1]
        chunk_size = max(_CELLS_PER_CHUNK // num_targets, 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            queries = sparse.within(chunk)
            sq_dists = factors[chunk] @ self._factors
            matches = self._postings.take(queries.slots)
            flat_indices = (queries.owners * num_targets).repeat(
                matches.lengths
            ) + matches.slots
            products = (2 * queries.weights).repeat(matches.lengths) * matches.weights
            np.subtract.at(
                sq_dists.reshape(-1),
                flat_indices,
                products.astype(sq_dists.dtype, copy=False),
            )
            yield chunk, sq_dists, norms[chunk]

    def _separate(self, rows: SparseRows) -> tuple[np.ndarray, SparseRows, np.ndarray]:
        """Return the dense part of ``rows``, the sparse part, and the squared norms over all non-dense columns."""
        dense_columns = self._columns[self._is_dense]
        in_dense = np.isin(rows.slots, dense_columns)
        dense = rows.keeping(in_dense).on_columns(dense_columns)
        sparse = rows.keeping(~in_dense)
        norms = np.bincount(sparse.owners, sparse.weights**2, len(sparse))
        return (
            dense.to_dense(len(dense_columns)),
            sparse.on_columns(self._columns),
            norms,
        )


class NearestNeighborAccumulator:
    """Tracks each row's ``count`` nearest neighbours, excluding itself, across successive target blocks."""

    def __init__(self, ids: np.ndarray, vectors: SparseRows, count: int):
        self.ids, self.vectors = ids, vectors
        self.radii = np.full(len(ids), np.inf)
        self._distances = np.full((len(ids), count), np.inf)
        self._neighbors = np.zeros((len(ids), count), np.int64)

    @classmethod
    def among(
        cls, ids: np.ndarray, vectors: SparseRows, count: int
    ) -> NearestNeighborAccumulator:
        """Create an accumulator initialised with each row's nearest neighbours within its own block."""
        accumulator = cls(ids, vectors, count)
        accumulator.offer(ids, vectors, np.arange(len(ids)))
        return accumulator

    def offer(self, ids: np.ndarray, targets: SparseRows, rows: np.ndarray) -> None:
        """Update the neighbours of ``rows`` with any closer ``targets``."""
        if not len(rows):
            return
        for chunk, sq_dists, norms in DistanceIndex(targets).squared_distances(
            self.vectors.take(rows)
        ):
            queries = rows[chunk]
            sq_dists[
                np.intersect1d(
                    self.ids[queries], ids, assume_unique=True, return_indices=True
                )[1:]
            ] = np.inf
            self._take_nearest(queries, sq_dists, norms * _ROUNDING_ERROR, ids, targets)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row offsets, neighbour ids and distances, sorted by ascending distance within each row."""
        order = np.lexsort((self._neighbors, self._distances))
        neighbors, distances = (
            np.take_along_axis(values, order, 1)
            for values in (self._neighbors, self._distances)
        )
        is_valid = distances < np.inf
        return (
            np.append(0, is_valid.sum(axis=1).cumsum()),
            neighbors[is_valid],
            distances[is_valid],
        )

    def _take_nearest(
        self,
        queries: np.ndarray,
        sq_dists: np.ndarray,
        error_bounds: np.ndarray,
        ids: np.ndarray,
        targets: SparseRows,
    ) -> None:
        """Add each query row's nearest remaining target until no target can improve its neighbours."""
        rows = np.arange(len(queries))
        while len(rows):
            nearest = (
                sq_dists[rows].argmin(axis=1)
                if 3 * len(rows) < len(queries)
                else sq_dists.argmin(axis=1)[rows]
            )
            min_sq_dists = sq_dists[rows, nearest]
            sq_dists[rows, nearest] = np.inf
            is_inexact = min_sq_dists < error_bounds[rows] * _ERROR_SAFETY_FACTOR
            distances = np.sqrt(
                (min_sq_dists - is_inexact * error_bounds[rows]).clip(0)
            )
            candidates = np.flatnonzero(distances < self.radii[queries[rows]])
            rows, nearest, distances, is_inexact = (
                arr[candidates] for arr in (rows, nearest, distances, is_inexact)
            )
            if is_inexact.any():
                query_vectors = self.vectors.take(queries[rows[is_inexact]])
                distances[is_inexact] = query_vectors.distances_to(
                    targets.take(nearest[is_inexact])
                )
            self._replace_farthest(queries[rows], ids[nearest], distances)

    def _replace_farthest(
        self, rows: np.ndarray, neighbors: np.ndarray, distances: np.ndarray
    ) -> None:
        is_closer = distances < self.radii[rows]
        farthest = rows[is_closer], self._distances[rows[is_closer]].argmax(axis=1)
        self._neighbors[farthest], self._distances[farthest] = (
            neighbors[is_closer],
            distances[is_closer],
        )
        self.radii[rows] = self._distances[rows].max(axis=1)
