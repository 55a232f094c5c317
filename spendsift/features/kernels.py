"""Random Fourier and Nystroem approximations of the Gaussian kernel ``exp(-gamma * squared distance)``.

Both feature maps reduce a kernel machine to a linear model, avoiding an all-pairs comparison of training rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from spendsift.linalg.distances import DistanceIndex
from spendsift.linalg.sparse import SparseRows
from spendsift.schemas import DEFAULT_SEED

_MIN_EIGENVALUE = 1e-4
_MIN_EXPONENT = -40
_MAX_ANGLE = float(np.finfo(np.float32).max)

# Number of kernel values computed per chunk, sized to fit in the CPU cache.
_VALUES_PER_CHUNK = 2**16


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features (Rahimi and Recht, 2007), whose dot products approximate the kernel.

    The error is about ``1 / sqrt(size)`` regardless of the input. Frequencies are derived from the seed
    and the slot index, so the map requires no fitting and supports unseen slots.
    """

    gamma: float
    size: int = 1_024
    seed: int = DEFAULT_SEED

    def apply(self, vectors: SparseRows) -> np.ndarray:
        """Compute ``size`` Fourier features for each row."""
        slots = np.unique(vectors.slots)
        n_freqs = self.size // 2
        frequencies = np.array(
            [_frequencies(self, slot) for slot in slots.tolist()]
        ).reshape(len(slots), n_freqs)
        angles = (
            (vectors.on_columns(slots) @ frequencies)
            .clip(-_MAX_ANGLE, _MAX_ANGLE)
            .astype(np.float32)
        )
        return np.hstack([np.cos(angles), np.sin(angles)], dtype=float) / np.sqrt(
            n_freqs
        )


@lru_cache(maxsize=16_384)
def _frequencies(fourier: FourierMap, slot: int) -> np.ndarray:
    # Apply Box-Muller to the raw generator output, which is stable across NumPy versions.
    bits = np.random.PCG64([fourier.seed, slot % 2**32]).random_raw(
        (2, fourier.size // 2)
    )
    u1, u2 = (bits >> 11) / 2**53
    return np.sqrt(-4 * fourier.gamma * np.log1p(-u1)) * np.cos(2 * np.pi * u2)


def gaussian_kernel(squared_distances: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the Gaussian kernel, clipping tiny values to avoid slow arithmetic on subnormal floats."""
    exponents = squared_distances * -gamma
    return np.exp(exponents.clip(_MIN_EXPONENT, 0, out=exponents), out=exponents)


def gaussian_kernels(
    squared_distances: np.ndarray, gammas: Iterable[float]
) -> Iterator[np.ndarray]:
    """Yield the :func:`gaussian_kernel` matrix for each gamma. Each result overwrites the previous one in place."""
    kernel, (n_rows, n_cols) = np.empty_like(squared_distances), squared_distances.shape
    step = max(_VALUES_PER_CHUNK // n_cols, 1)
    chunks = [
        (squared_distances[i : i + step], kernel[i : i + step])
        for i in range(0, n_rows, step)
    ]
    distance_bounds = np.array(
        [(squared.min(), squared.max()) for squared, _ in chunks]
    )
    for gamma in gammas:
        exp_bounds = distance_bounds * -gamma
        for (squared, values), in_range in zip(
            chunks, (exp_bounds == exp_bounds.clip(_MIN_EXPONENT, 0)).all(axis=1)
        ):
            np.multiply(squared, -gamma, out=values)
            np.exp(
                values if in_range else values.clip(_MIN_EXPONENT, 0, out=values),
                out=values,
            )
        yield kernel


def compute_nystroem_basis(
    landmarks: SparseRows, gamma: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Nystroem basis (Williams and Seeger, 2001) and the mean and mean square of each feature.

    Multiplying a row's kernel values against the landmarks by the basis gives its features. These are
    data-dependent, so they classify more accurately than the same number of Fourier features.
    """
    squared = np.vstack(
        [chunk for _, chunk, _ in DistanceIndex(landmarks).squared_distances(landmarks)]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gaussian_kernel(squared, gamma))
    is_significant = eigenvalues > _MIN_EIGENVALUE
    features = (
        eigenvectors[:, is_significant] * np.sqrt(eigenvalues[is_significant])
    ).T
    basis = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    return (
        basis,
        features.mean(axis=1, keepdims=True),
        (features**2).mean(axis=1, keepdims=True),
    )
