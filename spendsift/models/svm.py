"""One-vs-rest support vector machines.

Each binary classifier minimises ``|w|^2 / 2 + C * sum(cost * hinge loss)``. A single pass over the matrix
aggregates the gradients for all classes and candidates, whereas Spark ML's ``OneVsRest`` would scan it once for
each and does not support per-classifier sample weights. The RBF kernel uses a Nystroem approximation based on
landmark rows; training still uses all rows.

Kernel passes are expensive, so on a large matrix RBF classifiers are warm-started recursively from a fit on
one eighth of the blocks, then trained on all rows until they meet the usual convergence criterion.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np

from spendsift.features.kernels import gaussian_kernels, compute_nystroem_basis
from spendsift.linalg.distances import DistanceIndex
from spendsift.linalg.sharded import Block, LabelledVectors, ShardedMatrix
from spendsift.linalg.sparse import SparseRows, SplitRows, gather
from spendsift.models.lbfgs import Lbfgs

logger = logging.getLogger(__name__)

# Approximate fraction of rows near the margin, the only rows that add curvature. Affects convergence speed only.
_MARGIN_SHARE = 0.15

_WARM_START_RATIO = 8
_MIN_WARM_START_BLOCKS = 12

# Minimum multiplications per candidate for batching the kernel matrix products of candidates with the same gamma.
# Smaller products gain nothing, and BLAS rounds them differently, so a candidate's result would depend on the grid.
_MIN_SHARED_PRODUCT = 2**20


@dataclass(frozen=True)
class SvmSettings:
    """SVM hyperparameters.

    ``kernel`` is 'linear' or 'rbf'. ``gamma`` is a number, or 'scale' for 1 / (features * variance).
    With ``balanced``, the positive and negative rows of each classifier have the same total cost.
    ``landmarks`` is the number of rows used to approximate the RBF kernel.
    """

    kernel: str = "rbf"
    c: float = 1.0
    gamma: str = "scale"
    balanced: bool = True
    landmarks: int = 1_024

    def __post_init__(self) -> None:
        if self.kernel not in ("linear", "rbf") or self.c <= 0 or self.landmarks < 1:
            raise ValueError(
                f"Expected a 'linear' or 'rbf' kernel, a positive C and some landmarks: {self}"
            )


@dataclass(frozen=True)
class SolverPrecision:
    """Solver accuracy settings. The hinge loss is smoothed over a margin interval of width ``smoothing``.

    A candidate has converged once no classifier achieves a relative improvement of ``tolerance`` over five passes.
    """

    smoothing: float
    tolerance: float
    max_passes: int = 2_000


# Predictions stabilise long before the objective converges.
PREDICTION_PRECISION = SolverPrecision(smoothing=0.4, tolerance=2e-2)
WEIGHTS_PRECISION = SolverPrecision(smoothing=0.1, tolerance=3e-3)


@dataclass(frozen=True)
class SvmModel:
    """Fitted SVMs: each candidate's gamma (``None`` if linear) and coefficient matrix, with one column per class.

    The coefficients apply to a row's features, or to its kernel values against the landmarks. The last
    row of each matrix holds the intercepts.
    """

    gammas: list[float | None]
    coefficients: list[np.ndarray]
    landmarks: SparseRows | None

    @cached_property
    def _landmark_index(self) -> DistanceIndex:
        return DistanceIndex(self.landmarks, np.float32)

    @cached_property
    def _by_gamma(self) -> dict[float, tuple[list[int], np.ndarray]]:
        """RBF candidate indices and their horizontally stacked coefficients, keyed by gamma."""
        groups = {
            gamma: self._candidates_of(gamma)
            for gamma in self.gammas
            if gamma is not None
        }
        return {
            gamma: (group, np.hstack([self.coefficients[i] for i in group]))
            for gamma, group in groups.items()
        }

    def _candidates_of(self, gamma: float | None) -> list[int]:
        return [
            candidate
            for candidate, candidate_gamma in enumerate(self.gammas)
            if candidate_gamma == gamma
        ]

    def scores(
        self, vectors: SparseRows
    ) -> Iterator[tuple[list[int], slice, SplitRows | np.ndarray, np.ndarray]]:
        """Yield batches of (candidate indices, row slice, inputs, horizontally stacked class scores)."""

        def score_batch(
            group: list[int],
            weights: np.ndarray,
            rows: slice,
            inputs: SplitRows | np.ndarray,
        ) -> tuple:
            products = inputs @ weights[:-1]
            return group, rows, inputs, np.add(products, weights[-1], out=products)

        if linear := self._candidates_of(None):
            inputs = SplitRows(vectors, len(self.coefficients[linear[0]]) - 1)
            yield from (
                score_batch([i], self.coefficients[i], slice(0, len(vectors)), inputs)
                for i in linear
            )
        if self._by_gamma:
            for rows, sq_dist, _ in self._landmark_index.squared_distances(vectors):
                for (group, weights), kernel in zip(
                    self._by_gamma.values(), gaussian_kernels(sq_dist, self._by_gamma)
                ):
                    if kernel.size * weights.shape[1] >= _MIN_SHARED_PRODUCT * len(
                        group
                    ):
                        yield score_batch(group, weights, rows, kernel)
                    else:
                        yield from (
                            score_batch([i], self.coefficients[i], rows, kernel)
                            for i in group
                        )

    def predict(self, vectors: SparseRows) -> np.ndarray:
        """Return the highest-scoring class for each row and candidate."""
        predictions = np.zeros((len(vectors), len(self.gammas)), np.int32)
        for group, rows, _, scores in self.scores(vectors):
            for candidate, candidate_scores in zip(
                group, np.hsplit(scores, len(group))
            ):
                predictions[rows, candidate] = candidate_scores.argmax(axis=1)
        return predictions


def row_costs(settings: SvmSettings, class_sizes: Sequence[int]) -> np.ndarray:
    """Return signed sample costs with shape (classes, classifiers), negative for a classifier's negative classes."""
    positive_counts = np.asarray(class_sizes, float)
    binary_counts = np.maximum(
        [positive_counts, positive_counts.sum() - positive_counts], 1
    )
    positive_weight, negative_weight = (
        positive_counts.sum() / (2 * binary_counts) if settings.balanced else (1, 1)
    )
    return settings.c * np.where(
        np.eye(len(positive_counts), dtype=bool), positive_weight, -negative_weight
    )


def fit_svms(
    vectors: LabelledVectors,
    candidates: Sequence[SvmSettings],
    precision: SolverPrecision = PREDICTION_PRECISION,
) -> SvmModel:
    """Train all candidates in shared passes over the data.

    Each candidate stops once it converges and gives the same result as if trained alone. Logs a warning
    for any candidate that has not converged after ``precision.max_passes``.
    """
    landmark_counts = {
        settings.landmarks for settings in candidates if settings.kernel == "rbf"
    }
    if len(landmark_counts) > 1:
        raise ValueError(
            "Machines that are trained together must agree on the number of landmarks."
        )
    with ShardedMatrix.pack(vectors) as matrix:
        totals = _ColumnTotals.of(matrix)
        landmarks = matrix.sample(*landmark_counts) if landmark_counts else None
        gammas = [totals.gamma_for(settings) for settings in candidates]
        maps = {
            gamma: compute_nystroem_basis(landmarks, gamma)
            for gamma in set(gammas) - {None}
        }

        def solve(
            subset: ShardedMatrix, indices: Sequence[int]
        ) -> list[_CandidateSolver]:
            stats = totals.scaled(subset.block_count / matrix.block_count)
            states = {
                i: _CandidateSolver.start(
                    candidates[i], gammas[i], stats, maps, precision
                )
                for i in indices
            }
            rbf_indices = [i for i in indices if gammas[i] is not None]
            blocks = subset.block_count // _WARM_START_RATIO
            if rbf_indices and blocks >= _MIN_WARM_START_BLOCKS:
                with subset.head(blocks) as head:
                    for i, warm_start in zip(rbf_indices, solve(head, rbf_indices)):
                        states[i].solver.start_from(warm_start.solver)
            return _fit_until_converged(
                subset, list(states.values()), landmarks, precision
            )

        final_states = solve(matrix, range(len(candidates)))
    for settings, state in zip(candidates, final_states):
        if not state.solver.converged:
            logger.warning(
                "%s has not converged after %d passes", settings, precision.max_passes
            )
    return SvmModel(
        gammas,
        [state.coefficients(state.solver.best) for state in final_states],
        landmarks,
    )


def _fit_until_converged(
    matrix: ShardedMatrix,
    states: list[_CandidateSolver],
    landmarks: SparseRows | None,
    precision: SolverPrecision,
) -> list[_CandidateSolver]:
    """Run full passes over ``matrix`` until every candidate converges or ``precision.max_passes`` is reached."""
    active = states
    for _ in range(precision.max_passes):
        trial_coefficients = [
            state.coefficients(state.solver.trial) for state in active
        ]
        model = SvmModel(
            [state.gamma for state in active], trial_coefficients, landmarks
        )
        results = hinge_losses(
            matrix, model, [state.costs for state in active], precision.smoothing
        )
        for state, (loss, gradient) in zip(active, results):
            state.step(loss, gradient)
        if not (active := [state for state in active if not state.solver.converged]):
            break
    return states


def hinge_losses(
    matrix: ShardedMatrix,
    model: SvmModel,
    costs: Sequence[np.ndarray],
    smoothing: float,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sum each candidate's per-classifier hinge losses and gradients in one pass, given its :func:`row_costs`."""
    sums = matrix.total(partial(_block_losses, model, costs, smoothing))
    return [
        (loss, gradient.T.copy())
        for loss, gradient in zip(sums[: len(costs)], sums[len(costs) :])
    ]


@dataclass(frozen=True)
class _CandidateSolver:
    """Optimisation state for one candidate, with one binary classifier per column.

    The solver works on features centred on ``means``, which decouples the intercept from the weights.
    For the RBF kernel, ``basis`` maps kernel values to those features.
    """

    gamma: float | None
    costs: np.ndarray
    basis: np.ndarray | None
    means: np.ndarray
    solver: Lbfgs

    @classmethod
    def start(
        cls,
        settings: SvmSettings,
        gamma: float | None,
        totals: _ColumnTotals,
        kernel_maps: dict,
        precision: SolverPrecision,
    ) -> _CandidateSolver:
        """Create a solver with all weights initialised to zero."""
        costs = row_costs(settings, totals.class_sizes)
        total_cost = totals.class_sizes @ abs(costs)
        if gamma is None:
            cost_fractions = abs(costs) / total_cost
            basis = None
            means = totals.sums @ cost_fractions
            mean_squares = totals.squares @ cost_fractions
        else:
            basis, means, mean_squares = kernel_maps[gamma]
        curvature = np.vstack(
            [
                1 / _MARGIN_SHARE + total_cost * (mean_squares - means**2).clip(0),
                total_cost,
            ]
        )
        return cls(gamma, costs, basis, means, Lbfgs(curvature, precision.tolerance))

    def coefficients(self, solution: np.ndarray) -> np.ndarray:
        """Convert a solver solution to the coefficients that tasks use for scoring."""
        weights = solution[:-1]
        intercepts = solution[-1] - (self.means * weights).sum(axis=0)
        if self.basis is None:
            return np.vstack([weights, intercepts])
        return np.vstack([self.basis @ weights, intercepts], dtype=np.float32)

    def step(self, loss: np.ndarray, gradient: np.ndarray) -> None:
        """Add the L2 penalty to the loss and gradient from one pass, then take a solver step."""
        weights = self.solver.trial[:-1]
        weight_gradient = (
            gradient[:-1] if self.basis is None else self.basis.T @ gradient[:-1]
        )
        weight_gradient = weight_gradient - self.means * gradient[-1] + weights
        self.solver.step(
            loss + (weights**2).sum(axis=0) / 2,
            np.vstack([weight_gradient, gradient[-1]]),
        )


@dataclass(frozen=True)
class _ColumnTotals:
    """Per-class feature sums and sums of squares, each with shape (features, classes)."""

    class_sizes: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, matrix: ShardedMatrix) -> _ColumnTotals:
        """Compute the totals for ``matrix`` in one pass."""
        sums, squares = matrix.total(
            partial(_sum_columns, matrix.width, len(matrix.classes))
        )
        return cls(np.array(matrix.class_sizes), sums, squares)

    def scaled(self, share: float) -> _ColumnTotals:
        """Return the expected totals for a random sample with sampling fraction ``share``."""
        return _ColumnTotals(
            self.class_sizes * share, self.sums * share, self.squares * share
        )

    def gamma_for(self, settings: SvmSettings) -> float | None:
        """Resolve a candidate's gamma to a number, or ``None`` for a linear kernel."""
        if settings.kernel == "linear":
            return None
        if settings.gamma != "scale":
            return float(settings.gamma)
        width = len(self.sums)
        num_elements = width * self.class_sizes.sum()
        variance = (
            self.squares.sum() / num_elements - (self.sums.sum() / num_elements) ** 2
        )
        return float(1 / (width * variance)) if variance > 0 else 1.0


def _sum_columns(width: int, classes: int, block: Block) -> list[np.ndarray]:
    bins = (
        block.vectors.slots.astype(np.int64) * classes
        + block.labels[block.vectors.owners]
    )
    power_sums = (
        np.bincount(bins, block.vectors.weights**power, width * classes)
        for power in (1, 2)
    )
    return [sums.reshape(width, classes) for sums in power_sums]


def _block_losses(
    model: SvmModel, costs: Sequence[np.ndarray], smoothing: float, block: Block
) -> list[np.ndarray]:
    num_classes = len(costs[0])
    losses = [np.zeros(num_classes) for _ in costs]
    # Store one gradient row per classifier to match the layout of the matrix products.
    gradients = [np.zeros(weights.T.shape) for weights in model.coefficients]
    for group, rows, inputs, scores in model.scores(block.vectors):
        group_costs = np.hstack([costs[i] for i in group], dtype=float)
        row_losses, grads = _hinge(scores, group_costs, block.labels[rows], smoothing)
        loss = row_losses.sum(axis=0)
        intercept_grads = grads.sum(axis=0)
        weight_grads = _weighted_sums(inputs, grads)
        for position, candidate in enumerate(group):
            candidate_slice = slice(
                position * num_classes, (position + 1) * num_classes
            )
            losses[candidate] += loss[candidate_slice]
            gradients[candidate][:, :-1] += weight_grads[candidate_slice]
            gradients[candidate][:, -1] += intercept_grads[candidate_slice]
    return losses + gradients


def _weighted_sums(inputs: SplitRows | np.ndarray, grads: np.ndarray) -> np.ndarray:
    """Sum the input rows weighted by their score gradients, returning one row per classifier."""
    return (
        inputs.weighted_sums(grads).T
        if isinstance(inputs, SplitRows)
        else grads.T.astype(inputs.dtype) @ inputs
    )


def _hinge(
    scores: np.ndarray, costs: np.ndarray, labels: np.ndarray, smoothing: float
) -> tuple[np.ndarray, ...]:
    """Return the hinge loss and its derivative for each score, weighted by the ``costs`` of the row's class."""
    margin_violation = gather(-np.sign(costs), labels)
    margin_violation *= scores
    margin_violation += 1
    if smoothing:
        hinge_slope = margin_violation / smoothing
        hinge_slope += 0.5
        hinge_slope.clip(0, 1, out=hinge_slope)
    else:
        hinge_slope = (margin_violation > 0).astype(float)
    grads = gather(-costs, labels)
    grads *= hinge_slope
    losses = np.subtract(1, hinge_slope, out=hinge_slope)
    losses *= smoothing / 2
    losses += margin_violation
    losses *= np.abs(grads, out=margin_violation)
    return losses, grads
