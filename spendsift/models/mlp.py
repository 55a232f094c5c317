"""Multilayer perceptrons on truncated SVD features, trained in parallel with early stopping.

In each epoch, every block of rows runs Adam from the same weights and Spark averages the results (local
SGD; Stich, 2019). Adam's moments are reset after each averaging round, and block momentum compensates
for the progress lost to averaging (Chen and Huo, 2016). Spark ML's multilayer perceptron is unsuitable
because it lacks ReLU activations, regularisation and validation-based early stopping.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np

from spendsift.features.svd import fit_projection
from spendsift.linalg.sharded import BLOCK_ROWS, Block, LabelledVectors, ShardedMatrix
from spendsift.linalg.sparse import SparseRows
from spendsift.models.network import (
    Adam,
    Network,
    classify,
    loss_and_gradients,
    init_network,
)
from spendsift.operators.splitting import with_held_out
from spendsift.tasks import broadcasting

VALIDATION_FRACTION = 0.1
MAX_EPOCHS = 300

# Stop after this many consecutive epochs that fail to improve the best validation accuracy by MIN_IMPROVEMENT.
PATIENCE = 10
MIN_IMPROVEMENT = 1e-4

_CANDIDATES_PER_PASS = 16

# Progress per epoch depends on the steps per replica, so beyond this many replicas, give each more rows instead.
_TARGET_REPLICAS = 24
_MAX_ROWS_PER_AVERAGE = 65_536

# A single grid search trains enough networks to saturate the cores, so concurrent searches run one at a time.
_grid_training_lock = threading.Lock()


@dataclass(frozen=True)
class MlpSettings:
    """MLP hyperparameters: maximum SVD components, hidden layer sizes, L2 penalty and optimiser settings.

    Adam uses ``learning_rate`` on mini-batches of ``batch_rows``. Replicas are averaged after about
    ``rows_per_average`` rows each, then extrapolated by ``momentum`` times the change since the previous average.
    On large tables each replica processes more rows; see :func:`rows_per_replica`.
    """

    components: int = 400
    layers: tuple[int, ...] = (256, 128)
    alpha: float = 1e-4
    learning_rate: float = 1e-3
    batch_rows: int = 256
    rows_per_average: int = BLOCK_ROWS
    momentum: float = 0.75


@dataclass(frozen=True)
class EpochMetrics:
    """Mean training cross-entropy during an epoch and validation accuracy after it."""

    train_loss: float
    validation_accuracy: float


@dataclass(frozen=True)
class MlpModel:
    """Each candidate's best network and learning curve, with shared SVD ``directions`` over the ``columns`` slots."""

    columns: np.ndarray
    directions: np.ndarray
    class_codes: np.ndarray
    networks: list[Network]
    curves: list[list[EpochMetrics]]

    def predict(self, vectors: SparseRows) -> np.ndarray:
        """Return the highest-scoring class for each row and candidate."""
        features = vectors.on_columns(self.columns) @ self.directions
        return self.class_codes[
            np.column_stack([classify(network, features) for network in self.networks])
        ]


class EarlyStopping:
    """Tracks the learning curve and the best network so far to decide when to stop training."""

    def __init__(self) -> None:
        self.curve: list[EpochMetrics] = []
        self.best: Network = []
        self._stale = 0

    def record(self, metrics: EpochMetrics, network: Network) -> None:
        """Record an epoch's metrics and keep the network if it is the best so far."""
        best_accuracy = max(
            (previous.validation_accuracy for previous in self.curve), default=-math.inf
        )
        self._stale = (
            0
            if metrics.validation_accuracy >= best_accuracy + MIN_IMPROVEMENT
            else self._stale + 1
        )
        if metrics.validation_accuracy > best_accuracy:
            self.best = network
        self.curve.append(metrics)

    @property
    def finished(self) -> bool:
        """Whether the ``PATIENCE`` or ``MAX_EPOCHS`` limit has been reached."""
        return self._stale >= PATIENCE or len(self.curve) >= MAX_EPOCHS

    @property
    def may_finish_next(self) -> bool:
        """Whether one more epoch without improvement would stop training."""
        return self._stale + 1 >= PATIENCE or len(self.curve) + 1 >= MAX_EPOCHS


class _TrainingRun:
    """Training state for one candidate: its current weights and the loss of the epoch awaiting validation."""

    def __init__(self, settings: MlpSettings, network: Network):
        self.settings, self.network = settings, network
        self.stopping = EarlyStopping()
        self.unvalidated_loss: float | None = None
        self.epochs = 0
        self._last_average = network

    def advance(self, average: Network, loss: float) -> None:
        """Complete an epoch by applying block momentum to the averaged weights."""
        self.network = [
            new + self.settings.momentum * (new - old)
            for new, old in zip(average, self._last_average)
        ]
        self._last_average, self.unvalidated_loss = average, loss
        self.epochs += 1


@dataclass(frozen=True)
class _TrainingTask:
    """Per-block work for one candidate: validate ``network``, then train it for an epoch if ``trains`` is set."""

    settings: MlpSettings
    network: Network
    trains: bool
    seed: list[int]


def rows_per_replica(n_rows: int, settings: MlpSettings) -> int:
    """Return the number of rows each replica processes per epoch: ``rows_per_average``, or more on large tables."""
    return max(
        settings.rows_per_average,
        min(math.ceil(n_rows / _TARGET_REPLICAS), _MAX_ROWS_PER_AVERAGE),
    )


def fit_mlps(vectors: LabelledVectors, candidates: Sequence[MlpSettings]) -> MlpModel:
    """Train the candidates in shared passes, validating on a stratified ``VALIDATION_FRACTION`` of the rows."""
    if len({settings.rows_per_average for settings in candidates}) > 1:
        raise ValueError(
            "Networks that are trained together must agree on rows_per_average."
        )
    dataset = replace(
        vectors, rows=with_held_out(vectors.rows, VALIDATION_FRACTION, vectors.seed)
    )
    block_rows = rows_per_replica(sum(vectors.class_sizes.values()), candidates[0])
    with (
        _grid_training_lock if len(candidates) > 1 else nullcontext()
    ), ShardedMatrix.pack(dataset, block_rows) as matrix:
        n_components = max(settings.components for settings in candidates)
        directions = fit_projection(matrix, n_components).directions.astype(np.float32)

        def init_run(settings: MlpSettings) -> _TrainingRun:
            layer_sizes = (
                min(settings.components, directions.shape[1]),
                *settings.layers,
                len(matrix.classes),
            )
            return _TrainingRun(settings, init_network(layer_sizes, matrix.seed))

        runs = [init_run(settings) for settings in candidates]
        with broadcasting(matrix.spark, directions) as broadcast_directions:
            # Dense rows are much larger than sparse ones, so recompute them each epoch instead of caching them.
            inputs = matrix.with_vectors(lambda rows: rows @ broadcast_directions.value)
            while active := [run for run in runs if not run.stopping.finished]:
                _run_epoch(inputs, active[:_CANDIDATES_PER_PASS])
    networks = [run.stopping.best for run in runs]
    curves = [run.stopping.curve for run in runs]
    return MlpModel(
        matrix.columns, directions, np.array(matrix.classes), networks, curves
    )


def _run_epoch(inputs: ShardedMatrix, runs: list[_TrainingRun]) -> None:
    """Validate each run's last epoch and train the next in the same pass, unless validation could stop the run."""
    tasks = [
        _TrainingTask(
            run.settings,
            run.network,
            trains=run.unvalidated_loss is None or not run.stopping.may_finish_next,
            seed=[inputs.seed, run.epochs],
        )
        for run in runs
    ]
    totals = iter(inputs.total(partial(_train_block, tasks)))
    n_blocks, n_train, n_val = next(totals).tolist()
    for run, task in zip(runs, tasks):
        n_correct, loss = next(totals).tolist()
        if run.unvalidated_loss is not None:
            run.stopping.record(
                EpochMetrics(run.unvalidated_loss, n_correct / max(n_val, 1)),
                run.network,
            )
            run.unvalidated_loss = None
        if task.trains:
            average = [
                (layer / n_blocks).astype(np.float32)
                for layer in islice(totals, len(run.network))
            ]
            run.advance(average, loss / max(n_train, 1))


def _train_block(lessons: list[_TrainingTask], block: Block) -> list[np.ndarray]:
    """Return block and row counts, then each task's correct validation count, total loss and any trained layers."""
    inputs, labels = block.vectors, block.labels
    val_idx = np.flatnonzero(block.held_out)
    train_idx = np.flatnonzero(~block.held_out)
    results = [np.array([1, len(train_idx), len(val_idx)])]
    for task in lessons:
        metrics = np.array(
            [np.sum(classify(task.network, inputs[val_idx]) == labels[val_idx]), 0.0]
        )
        results.append(metrics)
        if task.trains:
            adam = Adam(task.network, task.settings.learning_rate)
            shuffled_idx = np.random.default_rng(task.seed).permutation(train_idx)
            for batch in filter(
                len,
                np.array_split(
                    shuffled_idx, len(train_idx) // task.settings.batch_rows + 1
                ),
            ):
                loss, gradients = loss_and_gradients(
                    adam.network, inputs[batch], labels[batch], task.settings.alpha
                )
                adam.step(gradients)
                metrics[1] += loss
            results += adam.network
    return results
