"""The arithmetic of a ReLU network on one batch. Each layer is a matrix whose last row is its bias."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

Network = list[np.ndarray]

_MOMENTUM = 0.9
_SQUARE_MOMENTUM = 0.999
_EPSILON = 1e-8

# The penalty shrinks the weights of units that never fire down to subnormal numbers, which slow all arithmetic on
# them. Far above those, at this size, a weight is already lost in the rounding of the sums that it enters.
_NEGLIGIBLE_WEIGHT = 1e-15

# Weights that are updated at a time, few enough to stay in the processor's cache with their gradients and moments.
_WEIGHTS_AT_A_TIME = 36_000


def new_network(sizes: Sequence[int], seed: int) -> Network:
    """Layers between ``sizes`` units, with Glorot's uniform starting weights."""
    random = np.random.default_rng(seed)
    return [
        (
            random.uniform(-1, 1, (inputs + 1, outputs))
            * math.sqrt(6 / (inputs + outputs))
        ).astype(np.float32)
        for inputs, outputs in pairwise(sizes)
    ]


def activations(network: Network, coordinates: np.ndarray) -> list[np.ndarray]:
    """The input of each layer and, last, the class scores. Spare coordinates are ignored."""
    values = [coordinates[:, : len(network[0]) - 1]]
    for layer in network:
        output = values[-1] @ layer[:-1]
        output += layer[-1]
        # NumPy compares with a row of zeros several times faster than with a single one.
        values.append(
            output
            if layer is network[-1]
            else np.maximum(output, np.zeros_like(layer[-1]), out=output)
        )
    return values


def classify(network: Network, coordinates: np.ndarray) -> np.ndarray:
    """The class with the highest score for each row."""
    return activations(network, coordinates)[-1].argmax(axis=1)


def loss_and_gradients(
    network: Network, coordinates: np.ndarray, labels: np.ndarray, alpha: float
) -> tuple[float, Network]:
    """The batch's summed cross-entropy, and the gradient of its mean with an L2 penalty of ``alpha``."""
    *inputs, scores = activations(network, coordinates)
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    own = np.arange(len(labels)), labels
    error = np.exp(scores)
    error[own] -= 1
    error /= len(labels)

    gradients = []
    for layer, values in zip(reversed(network), reversed(inputs)):
        gradients.append(gradient := np.empty_like(layer))
        error.sum(axis=0, out=gradient[-1])
        np.matmul(values.T, error, out=gradient[:-1])
        for slopes, weights in _in_pieces(gradient[:-1], layer[:-1]):
            slopes += alpha / len(labels) * weights
        if layer is not network[0]:
            error = error @ layer[:-1].T
            error *= values > 0
    return -float(scores[own].sum()), gradients[::-1]


def _in_pieces(*matrices: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Views of the same few rows of each matrix, run after run."""
    height, width = matrices[0].shape
    step = max(_WEIGHTS_AT_A_TIME // width, 1)
    return (
        [matrix[top : top + step] for matrix in matrices]
        for top in range(0, height, step)
    )


class Adam:
    """The Adam update (Kingma and Ba, 2015), applied in place to a copy of a network without negligible weights."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = [
            np.where(abs(layer) < _NEGLIGIBLE_WEIGHT, 0, layer) for layer in network
        ]
        self._learning_rate = learning_rate
        self._moments = [
            (np.zeros_like(layer), np.zeros_like(layer)) for layer in network
        ]
        self._steps = 0

    def step(self, gradients: Network) -> None:
        """Move the weights against one batch's gradients, which are overwritten."""
        self._steps += 1
        rate = (
            self._learning_rate
            * math.sqrt(1 - _SQUARE_MOMENTUM**self._steps)
            / (1 - _MOMENTUM**self._steps)
        )
        for layer, gradient, moments in zip(self.network, gradients, self._moments):
            for weights, slopes, mean, square in _in_pieces(layer, gradient, *moments):
                change = slopes - mean
                mean += np.multiply(change, 1 - _MOMENTUM, out=change)
                np.subtract(np.square(slopes, out=slopes), square, out=slopes)
                square += np.multiply(slopes, 1 - _SQUARE_MOMENTUM, out=slopes)
                spread = np.add(np.sqrt(square, out=slopes), _EPSILON, out=slopes)
                weights -= np.divide(
                    np.multiply(mean, rate, out=change), spread, out=change
                )
