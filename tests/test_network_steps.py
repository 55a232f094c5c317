"""Tests for the network training step: numerical correctness, in-place updates and no subnormal weights."""

import math
import tracemalloc

import numpy as np

from spendsift.models.network import Adam, loss_and_gradients, init_network


def test_adam_matches_reference_implementation_exactly():
    rng = np.random.default_rng(0)
    network = init_network([400, 256], seed=0)
    adam, [weights] = Adam(network, 1e-3), network
    first_moment = second_moment = np.zeros_like(weights)
    for step in range(1, 5):
        gradient = rng.normal(size=weights.shape).astype(np.float32)
        first_moment = first_moment + (1 - 0.9) * (gradient - first_moment)
        second_moment = second_moment + (1 - 0.999) * (
            gradient * gradient - second_moment
        )
        step_size = 1e-3 * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        weights = weights - step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        adam.step([gradient])
    np.testing.assert_array_equal(adam.network[0], weights)


def test_step_allocates_no_layer_sized_array_except_gradient():
    rng = np.random.default_rng(0)
    adam = Adam(init_network([1_000, 500, 3], seed=0), 1e-3)
    inputs = rng.normal(size=(16, 1_000)).astype(np.float32)
    labels = rng.integers(3, size=16)
    tracemalloc.start()
    adam.step(loss_and_gradients(adam.network, inputs, labels, 1e-4)[1])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * adam.network[0].nbytes


def test_dead_unit_weights_decay_to_zero_without_subnormals():
    rng, network = np.random.default_rng(0), init_network([4, 3, 2], seed=0)
    inputs = rng.normal(size=(16, 4)).astype(np.float32)
    labels = rng.integers(2, size=16)
    network[0][-1, 0] = -100
    for _ in range(12):
        adam = Adam(network, 1e-2)
        for _ in range(230):
            adam.step(loss_and_gradients(adam.network, inputs, labels, 1e-4)[1])
        network = adam.network
        assert all(
            abs(layer[layer != 0]).min() >= np.finfo(np.float32).tiny
            for layer in network
        )
    assert not network[0][:-1, 0].any() and not network[1][0].any()
    assert network[0][:, 1:].all() and network[1][1:].all()
