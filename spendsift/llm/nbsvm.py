"""Naive Bayes support vector machines (Wang and Manning, 2012) for binary text classification.

Each binary n-gram feature is scaled by its log-count ratio between the two classes. A linear SVM with hinge loss
is fitted to the scaled features by dual coordinate descent (Hsieh et al., 2008). Probabilities are calibrated by
Platt scaling on out-of-fold margins.

Spark draws and featurizes a bounded sample, and scores the corpus. Coordinate descent is inherently sequential, so
it runs on the driver, over that sample only.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from spendsift.llm.batches import map_text_rows, map_texts
from spendsift.llm.ragged import RaggedArray
from spendsift.llm.sampling import Sample, SampleSize, draw_labelled_sample
from spendsift.tasks import broadcast

COLUMN_BITS = 22

_FOLDS = 4
_TOLERANCE = 0.05
_MAX_SWEEPS = 1_000

_log = logging.getLogger(__name__)

Featurizer = Callable[[pa.Array], RaggedArray]


@dataclass(frozen=True)
class NbsvmSettings:
    """NBSVM hyperparameters. ``cost`` is the SVM's C, which trades off hinge loss against L2 regularization.

    An n-gram is selected only if its frequency differs between classes by at least ``min_deviations`` standard
    errors. Otherwise, noise from the thousands of rare n-grams in a long text outweighs the few informative ones.
    """

    cost: float = 1.0
    min_deviations: float = 4.0
    sample_size: SampleSize = SampleSize()


@dataclass(frozen=True)
class _LinearModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: RaggedArray) -> np.ndarray:
        features, values = _scale_features(features, self.ratios)
        return (
            features.with_values(values * self.weights[features.values]).sums()
            + self.bias
        )


@dataclass(frozen=True)
class NbsvmClassifier:
    """A fitted SVM with its calibration parameters and a featurizer that maps texts to distinct feature indices."""

    featurize: Featurizer
    machine: _LinearModel
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        featurize: Featurizer,
        settings: NbsvmSettings,
    ) -> NbsvmClassifier:
        """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` of 0, 1 or null).

        With a single class, every text scores the smoothed class prior. With no labels, every text scores 0.5.
        """
        sample = draw_labelled_sample(docs, labels, settings.sample_size)
        if not set(sample.classes) <= {0, 1}:
            raise ValueError(f"Labels must be 0 or 1, not {sample.classes}.")
        features, class_indices, ranks = _featurize_sample(sample, featurize)
        is_positive = np.array(sample.classes, bool)[class_indices]
        folds = ranks % _FOLDS

        margins = np.zeros(len(features))
        for fold in range(_FOLDS):
            model = _train(
                features.take(folds != fold), is_positive[folds != fold], settings
            )
            margins[folds == fold] = model.margins(features.take(folds == fold))
        calibration = _platt_scaling(
            margins, is_positive, np.array(sample.weights)[class_indices]
        )
        return cls(featurize, _train(features, is_positive, settings), *calibration)

    def probability(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1 for each full text. Null texts are treated as empty."""
        featurize = self.featurize
        slope = self.slope
        intercept = self.intercept
        broadcast_model = broadcast(spark, self.machine)

        def classify_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    slope * broadcast_model.value.margins(featurize(texts)) + intercept
                )
            )

        return map_texts(spark, text, classify_texts, "double")


def _featurize_sample(
    sample: Sample, featurize: Featurizer
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Collect the feature indices, label and rank of each sampled text, in an order independent of partitioning."""

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(["rank", "label"]).append_column(
            "columns", featurize(batch["text"]).to_arrow()
        )

    featurized = map_text_rows(
        sample.rows, featurize_batch, "rank int, label int, columns array<int>"
    )
    table = featurized.toArrow().sort_by(
        [("rank", "ascending"), ("label", "ascending")]
    )
    return (
        RaggedArray.of_lists(table["columns"]),
        table["label"].to_numpy(),
        table["rank"].to_numpy(),
    )


def log_count_ratios(
    features: RaggedArray, is_positive: np.ndarray, min_deviations: float
) -> np.ndarray:
    """Return each feature's log ratio of smoothed positive to negative document frequency, or 0 if not significant."""
    class_sizes = np.array([[is_positive.sum()], [(~is_positive).sum()]])
    counts = np.zeros((2, 2**COLUMN_BITS), np.int32)
    for indices, label in zip(features.rows(), is_positive):
        counts[0 if label else 1][indices] += 1
    observed = np.flatnonzero(counts.any(axis=0)) if class_sizes.all() else []
    counts = counts[:, observed]
    ratios = np.zeros(2**COLUMN_BITS, np.float32)
    rates = (counts + 1) / (class_sizes + 2)
    pooled_rate = (counts.sum(axis=0) + 1) / (class_sizes.sum() + 2)
    variance = pooled_rate * (1 - pooled_rate) * (1 / (class_sizes + 2)).sum()
    ratios[observed] = np.log(rates[0] / rates[1]) * (
        (rates[0] - rates[1]) ** 2 >= min_deviations**2 * variance
    )
    return ratios


def dual_coordinate_descent(
    features: RaggedArray, values: np.ndarray, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus ``cost`` times the total hinge loss."""
    rows = list(
        zip(features.rows(), features.with_values(values).rows(), signs.tolist())
    )
    hessian_diag = features.with_values(values**2).sums() + 1
    weights = np.zeros(2**COLUMN_BITS)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_SWEEPS):
        gradients = (
            signs
            * (features.with_values(values * weights[features.values]).sums() + bias)
            - 1
        )
        is_active = np.where(gradients < 0, duals < cost, duals > 0)
        if not (is_active & (np.abs(gradients) > _TOLERANCE)).any():
            return weights, bias
        for row in rng.permutation(np.flatnonzero(is_active)).tolist():
            indices, row_values, sign = rows[row]
            gradient = sign * (weights[indices] @ row_values + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices] += sign * step * row_values
                bias += sign * step
    _log.warning(
        "The classifier has not converged after %d sweeps; a lower cost would help.",
        _MAX_SWEEPS,
    )
    return weights, bias


def _scale_features(
    features: RaggedArray, ratios: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the features with nonzero ratios, and those ratios scaled so that each row's L2 norm is at most 1."""
    features = features.where((ratios != 0)[features.values])
    values = ratios[features.values].astype(float)
    return features, values / np.repeat(
        np.sqrt(features.with_values(values**2).sums() + 1), features.lengths
    )


def _train(
    features: RaggedArray, is_positive: np.ndarray, settings: NbsvmSettings
) -> _LinearModel:
    ratios = log_count_ratios(features, is_positive, settings.min_deviations)
    weights, bias = dual_coordinate_descent(
        *_scale_features(features, ratios),
        np.where(is_positive, 1.0, -1.0),
        settings.cost,
    )
    return _LinearModel(ratios, weights.astype(np.float32), bias)


def _platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression on the margins with Platt's smoothed targets, and return its slope and intercept."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    if is_positive.all() or not is_positive.any():
        return 0.0, float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1)))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (sample_weights * probs * (1 - probs))[:, None]
        ) + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (sample_weights * (probs - targets))
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
