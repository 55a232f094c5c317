"""Tests for model training, tuning and comparison, evaluated on held-out data."""

import json
from dataclasses import replace

import numpy as np
import pytest
from spendsift.models.classifier import Classifier
from spendsift.models.families import FAMILIES, LINEAR_SVM
from spendsift.models.forest import ForestSettings
from spendsift.models.svm import SvmSettings
from spendsift.plans.scoring import score_bank_feed
from spendsift.plans.splitting import read_splits
from tests import brute_force
from tests.support import assert_same_rows, read_rows, collect_rows, transaction


def test_hyperparameter_grids_match_documented_sizes():
    sizes = {
        name: {grid: len(set(family.grids[grid])) for grid in family.grids}
        for name, family in FAMILIES.items()
    }
    assert sizes == {
        "random_forest": {"quick": 8, "default": 54},
        "svm": {"quick": 4, "default": 12},
        "mlp": {"quick": 1, "default": 8, "full": 135},
    }


def test_forest_fitted_in_grid_matches_standalone_fit(spark, data_dir):
    train_df, test_df = read_splits(spark, data_dir)
    settings = ForestSettings(trees=20, max_depth=3, min_leaf=5)
    grid = Classifier.fit(
        train_df, ForestSettings(10, 5, 1, "log2"), ForestSettings(30, 5, 5), settings
    )
    standalone = Classifier.fit(train_df.repartition(3), settings)
    grid_predictions_df = (
        grid.predict_each(test_df).where("candidate = 2").drop("candidate")
    )
    assert_same_rows(
        collect_rows(grid_predictions_df), collect_rows(standalone.predict(test_df))
    )
    assert standalone.model.counts.sum(axis=1).min() >= settings.min_leaf
    assert (
        standalone.model.counts[standalone.model.roots].sum(axis=1).tolist()
        == [train_df.count()] * settings.trees
    )


def test_sample_rows_limits_training_rows_per_tree(spark, data_dir):
    model = Classifier.fit(
        read_splits(spark, data_dir)[0], ForestSettings(trees=50, sample_rows=100)
    ).model
    sample_sizes = set(model.counts[model.roots].sum(axis=1).tolist())
    assert len(sample_sizes) == 2 and all(60 < size < 140 for size in sample_sizes)


def test_only_gaussian_kernel_learns_nonlinear_boundary(spark, make_tables):
    amounts = np.linspace(1, 100, 300).tolist()
    rows = [
        transaction(i, None, "middle" if 35 < x < 65 else "edge", x)
        for i, x in enumerate(amounts)
    ]
    train_df, test_df = read_splits(
        spark, make_tables(train_set=rows[::2], test_set=rows[1::2])
    )
    predictions = collect_rows(
        Classifier.fit(train_df, LINEAR_SVM, SvmSettings(c=10.0)).predict_each(test_df)
    )
    linear, gaussian = (
        group
        for _, group in sorted(brute_force.group_rows(predictions, "candidate").items())
    )
    assert brute_force.accuracy_and_f1(linear)[0] < 0.75
    assert brute_force.accuracy_and_f1(gaussian)[0] > 0.95


@pytest.mark.slow
def test_raw_feed_predictions_mostly_match_rule_labels(spark, larger_dir, out_dir):
    brute_force.check_scored_feed(
        collect_rows(score_bank_feed(spark, larger_dir, out_dir)), larger_dir
    )
    for row in read_rows(out_dir, "scored_rows"):
        assert (row["outcome"] == "set_aside") == any(
            flag for name, flag in row.items() if name.startswith("bad_")
        )
