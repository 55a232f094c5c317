"""Test dataset construction, train/test splits and cross-validation folds."""

from collections import Counter

import pytest

from spendsift.operators.splitting import with_folds, with_split
from spendsift.plans.cleaning_sql import MERGED_ROWS, ROW_OUTCOMES
from spendsift.plans.splitting import stratified_folds, stratified_split
from spendsift.workspace import local_frame
from tests.brute_force import check_folds, check_split
from tests.support import assert_same_rows, read_rows, collect_rows


def make_labelled_df(spark, **class_sizes):
    labels = [name for name, size in class_sizes.items() for _ in range(size)]
    return local_frame(spark, enumerate(labels), "txn_id bigint, category string")


def get_test_split_ids(df):
    return {row["txn_id"] for row in collect_rows(df) if row["split"] == "test"}


def test_stratified_split_has_exact_class_counts(spark, data_dir, out_dir):
    check_split(
        collect_rows(stratified_split(spark, data_dir, out_dir, test_size=0.1)),
        parts=10,
    )
    assert_same_rows(
        read_rows(out_dir, "train_set") + read_rows(out_dir, "test_set"),
        read_rows(data_dir, "ledger"),
    )


def test_split_depends_on_seed_not_partitioning(spark):
    df = make_labelled_df(spark, huge=20_000, small=7, pair=2)
    test_ids = get_test_split_ids(with_split(df))
    assert len(test_ids) == 4_002
    assert test_ids == get_test_split_ids(with_split(df.repartition(5)))
    assert 600 < len(test_ids & get_test_split_ids(with_split(df, seed=7))) < 1_000
    assert all(
        900 < count < 1_100
        for count in Counter(i // 5_000 for i in test_ids if i < 20_000).values()
    )


def test_single_row_class_falls_back_to_unstratified_split(spark, caplog):
    assert (
        len(
            get_test_split_ids(with_split(make_labelled_df(spark, common=10, lonely=1)))
        )
        == 3
    )
    assert "lonely" in caplog.text


def test_folds_preserve_class_distribution(spark, data_dir):
    check_folds(collect_rows(stratified_folds(spark, data_dir)))


def test_folds_stay_balanced_with_classes_smaller_than_fold_count(spark):
    check_folds(
        collect_rows(
            with_folds(make_labelled_df(spark, a=1, b=1, c=2, d=3, e=5_001), folds=5)
        ),
        folds=5,
    )


def test_rejects_invalid_test_size_and_fold_count(spark):
    with pytest.raises(ValueError, match="test_size"):
        with_split(make_labelled_df(spark, a=4), test_size=1.0)
    with pytest.raises(ValueError, match="folds"):
        with_folds(make_labelled_df(spark, a=4), folds=1)
