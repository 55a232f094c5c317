"""Test updates to the stored ledger, including recovery from interrupted jobs."""

import os
import shutil
from datetime import date
from pathlib import Path

import pytest

from spendsift.plans.ledger import (
    denoise_labels,
    export_sorted_ledger,
    merge_into_ledger,
    open_ledger,
)
from spendsift.plans.ledger_sql import SORTED_LEDGER
from spendsift.schemas import FINANCE
from spendsift.sources import stored_table
from spendsift.sources.stored_table import StoredTable
from tests.odd_rows import bank_row
from tests.support import (
    Stopped,
    assert_matches_sql,
    read_report,
    read_rows,
    session_settings,
    stop_after,
    transaction,
)

OTHER_MONTH = date(2020, 1, 5)


@pytest.fixture
def small_dir(make_tables):
    return make_tables(
        ledger=[
            transaction(1, category="Travel"),
            transaction(2, "the gym", "Travel"),
            transaction(
                3, "the gym", "Travel", txn_date=OTHER_MONTH, source_name=FINANCE
            ),
            transaction(8, None, txn_date=OTHER_MONTH),
        ],
        bank_feed=[
            bank_row(1),
            bank_row(2, amount=11.0),
            bank_row(3, amount=11.0),
            bank_row(4, txn_date="5/6/2022"),
        ],
        finance_feed=[],
        category_map=[("shopping", "Shopping")],
        merchant_rules=[(1, "gym", "Health & Personal", 1)],
    )


def read_stored_labels(out_dir):
    return sorted(
        (row["txn_id"], row["category"]) for row in read_rows(out_dir, "stored_ledger")
    )


def list_partition_files(out_dir, month):
    return set(
        Path(out_dir, "stored_ledger.parquet", f"part={month}").glob("*.parquet")
    )


MERGED_LABELS = [
    (1, "Travel"),
    (2, "Travel"),
    (3, "Travel"),
    (8, "Shopping"),
    (9, "Shopping"),
    (10, "Shopping"),
]
UPDATED_LABELS = [
    (1, "Travel"),
    (2, "Health & Personal"),
    (3, "Travel"),
    (8, "Shopping"),
]


def test_merge_is_idempotent(spark, small_dir, out_dir):
    assert sorted(
        row.row_no for row in merge_into_ledger(spark, small_dir, out_dir).collect()
    ) == [2, 4]
    assert read_report(out_dir, "merge_counts") == [
        {"inserted": "2", "already_known": "1"}
    ]
    assert merge_into_ledger(spark, small_dir, out_dir).count() == 0
    assert read_stored_labels(out_dir) == MERGED_LABELS


@pytest.mark.parametrize("step", ["load_once", "append"])
def test_retrying_interrupted_merge_does_not_lose_or_duplicate_rows(
    spark, small_dir, out_dir, step
):
    with stop_after(StoredTable, step), pytest.raises(Stopped):
        merge_into_ledger(spark, small_dir, out_dir)
    merge_into_ledger(spark, small_dir, out_dir)
    assert read_stored_labels(out_dir) == MERGED_LABELS


def test_stale_temp_files_from_killed_merge_are_not_committed(
    spark, small_dir, out_dir
):
    open_ledger(spark, small_dir, out_dir)
    stale_task_dir = Path(
        out_dir, "stored_ledger.parquet/_temporary/0/task_1_0001_m_000000/part=202103"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        list_partition_files(out_dir, 202103).pop(),
        stale_task_dir / "part-00000-stale.parquet",
    )
    merge_into_ledger(spark, small_dir, out_dir)
    assert read_stored_labels(out_dir) == MERGED_LABELS


def test_relabelling_rewrites_only_changed_partitions(spark, small_dir, out_dir):
    denoise_labels(spark, small_dir, out_dir)
    assert read_stored_labels(out_dir) == UPDATED_LABELS
    assert read_report(out_dir, "relabel_counts") == [
        {"evaluated": "3", "matched": "1", "changed": "1"}
    ]

    files_before = list_partition_files(out_dir, 202103)
    denoise_labels(spark, small_dir, out_dir)
    assert read_report(out_dir, "relabel_counts")[0]["changed"] == "0"
    denoise_labels(spark, small_dir, out_dir, source=FINANCE)
    assert (3, "Health & Personal") in read_stored_labels(out_dir)
    assert list_partition_files(out_dir, 202103) == files_before


def test_partition_corrupted_during_overwrite_is_restored(spark, small_dir, out_dir):
    with stop_after(stored_table, "mark_complete", calls=2), pytest.raises(Stopped):
        denoise_labels(spark, small_dir, out_dir)
    for file in list_partition_files(out_dir, 202103):
        os.truncate(file, 0)
    denoise_labels(spark, small_dir, out_dir)
    assert read_stored_labels(out_dir) == UPDATED_LABELS


def test_multi_file_export_is_sorted_and_overwrites_previous_export(
    spark, data_dir, small_dir, out_dir
):
    export_sorted_ledger(spark, small_dir, out_dir)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported_df = export_sorted_ledger(spark, data_dir, out_dir)
    assert len(list(Path(out_dir, "ledger_csv").glob("*.csv"))) > 1
    assert_matches_sql(exported_df, SORTED_LEDGER, data_dir)
