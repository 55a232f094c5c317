"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from spendsift.models.classifier import Classifier
from spendsift.operators.rules import Rulebook
from spendsift.plans.cleaning_sql import MERGED_ROWS
from spendsift.schemas import BANK, FINANCE
from spendsift.sources.tables import read_table
from spendsift.streaming import ingestion, monitoring, results_sql, scoring
from tests.brute_force import upload_status, uploaded_records
from tests.odd_rows import bank_row, finance_row
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_rows,
    write_inbox,
)

EXPECTED_SQL_BY_STREAM = {
    ingestion.stream_clean_bank_feed: results_sql.VALID_BANK_ROWS,
    ingestion.stream_merge_feeds: MERGED_ROWS,
    monitoring.stream_category_summary: results_sql.MONTHLY_COUNTS,
    monitoring.stream_feed_quality: results_sql.WEEKLY_QUALITY,
    monitoring.stream_rule_coverage: results_sql.DAILY_COVERAGE,
    scoring.stream_model_metrics: results_sql.CURRENT_RUN_SCORES,
}


@contextmanager
def stopped_before_commit(batch_to_stop):
    """Fail a stream after a micro-batch is written but before it is committed, so that a restart replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == batch_to_stop:
                raise Stopped

        return original_foreach_batch(writer, write_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        yield


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_STREAM)
def test_stream_matches_batch_result_after_replay(spark, data_dir, out_dir, job):
    for batch_id in (0, 1):
        with stopped_before_commit(batch_id):
            job(spark, data_dir, out_dir, files_per_batch=1)
    assert_matches_sql(
        job(spark, data_dir, out_dir, files_per_batch=1),
        EXPECTED_SQL_BY_STREAM[job],
        data_dir,
    )


def test_stream_supports_rules_over_broadcast_limit(
    spark, data_dir, out_dir, monkeypatch
):
    join_rulebook = Rulebook(
        read_table(spark, data_dir, "merchant_rules"), max_broadcast=0
    )
    monkeypatch.setattr(monitoring, "read_rulebook", lambda *_: join_rulebook)
    assert_matches_sql(
        monitoring.stream_rule_coverage(spark, data_dir, out_dir),
        results_sql.DAILY_COVERAGE,
        data_dir,
    )


def test_rejected_rows_are_quarantined(spark, make_tables, out_dir):
    data_dir = make_tables(
        bank_feed=[bank_row(1), bank_row(2, txn_date="soon")],
        category_map=[],
        merchant_rules=[],
    )
    assert [
        row.row_no
        for row in ingestion.stream_clean_bank_feed(spark, data_dir, out_dir).collect()
    ] == [1]
    [rejected] = read_rows(out_dir, "quarantine")
    assert rejected["bad_date"] and rejected["raw_cells"]["txn_date"] == "soon"


def test_late_duplicate_with_lower_row_no_replaces_stored_row(
    spark, make_tables, out_dir
):
    initial_rows = [
        bank_row(5, user_id=None, account_name=None),
        bank_row(6),
        bank_row(7, amount=2.0),
    ]
    data_dir = make_tables(
        bank_feed=initial_rows, finance_feed=[], category_map=[], merchant_rules=[]
    )
    ingestion.stream_merge_feeds(spark, data_dir, out_dir)
    late_rows = [bank_row(2), bank_row(8, amount=2.0), bank_row(9, amount=3.0)]
    make_tables(bank_feed=late_rows, finance_feed=[finance_row(9)])
    deduplicated_df = ingestion.stream_merge_feeds(spark, data_dir, out_dir).select(
        "source_name", "row_no"
    )
    assert sorted(deduplicated_df.collect()) == [
        (FINANCE, 9),
        (BANK, 2),
        (BANK, 7),
        (BANK, 9),
    ]


def test_retried_writes_are_deduplicated_across_batches(spark, make_tables, out_dir):
    correct = (1, 7, BANK, "A", "A")
    incorrect = (2, 7, BANK, "A", "B")
    scoring.stream_model_metrics(
        spark, make_tables(prediction_log=[correct, (1, 70, BANK, "A", "A")]), out_dir
    )
    metrics_df = scoring.stream_model_metrics(
        spark, make_tables(prediction_log=[correct, incorrect]), out_dir
    )
    assert sorted(metrics_df.select("run_id", "row_count", "accuracy").collect()) == [
        (7, 2, 0.5),
        (70, 1, 1.0),
    ]


def test_each_upload_is_ingested_exactly_once(spark, data_dir, tmp_path, out_dir):
    files = read_rows(data_dir, "feed_files")
    inbox = write_inbox(tmp_path / "inbox", files[::2])
    with stopped_before_commit(0):
        ingestion.stream_feed_files(spark, inbox, out_dir)
    records_df = ingestion.stream_feed_files(
        spark, write_inbox(inbox, files[1::2]), out_dir
    )
    assert_same_rows(collect_rows(records_df), uploaded_records(files))
    unreadable_ids = [
        file["file_id"]
        for file in files
        if upload_status(file)["status"] in ("empty", "missing_column")
    ]
    assert sorted(
        file["file_id"] for file in read_rows(out_dir, "set_aside_files")
    ) == sorted(unreadable_ids)


def test_streaming_predictions_match_saved_model_batch_predictions(
    spark, data_dir, out_dir
):
    with stopped_before_commit(0):
        scoring.stream_score_transactions(spark, data_dir, out_dir, files_per_batch=1)
    streamed_df = scoring.stream_score_transactions(
        spark, data_dir, out_dir, files_per_batch=1
    )
    batch_df = Classifier.load(spark, f"{out_dir}/model").predict(
        read_table(spark, data_dir, "test_set")
    )
    assert_same_rows(
        collect_rows(streamed_df), collect_rows(batch_df.select(*streamed_df.columns))
    )
