"""Tests for scanning tables in small partitions so that cores do not sit idle at the end of a stage."""

import pytest

from spendsift.plans import scoring
from spendsift.workspace import short_scans
from tests.support import session_settings, transaction

MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def test_feed_scoring_uses_multiple_partitions_per_core(
    spark, make_tables, out_dir, monkeypatch
):
    feed = [
        (i, 1.0, "3/4/2021", f"shop {i}", 5.0, "debit", None, "checking", None)
        for i in range(2_000)
    ]
    train = [transaction(i, category="AB"[i % 2], amount=i + 1.0) for i in range(6)]
    write_table = scoring.write_table
    partition_counts = []

    def write_table_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return write_table(df, *args)

    monkeypatch.setattr(scoring, "write_table", write_table_spy)
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        scored = scoring.score_bank_feed(
            spark, make_tables(train_set=train, bank_feed=feed), out_dir
        ).collect()
    assert sorted(row.row_no for row in scored if row.predicted) == list(range(2_000))
    assert partition_counts[0] >= 4 * spark.sparkContext.defaultParallelism


def test_short_scans_preserves_session_config(spark):
    with pytest.raises(KeyError), short_scans(spark):
        raise KeyError
    assert spark.conf.get(MIN_PARTITION_NUM_KEY, None) is None
    with session_settings(spark, {MIN_PARTITION_NUM_KEY: "3"}):
        with short_scans(spark):
            assert spark.conf.get(MIN_PARTITION_NUM_KEY) == "3"
        assert spark.conf.get(MIN_PARTITION_NUM_KEY) == "3"
