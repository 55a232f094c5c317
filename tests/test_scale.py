"""Tests for scalability safeguards: size limits, shared checkpoint directories and query plans."""

import re
import time
import tracemalloc
from dataclasses import replace
from functools import partial
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import greatest, lit, spark_partition_id

from spendsift import tasks
from spendsift.features.svd import fit_projection
from spendsift.linalg import sharded
from spendsift.linalg.sparse import SparseRows, SplitRows
from spendsift.operators.lookup import join_lookup_table
from spendsift.operators.ranking import number_rows
from spendsift.plans import cleaning, features, rules
from spendsift.session import CHECKPOINT_SETTING, get_checkpoint_dir
from spendsift.workspace import (
    collect_bounded,
    run_concurrently,
    materialize,
    materialize_summary,
)
from tests.support import session_settings


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job):
        job(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialize(spark.range(3), "ids").inputFiles()
    )


def test_lookup_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(3_000).selectExpr(
        "id", "string(if(id % 3 = 0, 0, nullif(id, 1))) AS key"
    )
    lookup_df = spark.range(0, 3_000, 2).selectExpr(
        "string(id) AS key", "id + 1 AS found"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined = (
            join_lookup_table(skewed_df, lookup_df, "key")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    expected = [1 if i % 3 == 0 else None if i % 2 else i + 1 for i in range(3_000)]
    assert [row.found for row in sorted(joined, key=lambda row: row.id)] == expected
    assert len({row.task for row in joined if row.key == "0"}) > 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_and_broadcast_enforce_size_limits(spark, monkeypatch):
    with pytest.raises(ValueError, match="more than 5 classes"):
        collect_bounded(spark.range(6), 5, "classes")
    monkeypatch.setattr(tasks, "MAX_BROADCAST_BYTES", 1_000)
    with pytest.raises(ValueError, match="more than the 1,000"):
        tasks.broadcast(spark, [np.zeros(200)])


def test_summary_over_local_limit_is_written_without_truncation(spark):
    summary_df = materialize_summary(spark.range(50), max_local=10)
    assert summary_df.inputFiles() and summary_df.count() == 50


def test_rows_are_numbered_across_partitions_with_skewed_key(spark):
    skewed_df = spark.range(3_000).withColumn("key", greatest("id", lit(1_000)))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = number_rows(
            skewed_df.repartition(4), ["key", "id"], "position"
        ).collect()
    assert sorted((row.id, row.position) for row in numbered) == [
        (i, i) for i in range(3_000)
    ]


@pytest.mark.parametrize(
    "job",
    [cleaning.clean_bank_feed, features.calendar_features, features.tfidf_weights],
)
def test_row_level_jobs_do_not_shuffle(plan_of, job):
    assert not re.search(r"\bExchange", plan_of(job))


@pytest.mark.parametrize(
    "job", [cleaning.cleaning_funnel, rules.rule_usage, rules.rule_priority_conflicts]
)
def test_rules_are_matched_once_per_row(plan_of, job):
    assert plan_of(job).count("match_rules(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(rules.label_change_matrix)
    assert "EqualTo(source_name,personal_transactions)" in plan
    assert "struct<description:string,category:string,source_name:string>" in plan


def fill_matrix_with_row_count(block):
    return [np.full((1_000, 500), len(block.labels))]


@pytest.mark.parametrize("filled", [[1, 0.5, 0.02, 0.01, 0], [0] * 5, [1] * 5])
def test_split_rows_products_match_dense_products(filled):
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(500, 5)) * (rng.random((500, 5)) < filled)
    rows = SplitRows(
        SparseRows.of_lengths(
            (dense != 0).sum(axis=1), dense.nonzero()[1], dense[dense != 0]
        ),
        5,
    )
    column_weights = rng.normal(size=(5, 3))
    row_weights = rng.normal(size=(500, 3))
    np.testing.assert_allclose(rows @ column_weights, dense @ column_weights)
    np.testing.assert_allclose(rows.weighted_sums(row_weights), dense.T @ row_weights)


def test_pack_rows_handles_blocks_spanning_arrow_batches():
    entries = [[{"slot": 7, "weight": float(i)}] for i in range(5)]
    table = pa.table(
        {"block": [0, 0, 0, 4, 4], "class_code": [3, 9, 3, 9, 9], "entries": entries}
    )
    batches = table.append_column(
        "held_out", pa.array([False, True, False, False, True])
    ).to_batches(2)
    packed = sharded._pack_rows(np.array([3, 9]), np.array([2, 7]), iter(batches))
    first, second = (
        sharded._unpack_block(Row(**batch.to_pylist()[0])) for batch in packed
    )
    assert (first.number, first.labels.tolist(), first.held_out.tolist()) == (
        0,
        [0, 1, 0],
        [False, True, False],
    )
    assert first.vectors.lengths.tolist() == [0, 1, 1]
    assert second.number == 4 and second.vectors.to_dense(2).tolist() == [
        [0, 3],
        [0, 4],
    ]


def test_concurrent_projection_fits_run_serially(spark):
    fold_calls = []

    def fake_total(fold, block_fn):
        fold_calls.append(fold)
        time.sleep(0.05)
        return block_fn(
            SimpleNamespace(
                vectors=SparseRows.of_lengths(
                    [1, 1], np.arange(2), np.array([2.0, 1.0])
                )
            )
        )

    folds = [
        SimpleNamespace(
            rows=2, width=2, columns=[0, 1], seed=0, total=partial(fake_total, i)
        )
        for i in range(3)
    ]
    projections = run_concurrently(
        spark, *(partial(fit_projection, matrix, 2) for matrix in folds)
    )
    assert sorted(fold for fold, _ in groupby(fold_calls)) == [0, 1, 2]
    np.testing.assert_allclose(
        [projection.singular_values for projection in projections],
        [[2, 1]] * 3,
        rtol=1e-6,
    )
