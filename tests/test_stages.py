"""End-to-end tests for the staged pipeline, from inbox ingestion to model training."""

from functools import partial
from pathlib import Path

import pytest

from spendsift.models.forest import ForestSettings
from spendsift.plans import stages
from tests.brute_force import check_split
from tests.support import (
    Stopped,
    assert_same_rows,
    read_rows,
    collect_rows,
    stop_after,
    write_inbox,
)


def test_restarts_and_duplicate_uploads_do_not_change_result(
    spark, data_dir, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(
        stages, "ForestSettings", partial(ForestSettings, trees=20, max_depth=3)
    )
    files = read_rows(data_dir, "feed_files")
    inbox = write_inbox(tmp_path / "inbox", files)
    baseline_rows = collect_rows(stages.run_all_stages(spark, data_dir, inbox))
    check_split(baseline_rows)
    assert all(
        (row["predicted"] is None) == (row["split"] == "train") for row in baseline_rows
    )

    write_inbox(
        inbox, [{**file, "file_id": file["file_id"] + 10_000} for file in files]
    )
    with stop_after(stages, "write_dataset"), pytest.raises(Stopped):
        stages.run_all_stages(spark, data_dir, inbox, out_dir)
    committed_files, uncommitted_files = (
        set(Path(out_dir, stage).rglob("part-*")) for stage in ("records", "dataset")
    )
    assert_same_rows(
        collect_rows(stages.run_all_stages(spark, data_dir, inbox, out_dir)),
        baseline_rows,
    )
    assert committed_files and all(path.exists() for path in committed_files)
    assert uncommitted_files and not any(path.exists() for path in uncommitted_files)
