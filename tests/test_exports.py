"""Test bulk export parsing against Python's built-in CSV reader. All malformed values here are synthetic."""

import csv
import io
import os
import random

import pytest
from spendsift.plans.uploads import (
    import_exports,
    find_invalid_cells,
    strict_load_errors,
)
from spendsift.schemas import BANK, FINANCE, TABLE_SCHEMAS
from spendsift.sources import exports
from spendsift.sources.exports import read_export
from tests import brute_force
from tests.odd_rows import BANK_HEADER, FINANCE_HEADER
from tests.support import read_report, collect_rows, session_settings

EDGE_CASE_BANK_CSV = (
    f'\ufeff\r\n{BANK_HEADER}\r\n\r\n1.5,1/2/2020,"two\r\n\nlines, ""quoted""",$1,debit,Rent,Checking\r\n\n\n'
    '\ufeff2.5,1/2/2020,"\n9.5,1/2/2020,pasted,$9,debit\n"," 1,5 "\nguest,,,NA\n17.0\n1e19,1/3/2020,😀,"x"'
)


def test_load_errors_are_independent_of_block_boundaries(spark, make_tables, out_dir):
    files = [
        (BANK, EDGE_CASE_BANK_CSV, block_size) for block_size in (1, 2, 3, 7, 40, 1_000)
    ]
    files += [
        (BANK, f"{FINANCE_HEADER}\na,b,c,$1,d", 9),
        ("other", EDGE_CASE_BANK_CSV, 9),
        (FINANCE, "\n", 1),
    ]
    chunks = [
        (export_id, source, text[start : start + block_size])
        for export_id, (source, text, block_size) in enumerate(files)
        for start in range(0, len(text) + 1, block_size)
    ]
    blocks = [(3 * i, *chunk) for i, chunk in enumerate(chunks)]
    data_dir = make_tables(export_blocks=random.Random(0).sample(blocks, len(blocks)))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        errors = collect_rows(strict_load_errors(spark, data_dir, out_dir))
    brute_force.check_load_errors(errors, data_dir)
    error_locations = [
        (int(row["export_id"]), int(row["line_no"]))
        for row in read_report(out_dir, "load_errors")
    ]
    assert error_locations == [
        (export_id, line_no) for export_id in range(6) for line_no in (4, 4, 9, 14, 14)
    ]


def test_unclosed_quote_raises_instead_of_loading_file_in_one_task(
    spark, make_tables, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_SEGMENT_CHARACTERS", 200)
    blocks = [
        (0, 1, BANK, f'{BANK_HEADER}\n"'),
        *((i, 1, BANK, "a,b\n" * 10) for i in range(1, 9)),
    ]
    with pytest.raises(ValueError, match="is a quote open"):
        strict_load_errors(spark, make_tables(export_blocks=blocks))


def test_multiline_csv_is_parsed_in_parallel_preserving_row_order(spark, tmp_path):
    descriptions = [
        f'nails, 5"\n\n2021-03-04,pasted,{i}' * (i % 4) or "plain" for i in range(1_000)
    ]
    csv.writer(buffer := io.StringIO()).writerows(
        [FINANCE_HEADER.split(","), *(["", cell] for cell in descriptions)]
    )
    (tmp_path / "finance.csv").write_bytes(buffer.getvalue().encode())
    settings = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        export_df = read_export(spark, str(tmp_path / "finance.csv"), FINANCE)
        rows = export_df.selectExpr(
            "row_no - 1", "description", "spark_partition_id() AS task"
        ).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(descriptions))
    assert len({row.task for row in rows}) > 3


def test_rejects_export_with_missing_columns(spark, tmp_path):
    (tmp_path / "bank.csv").write_text(FINANCE_HEADER)
    with pytest.raises(ValueError, match="User ID"):
        read_export(spark, str(tmp_path / "bank.csv"), BANK)


def test_record_is_split_once_for_all_validation_checks(spark, capsys):
    blocks_df = spark.createDataFrame(
        [(0, 1, BANK, EDGE_CASE_BANK_CSV)], TABLE_SCHEMAS["export_blocks"]
    )
    errors_df = find_invalid_cells(
        exports.export_records(exports.split_into_segments(blocks_df))
    )
    errors_df.explain()
    assert capsys.readouterr().out.count("split(") == 1
    assert sorted(row.line_no for row in errors_df.collect()) == [4, 4, 9, 14, 14]


def test_file_splits_are_read_into_blocks_without_aggregation(spark, tmp_path, capsys):
    texts = [
        "".join(f'{name},"é\r\n{i}"\n\n' for i in range(count))
        for name, count in (("a", 6_000), ("b", 3))
    ]
    for file_index, text in enumerate(texts):
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "30000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_split_settings):
        blocks_df = exports._read_blocks(spark, str(tmp_path), BANK)
    blocks_df.explain()
    assert "collect_list" not in capsys.readouterr().out
    text_by_export = {}
    for block in sorted(blocks_df.collect()):
        text_by_export[block.export_id] = (
            text_by_export.get(block.export_id, "") + block.csv_text
        )
    assert list(text_by_export.values()) == texts
