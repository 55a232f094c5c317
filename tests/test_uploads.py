"""Tests for CSV ingestion, using Python's CSV reader as the reference."""

import pytest
from pyspark.errors import PySparkException

from spendsift.plans.cleaning import clean_bank_feed
from spendsift.plans.uploads import read_bank_csv, read_finance_csv, validate_feed_files
from spendsift.schemas import BANK, FINANCE
from spendsift.sources import uploads
from tests.brute_force import upload_status, uploaded_records
from tests.odd_rows import BANK_HEADER, FINANCE_HEADER, bank_row
from tests.support import assert_same_rows, read_rows, collect_rows, write_inbox


@pytest.mark.parametrize(
    ("job", "source"), [(read_finance_csv, FINANCE), (read_bank_csv, BANK)]
)
def test_inbox_records_match_reference_reader(
    spark, data_dir, tmp_path, out_dir, job, source
):
    files = read_rows(data_dir, "feed_files")
    records_df = job(spark, write_inbox(tmp_path / "inbox", files), out_dir)
    assert_same_rows(collect_rows(records_df), uploaded_records(files, source))

    statuses = [upload_status(file) for file in files if file["source_name"] == source]
    unreadable_ids = {
        file["file_id"]
        for file in statuses
        if file["status"] in ("empty", "missing_column")
    }
    assert {
        file["file_id"] for file in read_rows(out_dir, "set_aside_files")
    } == unreadable_ids


def test_each_file_is_loaded_with_unique_id_or_quarantined(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(uploads, "MAX_UPLOAD_BYTES", 200)
    inbox = tmp_path / "in box+é"
    csv_text = f"{FINANCE_HEADER}\na,b,c,1,d\n"
    accepted = [
        "{}/MARCH.CSV",
        "{}/2024/upload-9.csv",
        "{}/upload-9.csv",
        "jan/{}/50% a.csv",
        "feb/{}/50% a.csv",
    ]
    rejected = {
        f"{FINANCE}/no tes+é.csv": ("", "empty"),
        f"{FINANCE}/notes.txt": (csv_text, "not_csv"),
        f"{FINANCE}/year.csv": (csv_text * 9, "too_large"),
        "stray.csv": (csv_text, "unknown_source"),
    }
    files = {name.format(FINANCE): csv_text for name in accepted} | {
        name: text for name, (text, _) in rejected.items()
    }
    for name, text in files.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_text(text)
    file_ids = [
        row.file_id for row in read_finance_csv(spark, str(inbox), out_dir).collect()
    ]
    assert len(set(file_ids)) == len(file_ids) == len(accepted) and 9 in file_ids
    reasons = sorted(
        (file["file_name"], file["reason"])
        for file in read_rows(out_dir, "set_aside_files")
    )
    assert reasons == [(name, reason) for name, (_, reason) in rejected.items()]


def test_strict_mode_reports_fractional_user_id(spark, tmp_path, make_tables):
    file = {
        "file_id": 7,
        "source_name": BANK,
        "csv_text": f"{BANK_HEADER}\n17.0\nguest\n1.5\n",
    }
    with pytest.raises(
        PySparkException, match=r"1.5 is not a whole number \(file 7, record 3\)"
    ):
        read_bank_csv(
            spark, write_inbox(tmp_path / "inbox", [file]), strict=True
        ).collect()
    data_dir = make_tables(
        bank_feed=[bank_row(1, user_id=float("nan")), bank_row(2, user_id=2.5)],
        category_map=[],
    )
    with pytest.raises(PySparkException, match=r"2.5 is not a whole number \(row 2\)"):
        clean_bank_feed(spark, data_dir, strict=True).collect()


def test_missing_inbox_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="the inbox"):
        read_bank_csv(spark, str(tmp_path / "nowhere"))


def test_strict_mode_reports_invalid_amount(spark, tmp_path):
    file = {
        "file_id": 7,
        "source_name": FINANCE,
        "csv_text": f"{FINANCE_HEADER}\na,b,c,NA,d\na,b,c,$12.50,d\n",
    }
    with pytest.raises(
        PySparkException, match=r"'\$12.50' is not a number \(file 7, record 2\)"
    ):
        read_finance_csv(spark, write_inbox(tmp_path, [file]), strict=True).collect()


def test_validation_reports_status_per_file(spark, data_dir, out_dir):
    expected = [upload_status(file) for file in read_rows(data_dir, "feed_files")]
    assert_same_rows(
        collect_rows(validate_feed_files(spark, data_dir, out_dir)), expected
    )
    rejected = {
        file["file_id"]: file["status"] for file in read_rows(out_dir, "refused_files")
    }
    assert rejected == {
        file["file_id"]: file["status"] for file in expected if file["status"] != "ok"
    }
