"""Tests for file-based batch jobs, including restarts. All corrupt files are synthetic."""

import os

import pytest
from tests.files import (
    HEADER,
    archive_bytes,
    list_part_files,
    read_report,
    record,
    zip_bytes,
)
from tests.support import collect_rows, write_table
from tillroll.jobs.reports import archives_to_reports, publish_reports
from tillroll.jobs.staging import read_staged_rows, stage_archives

SPECIAL_CHARS_TEXT = ' 7" FRAME,\r\nRED\\ '
SHEET = [
    HEADER,
    record(description=SPECIAL_CHARS_TEXT),
    [],
    record("C2", -1),
    record("3", 2, customer=8),
]
EXPECTED_LEDGER = [
    ("a b%.zip", "staged", "book.xlsx", 4),
    ("copy.zip", "staged", "book.xlsx", 4),
    ("empty.zip", "bad_archive", None, 0),
    ("header.zip", "staged", "book.xlsx", 0),
    ("narrow.zip", "missing_column", "book.xlsx", 0),
    ("notes.zip", "no_workbook", None, 0),
]


@pytest.fixture
def archives(tmp_path):
    archives_dir = tmp_path / "new archives"
    archives_dir.mkdir()
    for name, content in {
        "a b%.zip": archive_bytes(SHEET),
        "copy.zip": archive_bytes(SHEET),
        "empty.zip": b"",
        "header.zip": archive_bytes([HEADER]),
        "narrow.zip": archive_bytes([HEADER[1:], record()]),
        "notes.zip": zip_bytes({"notes.txt": "x"}),
        "_uploading": b"",
    }.items():
        (archives_dir / name).write_bytes(content)
    return archives_dir


def test_staging_records_every_archive_and_preserves_text(
    spark, archives, tmp_path, caplog
):
    staging_dir = tmp_path / "staging"
    assert (
        sorted(collect_rows(stage_archives(spark, str(archives), str(staging_dir))))
        == EXPECTED_LEDGER
    )
    descriptions = [
        row.description for row in read_staged_rows(spark, str(staging_dir)).collect()
    ]
    assert descriptions.count(SPECIAL_CHARS_TEXT) == 2
    assert read_report(staging_dir / "rows")[0] == ["Archive", "Row", *HEADER]
    unusable = [
        [name, status] for name, status, *_ in EXPECTED_LEDGER if status != "staged"
    ]
    assert read_report(staging_dir / "unusable")[1:] == unusable
    assert "notes.zip (no_workbook)" in caplog.text


def test_staging_is_exactly_once_across_reruns_and_failures(spark, archives, tmp_path):
    staging_dir = tmp_path / "staging"

    def run_staging():
        return sorted(
            collect_rows(stage_archives(spark, str(archives), str(staging_dir)))
        )

    run_staging()
    initial_files = list_part_files(staging_dir / "rows")
    assert run_staging() == EXPECTED_LEDGER
    assert list_part_files(staging_dir / "rows") == initial_files

    late_archive = archives / "z late.zip"
    late_archive.write_bytes(archive_bytes([HEADER, record()]))
    os.utime(late_archive, (1e9, 1e9))
    expected_with_late = [*EXPECTED_LEDGER, ("z late.zip", "staged", "book.xlsx", 1)]
    assert run_staging() == expected_with_late

    (staging_dir / "ledger" / "batch=1" / "_SUCCESS").unlink()
    assert read_staged_rows(spark, str(staging_dir)).count() == 8
    assert run_staging() == expected_with_late
    assert read_staged_rows(spark, str(staging_dir)).count() == 9
    assert list_part_files(staging_dir / "rows" / "batch=0") == initial_files


def test_ledger_includes_archives_in_subdirectories(spark, tmp_path):
    (tmp_path / "in" / "june" / "late").mkdir(parents=True)
    (tmp_path / "in" / "june" / "b.zip").write_bytes(archive_bytes(SHEET))
    (tmp_path / "in" / "june" / "late" / "b.zip").touch()
    assert sorted(
        collect_rows(stage_archives(spark, f"{tmp_path}/in", f"{tmp_path}/staging"))
    ) == [
        ("june/b.zip", "staged", "book.xlsx", 4),
        ("june/late/b.zip", "bad_archive", None, 0),
    ]


def test_pipeline_handles_empty_input_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    summary_df = archives_to_reports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_rows(summary_df) == [(0,) * 5 + (None,) * 6]
