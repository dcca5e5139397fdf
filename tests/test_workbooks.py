"""Tests for reading workbooks and ZIP archives. All corrupt files here are synthetic."""

import hashlib
import io
import zipfile
from datetime import datetime

from tests.files import (
    RawXmlCell,
    select_columns_by_header,
    make_files_df,
    load_sample_files,
    parse_sample_workbook,
    zip_bytes,
)
from tests.support import data_dir, get_final_plan, collect_rows
from tillroll.plans import files as plans
from tillroll.sources.archives import archive_scan
from tillroll.sources.workbooks import MISSING_VALUE_TEXTS, workbook_scan

CELLS = [
    (12345, "12345"),
    (2.55, "2.55"),
    (-3.0, "-3"),
    (RawXmlCell("><v>5.0</v>"), "5"),
    (RawXmlCell("><v>1.2E3</v>"), "1200"),
    (RawXmlCell("><v>12345678901234567</v>"), "12345678901234567"),
    (RawXmlCell("><v>-12345678901234567</v>"), "-12345678901234567"),
    (datetime(2023, 6, 14, 9, 5), "2023-06-14 09:05:00"),
    (datetime(2023, 12, 31, 23, 59, 59, 700_000), "2024-01-01 00:00:00"),
    (RawXmlCell('s="2"><v>45000</v>'), "2023-03-15 00:00:00"),
    (RawXmlCell('s="2"><v>59</v>'), "1900-02-28 00:00:00"),
    (RawXmlCell('s="3"><v>45000</v>'), "45000"),
    (RawXmlCell('s="1">'), None),
    ("007", "007"),
    (' <a> & "b",\r\nc ', ' <a> & "b",\r\nc '),
    (
        RawXmlCell(
            't="inlineStr"><is><r><t>RED </t></r><r><t>MUG</t></r><rPh><t>x</t></rPh></is>'
        ),
        "RED MUG",
    ),
    (RawXmlCell('t="str"><f>A1</f><v>computed</v>'), "computed"),
    ("", None),
    ("N/A", None),
    ("NULL ", "NULL "),
    ("none", "none"),
]


def scan_workbooks(spark, *workbooks):
    return workbook_scan(make_files_df(spark, workbooks)).orderBy("file_id", "row_no")


def test_archive_scan_extracts_first_member_with_case_sensitive_suffix(spark):
    archives = [
        zip_bytes({"notes.txt": "n", "OLD.XLSX": "o", "é/b.xlsx": "b", "a.xlsx": "a"}),
        zip_bytes({"BOOK.XLSX": "x"}),
        zip_bytes({"a.xlsx": "payload"}).replace(b"payload", b"PAYLOAD"),
        b"not an archive",
    ]
    members_df = archive_scan(make_files_df(spark, archives)).select(
        "status", "member_name", "content"
    )
    assert collect_rows(members_df) == [
        ("ok", "é/b.xlsx", b"b"),
        ("no_workbook", None, None),
        ("bad_archive", None, None),
        ("bad_archive", None, None),
    ]


def test_sample_workbooks_match_reference_parser(spark):
    expected = [
        (
            workbook_id,
            row_no,
            *(None if text in MISSING_VALUE_TEXTS else text for text in row),
        )
        for workbook_id, _, content in load_sample_files("workbook_files")
        if zipfile.is_zipfile(io.BytesIO(content))
        for row_no, row in enumerate(
            select_columns_by_header(parse_sample_workbook(content)) or [], start=2
        )
    ]
    assert sorted(
        collect_rows(plans.workbook_scan(spark, data_dir("sf0.1")))
    ) == sorted(expected)


def test_sample_archive_members_are_extracted_unchanged(spark):
    archives = {
        archive_id: content
        for archive_id, _, content in load_sample_files("archive_files")
    }
    rows = collect_rows(plans.archive_scan(spark, data_dir("sf0.1")))
    assert sorted(row[0] for row in rows) == sorted(archives)
    assert {row[1] for row in rows} == {"ok", "no_workbook", "bad_archive"}
    for archive_id, status, name, size, digest in rows:
        if status == "ok":
            member = zipfile.ZipFile(io.BytesIO(archives[archive_id])).read(name)
            assert (size, digest) == (len(member), hashlib.sha256(member).hexdigest())
        else:
            assert (name, size, digest) == (None, None, None)
