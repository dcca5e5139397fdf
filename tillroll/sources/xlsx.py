"""Parse a workbook's first sheet into strings. Runs on executors, as Spark has no XLSX reader."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from itertools import islice, repeat
from xml.etree.ElementTree import Element, fromstring
from zipfile import ZipFile

# Approximate size of a sheet XML chunk. Chunking bounds memory and lets tasks parse in parallel.
CHUNK_BYTES = 2**17

# The number formats that the XLSX standard predefines as dates or times.
_BUILT_IN_DATE_FORMATS = {str(format_id) for format_id in (*range(14, 23), 45, 46, 47)}
# Custom format tokens to ignore when detecting dates: "text", \x, _x, *x and [colours].
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
# XML cannot hold control characters, so these, and the underscore, use escapes such as _x000D_.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_SHEET_OPENING = re.compile(rb".*?<((?:\w+:)?)sheetData>", re.DOTALL)
_NUMBERED_ROW = re.compile(rb"<(?:\w+:)?row r=.(\d+)")

CellReader = Callable[[Element], str]
Row = tuple[int, dict[int, str]]


def _read_relationships(archive: ZipFile, member: str, kind: str) -> dict[str, str]:
    """Return the target paths of ``member``'s relationships of type ``kind``, keyed by ID."""
    folder, name = posixpath.split(member)
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        )[1:]
        for rel in fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        if rel.get("Type", "").endswith(f"/{kind}")
    }


def _extract_text(item: Element) -> str:
    """Return the unescaped text of a plain or rich text element, excluding phonetic hints."""
    nodes = [
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    ]
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date or time."""
    date_format_ids = _BUILT_IN_DATE_FORMATS | {
        num_fmt.get("numFmtId")
        for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[ymdhs]", _FORMAT_LITERALS.sub("", num_fmt.get("formatCode", "")).lower()
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }


def _format_number(raw_value: str) -> str:
    if raw_value.removeprefix("-").isdecimal():
        return str(int(raw_value))
    number = float(raw_value)
    return str(int(number)) if number.is_integer() else repr(number)


def _format_date(raw_value: str, is_1904_epoch: bool) -> str:
    days = float(raw_value)
    # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = (
        datetime(1904, 1, 1)
        if is_1904_epoch
        else datetime(1899, 12, 31 if 0 < days < 60 else 30)
    )
    try:
        return (epoch + timedelta(seconds=round(days * 86400))).isoformat(" ")
    except OverflowError:
        return _format_number(raw_value)


def _make_cell_reader(
    archive: ZipFile, workbook_path: str, is_1904_epoch: bool
) -> CellReader:
    shared_strings, date_styles = [], set()
    for member in _read_relationships(archive, workbook_path, "sharedStrings").values():
        shared_strings = [
            _extract_text(item) for item in fromstring(archive.read(member))
        ]
    for member in _read_relationships(archive, workbook_path, "styles").values():
        date_styles = _find_date_styles(fromstring(archive.read(member)))

    def read_cell(cell: Element) -> str:
        cell_type = cell.get("t", "n")
        namespace = cell.tag[:-1]
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall(namespace + "is")))
        raw_value = cell.findtext(namespace + "v", "")
        if raw_value and cell_type == "s":
            return shared_strings[int(raw_value)]
        if raw_value and cell_type == "n":
            is_date = cell.get("s", "0") in date_styles
            return (
                _format_date(raw_value, is_1904_epoch)
                if is_date
                else _format_number(raw_value)
            )
        return raw_value

    return read_cell


def _split_sheet_xml(archive: ZipFile, sheet_path: str) -> Iterator[tuple[int, bytes]]:
    """Split a sheet's XML into well-formed chunks, yielding ``(first row number, chunk)``."""
    with archive.open(sheet_path) as xml_file:
        first_row, chunk = 1, xml_file.read(CHUNK_BYTES)
        opening_match = _SHEET_OPENING.match(chunk)
        while block := xml_file.read(CHUNK_BYTES):
            if opening_match and (row_match := _NUMBERED_ROW.search(block)):
                closing_tags = opening_match.expand(rb"</\1sheetData></\1worksheet>")
                yield first_row, chunk + block[: row_match.start()] + closing_tags
                first_row, chunk = (
                    int(row_match[1]),
                    opening_match[0] + block[row_match.start() :],
                )
            else:
                chunk += block
        yield first_row, chunk


def _parse_non_empty_rows(piece: bytes, read_cell: CellReader) -> Iterator[Row]:
    row_no = 0
    for row in fromstring(piece).iterfind("{*}sheetData/{*}row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        cells = {}
        for cell in row:
            explicit_column_no = 0
            for letter in cell.get("r", "").rstrip("0123456789"):
                explicit_column_no = (
                    explicit_column_no * 26 + ord(letter) - ord("A") + 1
                )
            column_no = explicit_column_no or column_no + 1
            if text := read_cell(cell):
                cells[column_no] = text
        if cells:
            yield row_no, cells


def first_sheet_rows(content: bytes, part_index: int, num_parts: int) -> Iterator[Row]:
    """Yield ``(row number, {column number: text})`` for every row through the last non-empty one.

    Only part ``part_index`` of ``num_parts`` is parsed; every part also includes row 1. A part
    cannot tell whether other parts have values in later rows, so it may yield trailing blank rows.
    """
    archive = ZipFile(io.BytesIO(content))
    (workbook_path,) = _read_relationships(archive, "", "officeDocument").values()
    workbook = fromstring(archive.read(workbook_path))
    is_1904_epoch = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    read_cell = _make_cell_reader(archive, workbook_path, is_1904_epoch)
    sheet_rels = _read_relationships(archive, workbook_path, "worksheet")
    sheet_paths = [
        sheet_rels[rel_id]
        for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id") and rel_id in sheet_rels
    ]
    # The next row number to emit, or None while skipping chunks assigned to other parts.
    next_row = None
    for chunk_index, (first_row, chunk) in enumerate(
        _split_sheet_xml(archive, sheet_paths[0])
    ):
        if chunk_index % num_parts == part_index:
            next_row = next_row or first_row
            for row_no, cells in _parse_non_empty_rows(chunk, read_cell):
                if row_no < next_row:
                    raise ValueError(f"Row {row_no} is out of order")
                yield from zip(range(next_row, row_no), repeat({}))
                yield row_no, cells
                next_row = row_no + 1
        elif chunk_index == 0:
            yield from (
                row
                for row in islice(_parse_non_empty_rows(chunk, read_cell), 1)
                if row[0] == 1
            )
        elif next_row:
            yield from zip(range(next_row, first_row), repeat({}))
            next_row = None
