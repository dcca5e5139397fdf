"""Build small CSV exports, workbooks and archives, and read them with simple reference parsers."""

import csv
import io
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from tests.support import data_dir
from tillroll.schema import FILE_COLUMNS

HEADER = list(FILE_COLUMNS)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
EXCEL_EPOCH = datetime(1899, 12, 30)


class RawXmlCell(str):
    """Cell XML inserted verbatim between ``<c r=".." `` and ``</c>``."""


def record(invoice="1", quantity=1, price=2.5, customer="7", description="MUG") -> list:
    return [
        invoice,
        "A",
        description,
        quantity,
        "2023-06-14 09:05:00",
        price,
        customer,
        "France",
    ]


def load_sample_files(table: str, scale: str = "sf0.1") -> list[tuple]:
    return list(
        zip(*pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pydict().values())
    )


def make_files_df(spark, contents):
    content_type = "string" if isinstance(contents[0], str) else "binary"
    rows = [
        (file_id, f"file{file_id}", content) for file_id, content in enumerate(contents)
    ]
    return spark.createDataFrame(
        rows, f"file_id bigint, file_name string, content {content_type}"
    )


def csv_text(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def zip_bytes(members: dict) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _relationships_xml(*targets) -> str:
    items = "".join(
        f'<Relationship Id="r{n}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{items}</Relationships>'


def workbook_parts(rows, properties: str = "") -> dict[str, str]:
    """Build XLSX parts with ``rows`` in the first worksheet, which is stored as ``sheet2.xml``."""
    shared_strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawXmlCell):
            return value
        if isinstance(value, datetime):
            return f's="1"><v>{(value - EXCEL_EPOCH) / timedelta(days=1)}</v>'
        if isinstance(value, str):
            shared_strings.append(escape(value).replace("\r", "_x000D_"))
            return f't="s"><v>{len(shared_strings) - 1}</v>'
        return f"><v>{value:.17g}</v>"

    def render_row(row_number, row) -> str:
        column_values = (
            (chr(ord("A") + column), value) for column, value in enumerate(row)
        )
        cells = "".join(
            f'<c r="{c}{row_number}" {render_cell(v)}</c>'
            for c, v in column_values
            if v is not None
        )
        return f'<row r="{row_number}">{cells}</row>' if row else ""

    body = "".join(
        render_row(row_number, row) for row_number, row in enumerate(rows, start=1)
    )
    return {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{DOCUMENT_RELS_NS}">{properties}<sheets>'
        '<sheet name="Lines" r:id="r1"/><sheet name="Draft" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>',
        "xl/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts>'
        '<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
        "</cellXfs></styleSheet>",
        "xl/strings.xml": f'<sst xmlns="{MAIN}">'
        + "".join(f"<si><t>{text}</t></si>" for text in shared_strings)
        + "</sst>",
    }


def workbook_bytes(rows) -> bytes:
    return zip_bytes(workbook_parts(rows))


def archive_bytes(rows) -> bytes:
    return zip_bytes({"notes.txt": "", "book.xlsx": workbook_bytes(rows)})


def parse_csv_records(text: str) -> list[list[str]]:
    source = io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline="")
    return [fields for fields in csv.reader(source) if fields]


def select_columns_by_header(records: list[list]) -> list[tuple] | None:
    """Select the eight ``HEADER`` columns from the data rows; return None if the header lacks any."""
    if not records or not set(HEADER) <= set(records[0]):
        return None
    row_dicts = (dict(zip(records[0], fields)) for fields in records[1:])
    return [tuple(row.get(name) or None for name in HEADER) for row in row_dicts]


def parse_sample_workbook(content: bytes) -> list[list]:
    """Parse the first worksheet of a sample workbook, treating styles 1 and 2 as dates."""
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(workbook.read(f"xl/{part}")).getElementsByTagName(
            tag
        )

    def get_text(node, tag):
        return "".join(
            t.data
            for element in node.getElementsByTagName(tag)
            for t in element.childNodes
        )

    has_shared_strings = "xl/sharedStrings.xml" in workbook.namelist()
    items = find_elements("sharedStrings.xml", "si") if has_shared_strings else []
    shared_strings = [get_text(item, "t") for item in items]
    first_sheet_id = find_elements("workbook.xml", "sheet")[0].getAttribute("sheetId")
    cell_values = {}
    for cell in find_elements(f"worksheets/sheet{first_sheet_id}.xml", "c"):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        cell_ref = cell.getAttribute("r")
        if not raw_value:
            value = get_text(cell, "t")
        elif cell_type == "s":
            value = shared_strings[int(raw_value)]
        elif cell.getAttribute("s") in ("1", "2"):
            value = f"{EXCEL_EPOCH + timedelta(days=float(raw_value), seconds=0.5):%Y-%m-%d %H:%M:%S}"
        else:
            value = repr(float(raw_value)).removesuffix(".0")
        if value:
            cell_values[int(cell_ref[1:]), cell_ref[0]] = value
    last_row = max(row_number for row_number, _ in cell_values)
    return [
        [cell_values.get((n, column)) for column in "ABCDEFGHIJ"]
        for n in range(1, last_row + 1)
    ]


def list_part_files(folder, suffix=".csv") -> list:
    return sorted(path for path in folder.rglob(f"part-*{suffix}"))


def read_report(folder) -> list[list[str]]:
    """Read a folder's CSV part files in name order and return one header plus all data rows."""
    parts = [
        parse_csv_records(path.read_bytes().decode())
        for path in list_part_files(folder)
    ]
    return parts[0][:1] + [fields for part in parts for fields in part[1:]]
