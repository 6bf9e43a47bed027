"""Helpers for building and reading small .xlsx files in tests."""

from __future__ import annotations

import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Sequence
from xml.dom import minidom
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_workbook(rows: Sequence[Sequence], use_shared_strings: bool = True) -> bytes:
    """Build a workbook with ``rows`` in its first sheet, omitting cells whose value is None."""
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value!r}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not use_shared_strings:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(text_xml)
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_data = "".join(
        f'<row r="{row_num}">'
        + "".join(
            render_cell(f"{chr(ord('A') + i)}{row_num}", value)
            for i, value in enumerate(row)
        )
        + "</row>"
        for row_num, row in enumerate(rows, start=1)
    )
    return build_workbook_from_xml(sheet_data, shared_strings)


def build_workbook_from_xml(
    sheet_data: str, strings: Sequence[str] = (), settings: str = ""
) -> bytes:
    """Build a workbook from raw XML. The first sheet is sheet2.xml; sheet1.xml holds notes."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        rels_xml = "".join(
            f'<Relationship Id="rId{i}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>'

    def render_sheet(data: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">{settings}<sheets>'
            '<sheet name="Lines" sheetId="2" r:id="rId1"/>'
            '<sheet name="Notes" sheetId="1" r:id="rId0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            '<row r="2"><c r="A2"><v>7</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": render_sheet(sheet_data),
        "xl/sharedStrings.xml": (
            f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{text}</si>" for text in strings)}</sst>'
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def read_sheet_values(content: bytes) -> dict[int, dict[str, str | float]]:
    """Read the first sheet's values by row and column letter, using a naive reference parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node) -> str:
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(get_text, node.childNodes))
        )

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    [target] = [
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == sheet_rel_id
    ]
    shared_strings = [
        get_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    parsers = {
        "": float,
        "inlineStr": str,
        "s": lambda index: shared_strings[int(index)],
    }
    rows = defaultdict(dict)
    for cell in find_elements(f"xl/{target.removeprefix('/xl/')}", "c"):
        col_letters, row_num = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        rows[int(row_num)][col_letters] = parsers[cell.getAttribute("t")](
            get_text(cell)
        )
    return rows
