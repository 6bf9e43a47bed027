"""Minimal .xlsx parser that reads cell values from the first sheet. Runs on the executors."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from tillstar.functions.text import WHITE_SPACE

# Epochs of Excel's two date systems.
_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)
# Excel encodes control characters, and underscores that would start an escape, as _xHHHH_.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_CHUNK_BYTES = 1 << 16

Cell = str | int | float


class Sheet(NamedTuple):
    """The requested headers that were found, and (row number, value per requested header) rows."""

    headers: set[str]
    rows: list[tuple[int, list[str | None]]]


def read_first_sheet(content: bytes, headers: Sequence[str], date_header: str) -> Sheet:
    """Read the rows with a value in at least one requested column. Raise if the file is corrupt.

    Row 1 is the header row; for duplicate headers, the leftmost column is used. Numbers in the
    ``date_header`` column are treated as Excel serial dates.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, shared_strings, epoch = _open_workbook(archive)
        header_positions: dict[str, int] = {}
        column_specs, rows = [], []
        for row_number, cells in _iter_rows(archive, sheet_part, shared_strings):
            if row_number == 1:
                for position, header in sorted(cells.items()):
                    header_positions.setdefault(
                        str(header).strip(WHITE_SPACE), position
                    )
                column_specs = [
                    (header_positions.get(name), epoch if name == date_header else None)
                    for name in headers
                ]
                continue
            values = [
                _format_cell(cells.get(position), col_epoch)
                for position, col_epoch in column_specs
            ]
            if values.count(None) < len(values):
                rows.append((row_number, values))
    return Sheet(header_positions.keys() & headers, rows)


def _open_workbook(archive: zipfile.ZipFile) -> tuple[str, list[str], datetime]:
    """Return the first sheet's part name, the shared strings and the date epoch."""
    if corrupt_part := archive.testzip():
        raise zipfile.BadZipFile(f"{corrupt_part} is damaged")
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    rels = _read_relationships(archive, workbook_part)
    first_sheet = workbook.find("{*}sheets/{*}sheet")
    if first_sheet is None:
        raise ValueError("the workbook has no sheet")
    [rel_id] = [value for name, value in first_sheet.items() if name.endswith("}id")]
    shared_strings = []
    if "sharedStrings" in rels:
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, rels["sharedStrings"], "*", "si")
        ]
    uses_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in workbook.findall("{*}workbookPr")
    )
    return rels[rel_id], shared_strings, _EPOCH_1904 if uses_1904 else _EPOCH_1900


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, parent: str, tag: str
) -> Iterator[Element]:
    """Stream the ``tag`` children of ``parent`` without loading the whole part into memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for container in document.findall(parent):
                # The last child may not be fully parsed yet.
                yield from (
                    child for child in container[:-1] if child.tag.endswith("}" + tag)
                )
                del container[:-1]
    parser.close()
    yield from document.findall(f"{parent}/{{*}}{tag}")


def _iter_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield (row number, values by column). A missing reference implies the next row or column."""
    to_column_number = cache(_column_letters_to_number)
    row_number = 0
    for row in _iter_elements(archive, part, "*/{*}sheetData", "row"):
        row_number = int(row.get("r", row_number + 1))
        namespace = row.tag.removesuffix("row")
        cells, position = {}, 0
        for cell in row.iter(namespace + "c"):
            position = (
                to_column_number(cell.get("r", "").rstrip("0123456789")) or position + 1
            )
            value = _parse_cell_value(cell, namespace, shared_strings)
            if value is not None:
                cells[position] = value
        yield row_number, cells


def _column_letters_to_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(
    cell: Element, namespace: str, shared_strings: list[str]
) -> Cell | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline = cell.find(namespace + "is")
        return None if inline is None else _extract_text(inline)
    raw_value = cell.findtext(namespace + "v")
    if not raw_value:
        return raw_value if cell_type == "str" else None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    if cell_type == "n":
        return (
            int(raw_value)
            if raw_value.removeprefix("-").isdigit()
            else float(raw_value)
        )
    return raw_value


def _extract_text(item: Element) -> str:
    """Return the text of a plain or rich text string, excluding phonetic guides."""
    namespace = item.tag[: item.tag.index("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    text = "".join(run.findtext(namespace + "t", "") for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _format_cell(value: Cell | None, epoch: datetime | None) -> str | None:
    """Format a cell value as a string, leaving text and None unchanged.

    Given an ``epoch``, valid serial dates become timestamps. Other numbers use their shortest
    decimal representation.
    """
    if value is None or isinstance(value, str):
        return value
    if (
        epoch is not None
        and (datetime.min - epoch).days <= value <= (datetime.max - epoch).days
    ):
        return (epoch + timedelta(seconds=round(value * 86_400))).isoformat(sep=" ")
    if isinstance(value, int) or value == 0:
        return str(int(value))
    shortest = repr(value).removesuffix(".0")
    return format(Decimal(shortest), "f") if "e" in shortest else shortest
