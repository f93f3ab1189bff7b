"""Read and write the cell values of one XLSX file. Runs on executors; ``workbooks`` parallelizes it across files.

Supports strings, numbers, booleans, dates and timestamps. Dates and timestamps are read as ISO strings.
"""

from __future__ import annotations

import datetime
import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

from leadvalue.sources import date_cells

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-"

# Characters that XML cannot represent are escaped as _xHHHH_, as is the underscore that starts a literal _xHHHH.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_TO_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")
# Spreadsheet programs keep only 15 significant digits, so longer IDs are written as strings to preserve them.
_MAX_EXACT_INTEGER = 10**15 - 1


def read_first_sheet(content: bytes) -> Iterator[dict[int, str]]:
    """Yield each row of the first sheet as a dict of non-empty cell values, keyed by zero-based column index."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        properties = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(
            "{*}workbookPr"
        )
        date_system = (
            1904
            if properties is not None and properties.get("date1904") in ("1", "true")
            else 1900
        )
        shared_strings, date_styles = [], set()
        if "xl/styles.xml" in archive.namelist():
            date_styles = date_cells.find_date_styles(
                ElementTree.fromstring(archive.read("xl/styles.xml"))
            )
        if "xl/sharedStrings.xml" in archive.namelist():
            shared_strings = [
                _extract_text(item)
                for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            ]
        with archive.open(_first_sheet_part(archive)) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag.endswith("}row"):
                    yield _parse_row_cells(
                        element, shared_strings, date_styles, date_system
                    )
                    element.clear()


def build_workbook(
    sheets: Mapping[str, Iterable[Sequence]], date_system: int = 1900
) -> bytes:
    """Build an XLSX file from rows keyed by sheet name. None, empty strings and NaN become empty cells."""
    sheet_parts = [
        f"worksheets/sheet{sheet_id}.xml" for sheet_id in range(1, len(sheets) + 1)
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, name in enumerate(sheets, 1)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("[Content_Types].xml", _content_types(sheet_parts))
        archive.writestr(
            "_rels/.rels", _relationships({"xl/workbook.xml": "officeDocument"})
        )
        workbook_rels = dict.fromkeys(sheet_parts, "worksheet") | {
            "styles.xml": "styles"
        }
        archive.writestr("xl/_rels/workbook.xml.rels", _relationships(workbook_rels))
        archive.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{_SPREADSHEET_NS}">{date_cells.STYLES}</styleSheet>',
        )
        workbook_xml = f'<workbookPr date1904="{date_system == 1904:d}"/><sheets>{sheets_xml}</sheets>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        )
        for part, rows in zip(sheet_parts, sheets.values()):
            rows_xml = "".join(
                _row_xml(row_number, values, date_system)
                for row_number, values in enumerate(rows, 1)
            )
            archive.writestr(
                f"xl/{part}",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
    return buffer.getvalue()


def _first_sheet_part(archive: zipfile.ZipFile) -> str:
    """Resolve the archive path of the first sheet, which may not be ``sheet1.xml`` if sheets were reordered."""
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    rel_id = next(value for name, value in sheet.attrib.items() if name.endswith("}id"))
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(rel.get("Target") for rel in rels if rel.get("Id") == rel_id)
    return posixpath.normpath(posixpath.join("xl", target)).lstrip("/")


def _parse_row_cells(
    row: ElementTree.Element,
    shared_strings: list[str],
    date_styles: set[str],
    date_system: int,
) -> dict[int, str]:
    namespace = row.tag.removesuffix("row")
    cells, index = {}, -1
    for cell in row.findall(namespace + "c"):
        index = _column_index(cell.get("r")) if "r" in cell.attrib else index + 1
        cell_type = cell.get("t")
        value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            value = "".join(map(_extract_text, cell.findall(namespace + "is")))
        elif cell_type == "s" and value:
            value = shared_strings[int(value)]
        elif cell_type in (None, "n") and value and cell.get("s", "0") in date_styles:
            value = date_cells.serial_to_iso(float(value), date_system)
        if value and cell_type != "e":
            cells[index] = value
    return cells


def _extract_text(item: ElementTree.Element) -> str:
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return _ESCAPED.sub(
        lambda match: chr(int(match[1], 16)), "".join(run.text or "" for run in runs)
    )


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _row_xml(row_number: int, values: Sequence, date_system: int) -> str:
    cells = (
        _cell_xml(f"{_column_letters(index)}{row_number}", value, date_system)
        for index, value in enumerate(values)
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _cell_xml(address: str, value: object, date_system: int) -> str:
    if (
        value is None
        or value == ""
        or (isinstance(value, float) and not math.isfinite(value))
    ):
        return ""
    # Date cells have millisecond precision, so higher-precision timestamps are written as strings.
    if (
        isinstance(value, datetime.date)
        and getattr(value, "microsecond", 0) % 1000 == 0
    ):
        style = (
            date_cells.TIME_STYLE
            if isinstance(value, datetime.datetime)
            else date_cells.DATE_STYLE
        )
        return f'<c r="{address}" s="{style}"><v>{date_cells.to_serial_date(value, date_system)!r}</v></c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
    if isinstance(value, float) or (
        isinstance(value, int) and abs(value) <= _MAX_EXACT_INTEGER
    ):
        return f'<c r="{address}"><v>{value!r}</v></c>'
    text = escape(_TO_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", str(value)))
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _content_types(sheet_parts: Sequence[str]) -> str:
    part_types = {"workbook.xml": "sheet.main", "styles.xml": "styles"} | dict.fromkeys(
        sheet_parts, "worksheet"
    )
    overrides = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_MEDIA_TYPE_PREFIX}officedocument.spreadsheetml.{part_type}+xml"/>'
        for part, part_type in part_types.items()
    )
    default = f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}package.relationships+xml"/>'
    return f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">{default}{overrides}</Types>'


def _relationships(types_by_target: Mapping[str, str]) -> str:
    rels_xml = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (target, rel_type) in enumerate(types_by_target.items(), 1)
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{rels_xml}</Relationships>'
