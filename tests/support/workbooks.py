"""Builders for .xlsx files, and a naive reference parser for checking reads of the sample files."""

from __future__ import annotations

import io
import re
from html import escape, unescape
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_sheet_xml(*rows: list) -> str:
    """Serialise rows of numbers and inline strings as sheet XML, omitting cells that are None."""

    def build_cell_xml(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def to_column_letters(column: int) -> str:
        return (to_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
            65 + column % 26
        )

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            build_cell_xml(f"{to_column_letters(column)}{row_number}", value)
            for column, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )


def build_workbook(*sheets: str, shared: str = "", without: str = "") -> bytes:
    """Build an .xlsx file whose worksheet parts are numbered in reverse sheet order."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheet_paths = [f"xl/worksheets/sheet{i}.xml" for i in range(len(sheets), 0, -1)]
    sheets_xml = "".join(
        f'<sheet name="tab{n}" r:id="r{n}"/>' for n in range(len(sheets))
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            *(("worksheet", f"/{path}") for path in sheet_paths),
            ("sharedStrings", "texts.xml"),
        ),
        "xl/texts.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared}</sst>',
    }
    for path, rows_xml in zip(sheet_paths, sheets):
        parts[path] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path in parts.keys() - {without}:
            archive.writestr(path, parts[path])
    return buffer.getvalue()


def reference_read_workbook(
    content: bytes,
) -> list[dict[int, dict[str, str | float]]] | None:
    """Parse each sheet's non-empty rows into values keyed by header.

    Return None if ``content`` is not a ZIP archive.
    """
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return None
    parts = {path: archive.read(path).decode() for path in archive.namelist()}

    def extract_text(xml: str) -> str:
        return unescape(re.sub(r"<f>.*?</f>|<[^>]*>", "", xml))

    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    relationships_xml = parts["xl/_rels/workbook.xml.rels"]
    targets = dict(re.findall(r'Id="(\w+)"[^>]*Target="(.*?)"', relationships_xml))
    sheets = []
    for rel_id in re.findall(r'r:id="(\w+)"', parts["xl/workbook.xml"]):
        cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
        rows, headers = {}, {}
        for column, row, cell_type, xml in re.findall(
            cell_pattern, parts[f"xl/{targets[rel_id]}"], re.DOTALL
        ):
            text = extract_text(
                shared_strings[int(extract_text(xml))] if cell_type == "s" else xml
            )
            if text:
                values = rows.setdefault(int(row), {})
                if row == "1" and text not in headers.values():
                    headers[column] = text
                if column in headers:
                    values[headers[column]] = text if cell_type else float(text)
        sheets.append(rows)
    return sheets
