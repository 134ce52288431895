"""Unzip .xlsx workbooks and parse them into cells, since Spark has no built-in reader for them."""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat
from zipfile import BadZipFile, ZipFile

# Exceptions that opening a corrupt, encrypted or non-xlsx file can raise.
READ_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    expat.ExpatError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

BLOCK_BYTES = 32 * 1024

# OOXML escape sequence for characters that XML cannot preserve, such as a carriage return.
_ESCAPE = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

# Maps column number to (raw text, numeric value). The value is None for non-numeric cells.
Cells = dict[int, tuple[str, float | None]]


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - 64) * 26**power
        for power, letter in enumerate(letters[::-1].upper())
    )


def _parse_number(text: str) -> float | None:
    try:
        return float(text)
    except ValueError:
        return None


def _row_number(attributes: dict[str, str]) -> int | None:
    row_ref = attributes.get("r", "")
    return int(row_ref) if row_ref.isdecimal() and len(row_ref) < 10 else None


def _unescape(text: str) -> str:
    return (
        _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _extract_text(item: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    runs = (child if child.tag.endswith("}r") else [child] for child in item)
    return _unescape(
        "".join(t.text or "" for run in runs for t in run if t.tag.endswith("}t"))
    )


class Workbook:
    """An .xlsx reader that validates every sheet on open, so a corrupt file yields no rows.

    Pass the split offsets (``cuts``) from a previous open to skip validation.
    """

    def __init__(self, content: bytes, cuts: Sequence[list[int]] | None = None):
        self._archive = ZipFile(io.BytesIO(content))
        workbook_path = dict(self._related("").values())["officeDocument"]
        parts = self._related(workbook_path)
        self.sheets = [
            parts[part_id][1]
            for sheet_element in self._parse(workbook_path).iterfind(
                "{*}sheets/{*}sheet"
            )
            for attribute, part_id in sheet_element.items()
            if attribute.endswith("}id")
        ]
        if not self.sheets:
            raise ValueError("the archive has no sheets")
        self.cuts = cuts or [self._check(sheet) for sheet in self.sheets]
        shared_strings_path = dict(parts.values()).get("sharedStrings")
        items = (
            self._parse(shared_strings_path).iterfind("{*}si")
            if shared_strings_path
            else ()
        )
        self._shared = {
            str(index): _extract_text(item) for index, item in enumerate(items)
        }

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of ``part``, keyed by ID."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _check(self, sheet: str) -> list[int]:
        """Validate a sheet's XML and find its split offsets. Much faster than reading its cells.

        Returns the byte offsets of the second row and of about one numbered row per block after it.
        """
        parser = expat.ParserCreate(namespace_separator="}")
        offsets = []

        def record_row_offset(tag: str, attributes: dict[str, str]) -> None:
            if tag.endswith("}row") and (len(offsets) < 2 or _row_number(attributes)):
                offsets.append(parser.CurrentByteIndex)
                parser.StartElementHandler = (
                    record_row_offset if len(offsets) < 2 else None
                )

        with self._archive.open(sheet) as stream:
            while block := stream.read(BLOCK_BYTES):
                parser.StartElementHandler = record_row_offset
                parser.Parse(block)
        parser.Parse(b"", True)
        return offsets[1:]

    def _row_elements(
        self, sheet: str, piece: int, num_splits: int
    ) -> Iterator[Element]:
        """Yield the sheet's first row, then one of ``num_splits`` even splits of the other rows."""
        offsets = [
            *self.cuts[self.sheets.index(sheet)],
            self._archive.getinfo(sheet).file_size,
        ]
        byte_range = (
            offsets[(len(offsets) - 1) * i // num_splits] for i in (piece, piece + 1)
        )
        parser = ElementTree.XMLPullParser()
        with self._archive.open(sheet) as stream:
            for start, end in ((0, offsets[0]), byte_range):
                stream.seek(start)
                while block := stream.read(min(BLOCK_BYTES, end - stream.tell())):
                    parser.feed(block)
                    parser.flush()
                    yield from (
                        row
                        for _, row in parser.read_events()
                        if row.tag.endswith("}row")
                    )

    def rows(
        self, sheet: str, piece: int = 0, num_splits: int = 1
    ) -> Iterator[tuple[int, Cells]]:
        """Yield ``(row_no, cells)`` for a split's non-empty rows. Every split includes row 1."""
        row_no, column_numbers = 0, {}
        for index, row in enumerate(self._row_elements(sheet, piece, num_splits)):
            row_no = _row_number(row.attrib) or row_no + 1
            value_tag = row.tag.removesuffix("row") + "v"
            column = 0
            cells = {}
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_numbers:
                    column_numbers[letters] = _column_number(letters)
                column = column_numbers[letters] or column + 1
                cell_type = cell.get("t", "n")
                text = cell.findtext(value_tag, "")
                if cell_type == "s":
                    text = self._shared.get(text.strip())
                elif cell_type == "inlineStr":
                    text = "".join(map(_extract_text, cell))
                elif cell_type == "str":
                    text = _unescape(text)
                if text:
                    cells[column] = (
                        text,
                        _parse_number(text) if cell_type == "n" else None,
                    )
            row.clear()
            if cells and (row_no == 1 or index > 0 or piece == 0):
                yield row_no, cells
