"""Slow, simple reference readers for verifying the library's reads and writes. They share no code with it."""

import csv
import io
import re
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from xml.dom import minidom

import numpy as np
from pandas._libs.parsers import STR_NA_VALUES

from tests.samples import ALL_HEADERS

SCORE_HEADERS = [header for header in ALL_HEADERS if header != "Sigla"]

Cell = tuple[str, str]


def read_workbook(body: bytes) -> dict[str, list[dict[int, Cell]]] | None:
    """Return each sheet's rows, starting at row 1, as {column: (kind, text)}, or None if the file is not a workbook."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(body))
    except zipfile.BadZipFile:
        return None
    parts = {
        name: minidom.parseString(archive.read(name)) for name in archive.namelist()
    }
    workbook = parts["xl/workbook.xml"]
    styles = parts["xl/styles.xml"]
    relationships = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in _find_elements(parts["xl/_rels/workbook.xml.rels"], "*")
    }
    shared_strings = [
        _extract_text(node, "t")
        for node in _find_elements(parts.get("xl/sharedStrings.xml", workbook), "si")
    ]
    date_formats = {"22"} | {
        fmt.getAttribute("numFmtId")
        for fmt in _find_elements(styles, "numFmt")
        if "yyyy" in fmt.toxml()
    }
    is_date = [
        style.getAttribute("numFmtId") in date_formats
        for style in _find_elements(_find_elements(styles, "cellXfs")[0], "xf")
    ]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook.toxml()
        else datetime(1899, 12, 30)
    )

    def parse_cell(node) -> Cell | None:
        kind = node.getAttribute("t")
        raw_value = _extract_text(node, "v")
        if kind in ("s", "str", "inlineStr"):
            return "text", (
                shared_strings[int(raw_value)]
                if kind == "s"
                else raw_value or _extract_text(node, "t")
            )
        if kind in ("b", "e"):
            return (
                ("boolean", str(raw_value == "1").lower())
                if kind == "b"
                else ("error", raw_value)
            )
        if raw_value and is_date[int(node.getAttribute("s") or 0)]:
            return "date", str(
                epoch + timedelta(seconds=round(float(raw_value) * 86400))
            )
        return (
            ("number", np.format_float_positional(float(raw_value) + 0.0, trim="-"))
            if raw_value
            else None
        )

    sheets = {}
    for sheet in _find_elements(workbook, "sheet"):
        rows = {}
        for row in _find_elements(
            parts[
                "xl/" + relationships[sheet.getAttribute("r:id")].removeprefix("/xl/")
            ],
            "row",
        ):
            nodes = enumerate(_find_elements(row, "c"))
            cells = {
                (
                    ord(node.getAttribute("r")[0]) - 65 if node.hasAttribute("r") else n
                ): parse_cell(node)
                for n, node in nodes
            }
            if any(cell and cell[1] for cell in cells.values()):
                rows[int(row.getAttribute("r"))] = {
                    column: cell for column, cell in cells.items() if cell
                }
        sheets[sheet.getAttribute("name")] = [
            rows.get(row_number, {})
            for row_number in range(1, max(rows, default=1) + 1)
        ]
    return sheets


def read_csv(body: str) -> list[dict[int, Cell]]:
    records = filter(
        None,
        csv.reader(io.StringIO(body.removeprefix("\N{BYTE ORDER MARK}"), newline="")),
    )
    return [
        {n: ("text", field) for n, field in enumerate(record)} for record in records
    ] or [{}]


def parse_headers(sheet: list[dict[int, Cell]]) -> dict[int, str]:
    counts, headers = Counter(), {}
    for column, (_, text) in sheet[0].items():
        headers[column] = f"{text}.{counts[text]}" if counts[text] else text
        counts[text] += 1
    return headers


def parse_records(sheet: list[dict[int, Cell]]) -> dict[int, dict[str, Cell]]:
    """Return the non-null cells of each data row, keyed by row number and then by header."""
    headers = parse_headers(sheet)
    return {
        row_number: {
            headers[column]: (kind, text)
            for column, (kind, text) in row.items()
            if column in headers and kind != "error" and text not in STR_NA_VALUES
        }
        for row_number, row in enumerate(sheet[1:], start=2)
    }


def extract_measurement_rows(
    sheets: dict[str, list], required_headers: list[str] = SCORE_HEADERS
) -> list[tuple]:
    """Return (path, row number, nine cell values) from the sheets, keyed by path, that have the required headers."""
    return [
        (
            path,
            row_number,
            *(record.get(header, (None, None))[1] for header in ALL_HEADERS),
        )
        for path, sheet in sheets.items()
        if set(required_headers) <= set(parse_headers(sheet).values())
        for row_number, record in parse_records(sheet).items()
    ]


def _find_elements(node, tag: str) -> list:
    return node.getElementsByTagNameNS("*", tag)


def _extract_text(node, tag: str) -> str:
    text = "".join(
        child.data
        for element in _find_elements(node, tag)
        for child in element.childNodes
    )
    return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)
