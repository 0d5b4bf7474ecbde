"""Builders for small test inputs. All data is synthetic."""

import io
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from pillarcard.runtime import create_literal_df
from pillarcard.schema import CELL_HEADERS, MEASUREMENT_SCHEMA

UNIDENTIFIED = "SQUAD NAOIDENTIFICADA"
ALL_HEADERS = list(CELL_HEADERS.values())

DEFAULT_ROW = {
    "source_path": "in/DIR A.xlsx",
    "source_row": 0,
    "directorate_declared": "IGNORED",
    "community": "CYBER SECURITY",
    "release_train": "RT1",
    "squad": "S1",
    "acronym": "AAA",
    "indicator": "I1",
    "requirement": "R1",
    "status": "PASSED",
    "quantity": "1",
    "note": None,
    "measured_at": datetime(2025, 1, 15),
    "delivered_at": datetime(2025, 2, 1),
}
HIERARCHY_SCHEMA = (
    "pillar_no bigint, pillar string, pillar_weight string, indicators array<struct<indicator: string, "
    "indicator_weight: string, requirements: array<struct<requirement: string, requirement_weight: string>>>>"
)
PILLARS = [
    (
        1,
        "Build",
        "60",
        [("I1", "70", [("R1", "50"), ("R2", "50")]), ("I2", "30", [("R3", "100")])],
    ),
    (2, "Run", "40", [("I3", "100", [("R4", "25"), ("R5", "75")])]),
    (3, "Unused", "0", []),
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_measurements_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one row per dict of overrides to `DEFAULT_ROW`, numbering `source_row` from 2."""
    rows = [
        tuple({**DEFAULT_ROW, "source_row": n, **override}.values())
        for n, override in enumerate(overrides, start=2)
    ]
    return create_literal_df(spark, rows, MEASUREMENT_SCHEMA)


def make_hierarchy_df(spark: SparkSession, pillars: list[tuple] = PILLARS) -> DataFrame:
    return create_literal_df(spark, pillars, HIERARCHY_SCHEMA)


def make_owners_df(spark: SparkSession, *entries: tuple) -> DataFrame:
    """Build the owners table from (acronym, squad, release_train) tuples, assigning `entry_id` in input order."""
    rows = [(n, *entry) for n, entry in enumerate(entries, start=1)]
    return create_literal_df(
        spark,
        rows,
        "entry_id bigint, acronym string, squad string, release_train string",
    )


def make_row_cells(**overrides) -> list:
    """Return the nine cell values of `DEFAULT_ROW` with the overrides applied."""
    return [{**DEFAULT_ROW, **overrides}[name] for name in CELL_HEADERS]


def make_sheet_xml(*rows: list) -> str:
    """Render rows as worksheet XML. Each value is a string, a number, raw cell XML, or None to skip the cell."""

    def render_cell(value, address: str) -> str:
        if isinstance(value, str) and value.startswith("<c"):
            return value.replace("<c", f'<c r="{address}"', 1)
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            render_cell(value, f"{chr(65 + n)}{row_number}")
            for n, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )


def make_workbook(
    sheets: dict[str, str], shared_strings: str = "", date1904: bool = False
) -> bytes:
    """Build an .xlsx file from raw XML, with worksheet files numbered in reverse tab order.

    Style 1 is a built-in date format, 2 is a custom one, and 3 is a number format whose text contains date codes.
    """

    def render_relationships(relationships: list[tuple[str, str]]) -> str:
        elements = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(relationships)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(elements)}</Relationships>'

    sheet_paths = [
        f"xl/worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n + 1}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    workbook_relationships = [
        *(("worksheet", f"/{path}") for path in sheet_paths),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    parts = {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": render_relationships(workbook_relationships),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheets_xml}</sheets></workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
        '<xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for sheet_path, rows in zip(sheet_paths, sheets.values(), strict=True):
        parts[sheet_path] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_simple_workbook(*rows: list, **options) -> bytes:
    return make_workbook({"Data": make_sheet_xml(*rows)}, **options)


def bodies(spark: SparkSession, files: dict[str, bytes | str]) -> DataFrame:
    body_type = (
        "string" if all(isinstance(body, str) for body in files.values()) else "binary"
    )
    return create_literal_df(
        spark, list(files.items()), f"source_path string, body {body_type}"
    )


def save_files(folder: Path, files: dict[str, bytes | str]) -> str:
    for name, body in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(body.encode() if isinstance(body, str) else body)
    return str(folder)


def get_parquet_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under `folder`, to detect which files a job rewrote."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }
