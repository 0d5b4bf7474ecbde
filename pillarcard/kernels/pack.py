"""Write sheet rows that Spark has rendered as XML and sorted to .xlsx files on shared storage."""

import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from xml.sax.saxutils import quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pillarcard.kernels.storage import resolve_filesystem, open_atomic_output

MANIFEST_SCHEMA = "file string, sheet_rows array<bigint>"

# Index of the date style in `_STYLES_XML`.
DATE_STYLE = 1

# Text cells use short tags during the shuffle. They are written as inline strings, which spreadsheet applications
# never evaluate as formulas, even if they start with '='.
SHORT_TEXT_CELL_TAGS = ("<t>", "</t>")
_TEXT_CELL_TAGS = ('<c t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")

# Characters that are illegal in XML, and literal text that a reader would mistake for an escape sequence.
_ILLEGAL_XML_CODE_POINTS = (
    *range(0x09),
    0x0B,
    0x0C,
    *range(0x0E, 0x20),
    0xFFFE,
    0xFFFF,
)
_ESCAPE_PREFIX_PATTERN = re.compile(rb"_(?=x[0-9A-Fa-f]{4})")

_SCHEMAS_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMAS_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMAS_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
SHEET_START, SHEET_END = (
    f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode(),
    b"</sheetData></worksheet>",
)
_STYLES_XML = (
    f'<styleSheet xmlns="{_MAIN_NS}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0"/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0" xfId="0"/><xf numFmtId="164" xfId="0" applyNumberFormat="1"/></cellXfs>'
    "</styleSheet>"
)

# Some spreadsheet applications reject ZIP64 entries. ZIP64 must be enabled before an entry is written,
# so each sheet is buffered up to this size and only larger sheets use it.
_ZIP64_THRESHOLD_BYTES = 256 << 20
_ROWS_PER_CHUNK = 500


def write_workbooks(
    batches: Iterator[pa.RecordBatch], folder: str, sheets: Sequence[tuple[str, str]]
) -> Iterator[pa.RecordBatch]:
    """Write sorted (file, sheet_no, xml, date1904) rows and yield one `MANIFEST_SCHEMA` row per file.

    `sheets` lists each sheet's name and header XML. A row with null XML is a placeholder that only ensures its file
    is created.
    """
    filesystem, root = resolve_filesystem(folder)
    for name, runs in groupby(
        chain.from_iterable(map(_iter_sheet_runs, batches)), itemgetter(0)
    ):
        with open_atomic_output(filesystem, posixpath.join(root, name)) as stream:
            sheet_rows = _write_package(stream, sheets, runs)
        yield pa.record_batch({"file": [name], "sheet_rows": [sheet_rows]})


def _iter_sheet_runs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, int, pa.Array, bool]]:
    """Yield (file, sheet_no, xml array, date1904) for each run of consecutive rows that belong to the same sheet."""
    if not len(batch):
        return
    files, sheet_nos, xml, date1904 = batch.columns
    is_boundary = pc.or_(
        *(pc.not_equal(column[1:], column[:-1]) for column in (files, sheet_nos))
    )
    for start, end in pairwise(
        [
            0,
            *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()),
            len(batch),
        ]
    ):
        yield files[start].as_py(), sheet_nos[start].as_py(), xml[
            start:end
        ].drop_null(), date1904[start].as_py()


def _write_package(
    stream, sheets: Sequence[tuple[str, str]], runs: Iterator[tuple]
) -> list[int]:
    first_run = next(runs)
    date1904 = first_run[3]
    row_counts = {}
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for part, xml in _build_static_parts(
            [name for name, _ in sheets], date1904
        ).items():
            with archive.open(part, "w") as member:
                member.write((_XML_DECLARATION + xml).encode())
        for sheet_no, sheet_runs in groupby(chain([first_run], runs), itemgetter(1)):
            row_counts[sheet_no] = _write_sheet(
                archive, sheet_no, sheets[sheet_no][1], map(itemgetter(2), sheet_runs)
            )
        for sheet_no in sorted(set(range(len(sheets))) - set(row_counts)):
            row_counts[sheet_no] = _write_sheet(
                archive, sheet_no, sheets[sheet_no][1], ()
            )
    return [row_counts[sheet_no] for sheet_no in range(len(sheets))]


def _write_sheet(
    archive: zipfile.ZipFile, sheet_no: int, header: str, runs: Iterable[pa.Array]
) -> int:
    """Write one sheet and return its row count, excluding the first row."""
    n_rows = 0

    def iter_xml_chunks() -> Iterator[bytes]:
        nonlocal n_rows
        for rows in chain([pa.array([header])] if header else [], runs):
            for start in range(0, len(rows), _ROWS_PER_CHUNK):
                yield _expand_row_xml(
                    rows[start : start + _ROWS_PER_CHUNK], n_rows + start + 1
                )
            n_rows += len(rows)

    chunks, buffer = iter_xml_chunks(), bytearray(SHEET_START)
    while len(buffer) <= _ZIP64_THRESHOLD_BYTES and (chunk := next(chunks, None)):
        buffer += chunk
    part = f"xl/worksheets/sheet{sheet_no + 1}.xml"
    with archive.open(
        part, "w", force_zip64=len(buffer) > _ZIP64_THRESHOLD_BYTES
    ) as member:
        member.writelines(chain([buffer], chunks, [SHEET_END]))
    return max(n_rows - 1, 0)


def _expand_row_xml(rows: pa.Array, first_row_no: int) -> bytes:
    row_nos = pa.array(np.arange(first_row_no, first_row_no + len(rows))).cast(
        pa.string()
    )
    lines = pc.binary_join_element_wise(
        '<row r="', row_nos, '">', rows.cast(pa.string()), "</row>", ""
    )
    xml = _escape_illegal_xml_chars(
        pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "")[
            0
        ].as_buffer()
    )
    for short_tag, full_tag in zip(SHORT_TEXT_CELL_TAGS, _TEXT_CELL_TAGS, strict=True):
        xml = xml.replace(short_tag.encode(), full_tag.encode())
    return xml


def _escape_illegal_xml_chars(rows: pa.Buffer) -> bytes:
    """Return the rows as valid UTF-8, with illegal XML characters escaped as '_xHHHH_'."""
    xml = _ESCAPE_PREFIX_PATTERN.sub(b"_x005F_", str(rows, errors="replace").encode())
    for code_point in _ILLEGAL_XML_CODE_POINTS:
        if (char_bytes := chr(code_point).encode())[0] in xml:
            xml = xml.replace(char_bytes, b"_x%04X_" % code_point)
    return xml


def _build_static_parts(sheet_names: Sequence[str], date1904: bool) -> dict[str, str]:
    parts = [
        ("worksheet", f"worksheets/sheet{sheet_id}.xml")
        for sheet_id in range(1, len(sheet_names) + 1)
    ]
    parts.append(("styles", "styles.xml"))
    overrides = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part_type, part in [("sheet.main", "workbook.xml"), *parts]
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, name in enumerate(sheet_names, start=1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMAS_BASE_URL}/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(parts),
        "xl/styles.xml": _STYLES_XML,
    }


def _build_relationships_xml(parts: Sequence[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{part}"/>'
        for rel_id, (rel_type, part) in enumerate(parts, start=1)
    )
    return f'<Relationships xmlns="{_SCHEMAS_BASE_URL}/package/2006/relationships">{relationships}</Relationships>'
