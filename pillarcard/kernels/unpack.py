"""Parse .xlsx files into blocks of raw cells. The cell values are interpreted later in Spark."""

import io
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

from pillarcard.kernels.pack import SHEET_END, SHEET_START

# Single-character cell type codes.
EMPTY = "-"
TEXT = "t"
NUMBER = "n"
DATE = "d"
BOOLEAN = "b"
ERROR = "e"

# Sheet size limits defined by the .xlsx format. They bound the work done by a single task.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

_ROW_TYPE = pa.struct(
    [
        ("source_row", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("kinds", pa.string()),
    ]
)
BLOCK_SCHEMA = pa.schema(
    [
        ("source_path", pa.string()),
        ("problem", pa.string()),
        ("sheet_name", pa.string()),
        ("date1904", pa.bool_()),
        ("header", _ROW_TYPE),
        ("rows", pa.list_(_ROW_TYPE)),
    ]
)
TAB_SCHEMA = pa.schema(
    [
        ("source_path", pa.string()),
        ("body_hash", pa.int64()),
        ("keys", pa.list_(pa.string())),
        ("sheet_name", pa.string()),
        ("rows", pa.list_(_ROW_TYPE)),
    ]
)

_BLANK_HEADER = (1, [], "")
_BLOCK_ROWS = 1000
_BATCH_BYTES = 8 << 20
_HELD_BYTES = 32 << 20
_PIECE_BYTES = 1 << 20

# Exceptions that a corrupt file can raise. The file is already in memory, so even an OSError indicates bad content.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Ids of the built-in date and time formats, and the literal or display-only parts of a custom format code.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL_PATTERN = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE
)
_ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")

# Matches the XML after '<c' for an unstyled number, or for text that an XML parser would neither alter nor reject.
_SIMPLE_CELL_PATTERN = re.compile(
    r"><v>([-+.0-9E]+)</v></c>"
    r'| t="inlineStr"><is><t xml:space="preserve">([^<>&\x00-\x1f\ufffe\uffff]*)</t></is></c>'
)


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse (source_path, body, sheet key or list of keys) rows into `BLOCK_SCHEMA` rows.

    Row 1 is always emitted for each file and key, even if only as a blank placeholder alongside a `problem`.
    """
    pending_blocks, n_bytes = [], 0
    for path, body, key_or_keys in _iter_records(batches):
        keys = key_or_keys if isinstance(key_or_keys, list) else [key_or_keys]
        for block in (
            block for key in keys for block in _read_validated_blocks(path, body, key)
        ):
            pending_blocks.append(block)
            n_bytes += block.nbytes
            if n_bytes > _BATCH_BYTES:
                yield pa.concat_batches(pending_blocks)
                pending_blocks, n_bytes = [], 0
    if pending_blocks:
        yield pa.concat_batches(pending_blocks)


def read_tabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse (source_path, body_hash, body) rows into `TAB_SCHEMA` blocks for every sheet, starting at row 1.

    A corrupt sheet ends with a block whose `rows` is null. Files that cannot be opened are skipped.
    """
    for path, body_hash, body in _iter_records(batches):
        try:
            workbook = _Workbook(body)
        except _CORRUPT_FILE_ERRORS:
            continue
        for keys, name, part in workbook.tabs:
            for rows in _iter_tab_blocks(workbook, part):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(
                        [(path, body_hash, keys, name, rows)], pa.struct(TAB_SCHEMA)
                    )
                )


def _iter_tab_blocks(workbook: "_Workbook", part: str) -> Iterator[list | None]:
    try:
        rows = workbook.rows(part)
        yield [next(rows, _BLANK_HEADER), *islice(rows, _BLOCK_ROWS)]
        while chunk := list(islice(rows, _BLOCK_ROWS)):
            yield chunk
    except _CORRUPT_FILE_ERRORS:
        yield None


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for scalars in zip(*batch.columns, strict=True):
            yield [scalar.as_py() for scalar in scalars]


def _block(**fields) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([fields], BLOCK_SCHEMA)


def _read_validated_blocks(
    path: str, body: bytes, key: str
) -> Iterable[pa.RecordBatch]:
    """Return a sheet's blocks, or a single error block if any part of the sheet is corrupt.

    A sheet that is too large to buffer is parsed twice: once to validate it, and again to stream its blocks.
    """
    buffered_blocks, n_bytes = [], 0
    try:
        for block in _iter_sheet_blocks(path, body, key):
            n_bytes += block.nbytes
            if n_bytes <= _HELD_BYTES:
                buffered_blocks.append(block)
    except _CORRUPT_FILE_ERRORS as error:
        return [
            _block(
                source_path=path,
                rows=[_BLANK_HEADER],
                problem=f"{type(error).__name__}: {error}",
            )
        ]
    return (
        buffered_blocks
        if n_bytes <= _HELD_BYTES
        else _iter_sheet_blocks(path, body, key)
    )


def _iter_sheet_blocks(path: str, body: bytes, key: str) -> Iterator[pa.RecordBatch]:
    workbook = _Workbook(body)
    name, part = next(
        ((name, part) for keys, name, part in workbook.tabs if key in keys),
        (None, None),
    )
    rows = workbook.rows(part) if part else iter(())
    header = next(rows, _BLANK_HEADER)
    chunk = [header, *islice(rows, _BLOCK_ROWS)]
    while chunk:
        yield _block(
            source_path=path,
            sheet_name=name,
            date1904=workbook.date1904,
            header=header,
            rows=chunk,
        )
        chunk = list(islice(rows, _BLOCK_ROWS))


class _Workbook:
    """Minimal .xlsx reader that loads only the package parts needed to read cells."""

    def __init__(self, body: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(body))
        workbook_part = {
            rel_type: part for rel_type, part in self._related("").values()
        }["officeDocument"]
        relationships = self._related(workbook_part)
        root = ElementTree.fromstring(self.archive.read(workbook_part))
        self.date1904 = any(
            node.get("date1904") in ("1", "true")
            for node in root.iterfind("{*}workbookPr")
        )

        sheets = {}
        for node in root.iterfind("{*}sheets/{*}sheet"):
            rel_type, part = relationships[
                {key.rpartition("}")[2]: value for key, value in node.items()}["id"]
            ]
            if rel_type == "worksheet":
                sheets.setdefault(_unescape_text(node.get("name", "")), part)
        if not sheets:
            raise ValueError("the workbook has no sheet")
        self.tabs = [
            ([f"#{index}", f"#{index - len(sheets)}", f"={name}"], name, part)
            for index, (name, part) in enumerate(sheets.items())
        ]
        parts = dict(relationships.values())
        string_items = (
            self._children(parts["sharedStrings"], "*")
            if "sharedStrings" in parts
            else ()
        )
        self.strings = [_parse_rich_text(item) for item in string_items]
        self.date_styles = (
            self._date_styles(parts["styles"]) if "styles" in parts else set()
        )

    def rows(self, part: str) -> Iterator[tuple[int, list[str | None], str]]:
        """Yield (row number, cells, kinds) for each row from row 1 to the last non-empty row."""
        n_compact_rows = 0
        try:
            for row in self._compact_rows(part):
                n_compact_rows += 1
                yield row
        except _CORRUPT_FILE_ERRORS:
            yield from islice(self._parsed_rows(part), n_compact_rows, None)

    def _compact_rows(self, part: str) -> Iterator[tuple[int, list[str | None], str]]:
        """Yield the rows of a sheet in the compact layout that `pack` writes, with no gaps or cell references.

        Equal values have identical XML in this layout, so each distinct cell is decoded only once per chunk.
        Raises `ValueError` for any other layout.
        """
        with self.archive.open(part) as stream:
            if stream.read(len(SHEET_START)) != SHEET_START:
                raise ValueError("the sheet does not start with its rows")
            row_no, remainder = 0, b""
            while len(remainder) <= _PIECE_BYTES and (
                chunk := stream.read(_PIECE_BYTES)
            ):
                *lines, remainder = (remainder + chunk).split(b"</row>")
                parse_cell = cache(self._compact_value)
                for line in lines:
                    row_no += 1
                    row_tag, *fragments = line.decode().split("<c")
                    cells, kinds = zip(*map(parse_cell, fragments), strict=True)
                    if (
                        row_tag != f'<row r="{row_no}">'
                        or row_no > MAX_ROWS
                        or not any(cells)
                    ):
                        raise ValueError(f"row {row_no} is not compact")
                    yield row_no, list(cells), "".join(kinds)
        if remainder != SHEET_END:
            raise ValueError("the sheet does not end with its rows")

    def _compact_value(self, fragment: str) -> tuple[str | None, str]:
        if match := _SIMPLE_CELL_PATTERN.fullmatch(fragment):
            return (
                self._number(match[1], "0")
                if match[1]
                else (_unescape_text(match[2]), TEXT)
            )
        cell = ElementTree.fromstring(f'<c xmlns="sheet"{fragment}')
        if "r" in cell.attrib:
            raise ValueError("the cell has an address")
        return self._value(cell)

    def _parsed_rows(self, part: str) -> Iterator[tuple[int, list[str | None], str]]:
        row_no = last_emitted_row = 0
        column_indexes = {}
        for row in self._children(part, "*/{*}sheetData"):
            row_no = int(row.get("r") or row_no + 1)
            cells, kinds = [], []
            for cell in row:
                if letters := cell.get("r", "").rstrip("0123456789"):
                    if letters not in column_indexes:
                        column_indexes[letters] = _column_index(letters)
                    if gap := column_indexes[letters] - len(cells):
                        if gap < 0:
                            raise ValueError(f"cell {cell.get('r')} is out of order")
                        cells += [None] * gap
                        kinds += EMPTY * gap
                text, kind = self._value(cell)
                cells.append(text)
                kinds.append(kind)
            if any(cells):
                if not last_emitted_row < row_no <= MAX_ROWS:
                    raise ValueError(
                        f"row {row_no} is out of order or beyond the end of a sheet"
                    )
                yield from (
                    (blank_row_no, [], "")
                    for blank_row_no in range(last_emitted_row + 1, row_no)
                )
                yield row_no, cells, "".join(kinds)
                last_emitted_row = row_no

    def _value(self, cell: ElementTree.Element) -> tuple[str | None, str]:
        cell_type, text = cell.get("t", "n"), None
        for child in cell:
            if child.tag.endswith("}v"):
                text = child.text
            elif child.tag.endswith("}is"):
                return _parse_rich_text(child), TEXT
        if text is None:
            return None, EMPTY
        if cell_type == "s":
            return self.strings[int(text)], TEXT
        if cell_type == "n":
            return self._number(text, cell.get("s", "0"))
        if cell_type == "b":
            return "1" if text.strip() in ("1", "true") else "0", BOOLEAN
        if cell_type == "d":
            epoch = datetime(1904, 1, 1) if self.date1904 else datetime(1899, 12, 30)
            timestamp = datetime.fromisoformat(
                text if "-" in text else f"{epoch.date()}T{text.lstrip('T')}"
            )
            return (
                _plain_decimal(
                    (timestamp.replace(tzinfo=None) - epoch) / timedelta(days=1)
                ),
                DATE,
            )
        return _unescape_text(text), ERROR if cell_type == "e" else TEXT

    def _number(self, text: str, style: str) -> tuple[str, str]:
        if not math.isfinite(value := float(text)):
            return "#NUM!", ERROR
        return _plain_decimal(value), DATE if style in self.date_styles else NUMBER

    def _children(self, part: str, parent_path: str) -> Iterator[ElementTree.Element]:
        """Stream the children of an element in a part, parsing incrementally and discarding them once yielded."""
        builder = ElementTree.TreeBuilder()
        wrapper = builder.start("holder", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(part) as stream:
            while chunk := stream.read(1 << 16):
                parser.feed(chunk)
                if (parent := wrapper.find(parent_path)) is not None:
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from wrapper.iterfind(f"{parent_path}/*")

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship id of a part to its (relationship type, target part)."""
        folder, name = posixpath.split(part)
        root = ElementTree.fromstring(
            self.archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        return {
            node.attrib["Id"]: (
                posixpath.basename(node.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join("/", folder, node.attrib["Target"])
                ).lstrip("/"),
            )
            for node in root
        }

    def _date_styles(self, part: str) -> set[str]:
        root = ElementTree.fromstring(self.archive.read(part))
        is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for node in root.iterfind("{*}numFmts/{*}numFmt"):
            format_symbols = _FORMAT_LITERAL_PATTERN.sub(
                "", node.get("formatCode", "")
            ).lower()
            is_date_format[node.get("numFmtId")] = any(
                letter in format_symbols for letter in "ymdhs"
            )
        styles = enumerate(root.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in styles
            if is_date_format.get(style.get("numFmtId"))
        }


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate the text runs of a string item, ignoring phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return _unescape_text(text)


def _unescape_text(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _plain_decimal(value: float) -> str:
    """Format a float as the shortest string that round-trips, without scientific notation."""
    shortest = repr(value + 0.0)
    return (
        format(Decimal(shortest), "f") if "e" in shortest else shortest
    ).removesuffix(".0")


def _column_index(letters: str) -> int:
    column_no = 0
    for letter in letters.upper():
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if not 1 <= column_no <= MAX_COLUMNS:
        raise ValueError(f"a sheet has no column {letters}")
    return column_no - 1
