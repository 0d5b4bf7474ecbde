"""Tests for bulk encoding and decoding of worksheets."""

import io
import zipfile
from unittest.mock import patch

import pyarrow as pa
import pytest

from pillarcard.kernels import pack, unpack

SHEET_XML_PATH = "xl/worksheets/sheet1.xml"


def pack_workbook(folder, rows, batch_size=700):
    n_rows = len(rows)
    columns = {
        "file": ["a.xlsx"] * n_rows,
        "sheet_no": [0] * n_rows,
        "xml": rows,
        "date1904": [False] * n_rows,
    }
    (manifest,) = pack.write_workbooks(
        pa.table(columns).to_batches(batch_size),
        folder.as_uri(),
        [("Data", "<t>H</t>")],
    )
    assert manifest.to_pylist() == [{"file": "a.xlsx", "sheet_rows": [n_rows]}]
    return (folder / "a.xlsx").read_bytes()


def unpack_rows(workbook_bytes):
    blocks = [
        block
        for batch in unpack._read_validated_blocks("a.xlsx", workbook_bytes, "#0")
        for block in batch.to_pylist()
    ]
    return blocks[0]["problem"] or [
        tuple(row.values()) for block in blocks for row in block["rows"]
    ]


def patch_workbook(workbook_bytes, old, new):
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook_bytes)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        assert old in source.read(SHEET_XML_PATH)
        for name in source.namelist():
            target.writestr(
                name,
                (
                    source.read(name).replace(old, new)
                    if name == SHEET_XML_PATH
                    else source.read(name)
                ),
            )
    return buffer.getvalue()


def test_identical_cells_in_written_sheet_are_decoded_once(tmp_path):
    workbook_bytes = pack_workbook(
        tmp_path, [f"<t>a &amp; b</t><c/><c><v>{n % 3}.0</v></c>" for n in range(3000)]
    )
    with patch.object(
        unpack, "_plain_decimal", wraps=unpack._plain_decimal
    ) as decode_spy:
        rows = unpack_rows(workbook_bytes)
    assert rows == [
        (1, ["H"], "t"),
        *((n + 2, ["a & b", None, str(n % 3)], "t-n") for n in range(3000)),
    ]
    assert decode_spy.call_count == 3


def test_writer_escapes_invalid_xml_characters(tmp_path):
    # The control characters and invalid UTF-8 are synthetic.
    texts = [
        f" a{chr(code)}"
        for code in (*range(13), *range(14, 33), 0xFFFE, 0xFFFF, 0x1F600)
    ]
    texts += ["_x0041_", "_x0041\x01"]
    rows = pa.array(
        [*(f"<t>{text}</t>".encode() for text in texts), b"<t>a\xff</t>"]
    ).view(pa.string())
    assert [cells[0] for _, cells, _ in unpack_rows(pack_workbook(tmp_path, rows))] == [
        "H",
        *texts,
        "a" + chr(0xFFFD),
    ]


# These edits to the written sheet are synthetic, and some of them corrupt it.
@pytest.mark.parametrize(
    ("old", "new"),
    [
        (b"<c><v>5<", b'<c r="D7"><v>5<'),
        (b"<c><v>5<", b'<c s="1"><v>5<'),
        (b"<c><v>5<", b'<c t="b"><v>1<'),
        (b"<v>5<", b"<v>1E999<"),
        (b"<v>5<", b"<v>1.2.3<"),
        (b"<v>5</v></c>", b"<v>5</v>"),
        (b">t5<", b"><"),
        (b">t5<", b">a\r\nb&#13;<"),
        (b">t5<", b"><![CDATA[</row><c/>]]><"),
        (b">t5<", b">\x01<"),
        (b">t5<", b">\xff<"),
        (b'<row r="10">', b'<row r="14">'),
        (b'<row r="10">', b'<row r="3">'),
        (b"</sheetData>", b'<row r="11"><c/></row><row r="12"></row></sheetData>'),
        (b"</sheetData>", b"</sheetData><pageMargins/>"),
        (b"</worksheet>", b""),
    ],
)
def test_reading_edited_sheet_matches_xml_parser_fallback(
    tmp_path, monkeypatch, old, new
):
    workbook_bytes = patch_workbook(
        pack_workbook(tmp_path, [f"<t>t{n}</t><c><v>{n}</v></c>" for n in range(9)]),
        old,
        new,
    )
    monkeypatch.setattr(unpack, "_PIECE_BYTES", 256)
    with patch.object(unpack._Workbook, "_compact_rows", side_effect=ValueError):
        expected = unpack_rows(workbook_bytes)
    assert unpack_rows(workbook_bytes) == expected
