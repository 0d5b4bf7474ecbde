"""Test workbook and CSV reading on hand-written edge cases, and on delivered files against reference readers."""

import csv
import io
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pillarcard.errors import InputError, MissingColumnsError
from pillarcard.kernels.unpack import read_blocks, read_tabs
from pillarcard.plans.deliveries import validate_delivery
from pillarcard.plans.intake import ingest_exports, ingest_workbooks
from pillarcard.queries import files
from pillarcard.runtime import create_literal_df
from pillarcard.sources.workbooks import Sheets, resolve_sheets, validate_workbooks
from tests import plain_readers
from tests.comparison import assert_same_rows, to_tuples
from tests.samples import (
    ALL_HEADERS,
    bodies,
    make_row_cells,
    save_files,
    make_sheet_xml,
    make_simple_workbook,
    make_workbook,
)

CSV_HEADER = ",".join(ALL_HEADERS)


def drop_derived_columns(df):
    return df.drop("source_file", "directorate")


def test_cell_encodings(spark):
    shared_strings = "<si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si><si><t>N/A</t></si><si><t/></si>"
    expected = {
        '<c t="s"><v>0</v></c>': "rich ",
        '<c t="s"><v>1</v></c>': None,
        '<c t="s"><v>2</v></c>': None,
        '<c t="str"><f>A1</f><v>cached</v></c>': "cached",
        "<c><f>1+1</f><v>2</v></c>": "2",
        "<c><f>1+1</f></c>": None,
        '<c t="e"><v>#DIV/0!</v></c>': None,
        '<c t="b"><v>0</v></c>': "false",
        "<c><v>85.299999999999997</v></c>": "85.3",
        "<c><v>1.5E-7</v></c>": "0.00000015",
        "<c><v>2E+23</v></c>": "2" + "0" * 23,
        "<c><v>-0</v></c>": "0",
        '<c s="1"><v>45672.841886574075</v></c>': "2025-01-15 20:12:19",
        '<c s="2"><v>45672.999999</v></c>': "2025-01-16 00:00:00",
        '<c s="2"><v>1</v></c>': "1900-01-01 00:00:00",
        '<c s="3"><v>45672</v></c>': "45672",
        '<c t="d"><v>2025-03-04T05:06:07Z</v></c>': "2025-03-04 05:06:07",
        "a_x000D__x005F_x0041__xD83D__xDE00_": "a\r_x0041_😀",
        " NA": " NA",
    }
    workbook_bytes = make_simple_workbook(
        ALL_HEADERS,
        *(make_row_cells(quantity=cell) for cell in expected),
        shared_strings=shared_strings,
    )
    df = Sheets.open(bodies(spark, {"a.xlsx": workbook_bytes})).rows()
    assert_same_rows(
        df.select("source_row", "quantity"), enumerate(expected.values(), start=2)
    )


def test_multi_block_sheet_drops_only_trailing_empty_rows(spark):
    rows = [make_row_cells(quantity=n) if n % 100 else [] for n in range(2, 2502)]
    workbook_bytes = make_simple_workbook(
        ALL_HEADERS, *rows, ["N/A"], [""], ['<c s="1"/>'], []
    )
    sheets = Sheets.open(
        bodies(
            spark,
            {
                "a.xlsx": workbook_bytes,
                "b.xlsx": make_simple_workbook(["other"], *rows),
            },
        )
    )
    expected = [(n, str(n) if n % 100 and n < 2502 else None) for n in range(2, 2503)]
    assert_same_rows(sheets.rows().select("source_row", "quantity"), expected)
    assert_same_rows(
        sheets.files().select("source_path", "verdict"),
        [("a.xlsx", "ok"), ("b.xlsx", "missing_columns")],
    )


def test_extra_columns_with_duplicate_and_missing_headers(spark):
    headers = [*ALL_HEADERS, "Status", None, "Status.1", 2024, '<c s="2"><v>0</v></c>']
    workbook_bytes = make_simple_workbook(
        headers,
        [
            *make_row_cells(),
            "again",
            "lost",
            '<c t="b"><v>1</v></c>',
            1.5,
            '<c s="1"><v>1.5</v></c>',
        ],
        date1904=True,
    )
    assert_same_rows(
        Sheets.open(bodies(spark, {"a.xlsx": workbook_bytes}))
        .extra_cells()
        .select("header", "cell_kind", "cell_value"),
        [
            ("Status.2", "text", "again"),
            ("Status.1", "boolean", "true"),
            ("2024", "number", "1.5"),
            ("1904-01-01 00:00:00", "date", "1904-01-02 12:00:00"),
        ],
    )


def test_validation_continues_after_corrupt_files(spark):
    # The corrupt files are synthetic.
    valid_workbook = make_simple_workbook(["Sigla", "Squad", "Release Train", "Squad"])
    input_files = {
        "whole": valid_workbook,
        "blank": make_simple_workbook(),
        "header on row 2": make_simple_workbook([], ALL_HEADERS),
        "misspelt": make_simple_workbook(["squad", "Sigla ", "Release Train"]),
        "cut": valid_workbook[:200],
        "empty": b"",
        "no sheets": make_workbook({}),
        "broken at the end": make_workbook(
            {"Data": make_sheet_xml(ALL_HEADERS, *[make_row_cells()] * 1500) + "<row>"}
        ),
        "unknown string": make_simple_workbook(ALL_HEADERS, ['<c t="s"><v>9</v></c>']),
        "endless": make_workbook(
            {
                "Data": make_sheet_xml(ALL_HEADERS)
                + '<row r="99999999999"><c><v>1</v></c></row>'
            }
        ),
    }
    readable = [
        ("whole", "ok", "", "Sigla, Squad, Release Train, Squad.1"),
        ("blank", "missing_columns", "Squad, Release Train, Sigla", ""),
        ("header on row 2", "missing_columns", "Squad, Release Train, Sigla", ""),
        ("misspelt", "missing_columns", "Squad, Sigla", "squad, Sigla , Release Train"),
    ]
    unreadable = [(name, "unreadable", None, None) for name in list(input_files)[4:]]
    assert_same_rows(
        validate_workbooks(bodies(spark, input_files))
        .filter("job = 'repair'")
        .drop("job"),
        readable + unreadable,
    )


def test_decoder_tolerates_single_byte_corruption():
    # The corruption is synthetic. In the ZIP compression method field, 12 and 14 select bzip2 and LZMA.
    workbook_bytes = make_simple_workbook(ALL_HEADERS, make_row_cells())
    corrupt_workbooks = [
        workbook_bytes[:offset] + bytes([value]) + workbook_bytes[offset + 1 :]
        for offset in range(len(workbook_bytes))
        for value in (12, 14, 255)
    ]
    batch = pa.RecordBatch.from_pylist(
        [
            {"source_path": "a", "body": content, "sheet_key": "#0"}
            for content in corrupt_workbooks
        ]
    )
    assert sum(map(len, read_blocks([batch]))) == len(corrupt_workbooks)


def test_streamed_read_matches_buffered_read_and_rejects_corrupt_sheet(monkeypatch):
    rows = [ALL_HEADERS, *(make_row_cells(quantity=n) for n in range(2_500))]
    # The last cell is corrupted on purpose: it references a shared string that does not exist.
    workbooks = {
        "sound": make_simple_workbook(*rows),
        "damaged": make_simple_workbook(*rows, ['<c t="s"><v>7</v></c>']),
    }
    batch = pa.record_batch(
        {
            "source_path": list(workbooks),
            "body": list(workbooks.values()),
            "sheet_key": ["#0"] * 2,
        }
    )
    buffered = pa.Table.from_batches(read_blocks([batch]))
    monkeypatch.setattr("pillarcard.kernels.unpack._HELD_BYTES", 1)
    streamed = pa.Table.from_batches(read_blocks([batch]))
    assert streamed == buffered
    blocks = [
        (block["source_path"], len(block["rows"]), bool(block["problem"]))
        for block in streamed.to_pylist()
    ]
    assert blocks == [
        ("sound", 1001, False),
        ("sound", 1000, False),
        ("sound", 500, False),
        ("damaged", 1, True),
    ]


def test_sheets_are_selected_by_index_or_exact_name(spark):
    workbook_bytes = make_workbook(
        {
            "2024": make_sheet_xml(["cover"]),
            "Data": make_sheet_xml(ALL_HEADERS, [], ['<c t="e"><v>#N/A</v></c>']),
        }
    )
    cover_sheet = ("2024", 1, 0)
    data_sheet = ("Data", 9, 2)
    no_match = (None, None, None)
    expected = {
        **dict.fromkeys(["0", "-0", "-2"], cover_sheet),
        **dict.fromkeys(["1", " +01\xa0", "-1", "Data"], data_sheet),
        **dict.fromkeys(
            ["2024", "2", "-3", "9" * 30, "data", " Data", "1.0", ""], no_match
        ),
    }
    files_df = bodies(spark, {"a": workbook_bytes, "unreadable": b"x"})
    selectors_df = create_literal_df(
        spark, [(selector,) for selector in expected], "selector string"
    )
    assert_same_rows(
        resolve_sheets(files_df, selectors_df),
        [("a", key, *sheet_info) for key, sheet_info in expected.items()],
    )
    assert Sheets.open(files_df, sheet=1).rows().count() == 2


def test_resolves_valid_sheet_after_corrupt_sheet(spark):
    # The corruption is synthetic.
    valid_xml = make_sheet_xml(ALL_HEADERS, make_row_cells(), make_row_cells())
    corrupt_xml = "<row><c>"
    files_df = bodies(
        spark,
        {
            "a": make_workbook({"A": "", "B": corrupt_xml, "C": valid_xml}),
            "b": make_workbook({"B": corrupt_xml}),
        },
    )
    resolved_df = resolve_sheets(
        files_df, create_literal_df(spark, [("B",), ("C",), ("-1",)], "selector string")
    )
    assert_same_rows(
        resolved_df,
        [("a", "B", "B", None, None), ("a", "C", "C", 9, 2), ("a", "-1", "C", 9, 2)],
    )


def test_sheet_dimensions_are_computed_from_decoded_blocks(spark):
    large_sheet_xml = make_sheet_xml(ALL_HEADERS, *[make_row_cells()] * 2_500)
    # The corruption is synthetic.
    workbook_bytes = make_workbook(
        {"A": large_sheet_xml, "B": f"{large_sheet_xml}<row><c>"}
    )
    decoded_batches = read_tabs(
        [
            pa.record_batch(
                {"source_path": ["a"], "body_hash": [0], "body": [workbook_bytes]}
            )
        ]
    )
    blocks = pa.Table.from_batches(decoded_batches).to_pylist()
    assert [len(block["rows"]) for block in blocks if block["sheet_name"] == "A"] == [
        1_001,
        1_000,
        500,
    ]
    workbook_df = bodies(spark, {"a": workbook_bytes})
    same_path_df = bodies(spark, {"a": make_workbook({"A": "", "B": ""})})
    selectors_df = create_literal_df(spark, [("A",), ("B",)], "selector string")
    expected = [("a", "A", "A", 9, 2_500), ("a", "B", "B", None, None)] * 2
    expected += [("a", "A", "A", 0, 0), ("a", "B", "B", 0, 0)]
    assert_same_rows(
        resolve_sheets(
            workbook_df.union(workbook_df).union(same_path_df), selectors_df
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("admit", "extension", "good"),
    [
        (ingest_workbooks, "xlsx", make_simple_workbook(ALL_HEADERS, make_row_cells())),
        (ingest_exports, "csv", f"{CSV_HEADER}\na"),
    ],
    ids=["xlsx", "csv"],
)
def test_hidden_and_empty_files_are_validated(
    spark, tmp_path, output, admit, extension, good
):
    input_files = {"A": good, "_B": good, "_old/.C": good, "EMPTY": b""}
    input_dir = save_files(
        tmp_path / "in",
        {f"{name}.{extension}": content for name, content in input_files.items()},
    )
    ingested = admit(
        spark, [input_dir, f"{input_dir}/_B.{extension}"], output, skip_invalid=True
    )
    assert_same_rows(ingested.rows().select("directorate"), [("A",), ("_B",), (".C",)])
    assert to_tuples(ingested.rejected().select("source_path")) == [
        (f"file:{input_dir}/EMPTY.{extension}",)
    ]
    with pytest.raises(InputError, match=f"EMPTY.{extension} cannot be read"):
        admit(spark, f"{input_dir}/EMPTY.{extension}", output)


def test_delivery_validation_lists_every_file_before_failing(spark, tmp_path):
    input_files = {
        "_a/A+1 %.xlsx": make_simple_workbook(ALL_HEADERS),
        ".b.csv": f"{CSV_HEADER}\nx\ny",
    }
    input_files |= {"c.csv": "Squad", "d": ""}
    with pytest.raises(InputError, match="2 of the delivered files"):
        validate_delivery(
            spark, save_files(tmp_path / "in", input_files), f"{tmp_path}/out"
        )
    manifest = (
        spark.read.parquet(f"{tmp_path}/out/delivered_files")
        .orderBy("file_path")
        .collect()
    )
    assert {row.file_path: row.n_bytes for row in manifest} == {
        name: len(content) for name, content in input_files.items()
    }
    validation_results = [
        (row.usable, row.n_rows, bool(row.reason)) for row in manifest
    ]
    assert validation_results == [
        (True, 2, False),
        (True, 0, False),
        (False, 0, True),
        (False, 0, True),
    ]
    assert manifest[2].available == "Squad"


def test_manifest_includes_every_delivered_file(
    spark, medium_folder, first_sheets, csv_sheets, delivered_books
):
    manifest = files.delivery_folder_gate(spark, medium_folder).collect()
    assert len(manifest) == len(delivered_books) + len(csv_sheets)
    sheets_by_dir = {"xlsx": first_sheets, "_csv": csv_sheets}
    row_counts = Counter(
        f"{subdir}/{row[0]}"
        for subdir in sheets_by_dir
        for row in plain_readers.extract_measurement_rows(sheets_by_dir[subdir])
    )
    assert {row.file_path: row.n_rows for row in manifest if row.n_rows} == row_counts


def test_ingest_workbooks_raises_on_invalid_files_unless_skipped(
    spark, tmp_path, output, caplog
):
    valid_workbook = make_simple_workbook(ALL_HEADERS, make_row_cells())
    input_files = {
        "x=1/DIR Ç+D [100%].XLSX": valid_workbook,
        "b/lacking.xlsx": make_simple_workbook(ALL_HEADERS[:-1]),
        "notes.txt": "?",
    }
    input_dir = save_files(tmp_path / "in", input_files)

    sheets = ingest_workbooks(spark, input_dir, output, skip_invalid=True)
    assert to_tuples(sheets.rows().select("directorate")) == [("DIR Ç+D [100%]",)]
    assert "lacking.xlsx" in caplog.text
    with pytest.raises(
        MissingColumnsError, match="lacking.xlsx lacks required columns: Quantidade"
    ):
        ingest_workbooks(spark, input_dir, output)
    with pytest.raises(InputError, match="notes.txt cannot be read"):
        ingest_workbooks(spark, [f"{input_dir}/x=1", f"{input_dir}/notes.txt"], output)
    with pytest.raises(InputError, match="sheet does not exist"):
        ingest_workbooks(
            spark, f"{input_dir}/x=1/DIR Ç+D [100%].XLSX", output, sheet="Other"
        )
    with pytest.raises(InputError, match="no file"):
        ingest_exports(spark, input_dir, output)


def test_csv_layouts(spark, tmp_path, output):
    # The malformed files are synthetic.
    other_headers = ",".join(
        f'"{header}"' for header in ALL_HEADERS[:-1] if header not in ("Squad", "Sigla")
    )
    records = ' 1 ,"a,""b""\r\n\nc",x\nNA,""\n\n2,5" disk\\' + ",surplus" * 12
    input_files = {
        "good.csv": f"\N{BYTE ORDER MARK}\r\nQuantidade,Squad,Squad,{other_headers}\r\n\r\n{records}",
        "unclosed.csv": f'{CSV_HEADER}\na,b\n"open',
        "trailing.csv": f'{CSV_HEADER}\n"a"b,c\n',
        "semicolons.csv": CSV_HEADER.replace(",", ";"),
        "blank.csv": "\n\n",
        "latin.csv": f"{CSV_HEADER}\nAção".encode("latin-1"),
    }
    exports = ingest_exports(
        spark, save_files(tmp_path / "in", input_files), output, skip_invalid=True
    )
    assert_same_rows(
        exports.rows().select("source_row", "quantity", "squad", "acronym"),
        [
            (2, " 1 ", 'a,"b"\r\n\nc', None),
            (3, None, None, None),
            (4, "2", '5" disk\\', None),
        ],
    )
    assert_same_rows(
        exports.rejected().groupBy("verdict").count(),
        [("unreadable", 4), ("missing_columns", 1)],
    )


def test_delivered_workbook_rows(spark, medium_folder, first_sheets):
    assert_same_rows(
        drop_derived_columns(files.workbook_scan(spark, medium_folder)),
        plain_readers.extract_measurement_rows(first_sheets),
    )


def test_delivered_csv_rows(spark, medium_folder, csv_sheets, at_both_scales):
    assert_same_rows(
        drop_derived_columns(files.csv_scan(spark, medium_folder)),
        plain_readers.extract_measurement_rows(csv_sheets),
    )


def test_delivered_extra_columns(spark, medium_folder, first_sheets):
    scanned_paths = {
        row[0] for row in plain_readers.extract_measurement_rows(first_sheets)
    }
    expected = [
        (path, row_number, header, *cell)
        for path in scanned_paths
        for row_number, record in plain_readers.parse_records(
            first_sheets[path]
        ).items()
        for header, cell in record.items()
        if header not in ALL_HEADERS
    ]
    assert_same_rows(files.workbook_extra_columns(spark, medium_folder), expected)


def test_delivered_workbook_validation_results(
    spark, medium_folder, delivered_books, first_sheets
):
    required_by_job = {
        "score": "Diretoria, Comunidade/Supt, Status, Quantidade, Release Train, Squad, Indicador, Requisito",
        "repair": "Squad, Release Train, Sigla",
        "inventory": "Diretoria, Comunidade/Supt, Indicador, Requisito",
    }
    expected = [
        (path, job, "unreadable", None, None)
        for path in delivered_books.keys() - first_sheets
        for job in required_by_job
    ]
    for path, sheet in first_sheets.items():
        available = list(plain_readers.parse_headers(sheet).values())
        for job, required in required_by_job.items():
            missing = ", ".join(
                header for header in required.split(", ") if header not in available
            )
            expected.append(
                (
                    path,
                    job,
                    "missing_columns" if missing else "ok",
                    missing,
                    ", ".join(available),
                )
            )
    assert_same_rows(files.workbook_validation(spark, medium_folder), expected)


def test_delivered_sheet_dimensions(spark, medium_folder, delivered_books):
    selectors = {
        value or "0"
        for value in pq.read_table(f"{medium_folder}/run_requests.parquet")[
            "sheet"
        ].to_pylist()
    }
    expected = []
    for path, workbook in delivered_books.items():
        for selector in selectors if workbook else ():
            sheet_name = (
                dict(enumerate(workbook)).get(int(selector))
                if selector.isdigit()
                else selector
            )
            sheet = workbook.get(sheet_name)
            expected.append(
                (
                    path,
                    selector,
                    *(
                        (sheet_name, len(sheet[0]), len(sheet) - 1)
                        if sheet
                        else [None] * 3
                    ),
                )
            )
    assert_same_rows(files.workbook_sheet_select(spark, medium_folder), expected)
