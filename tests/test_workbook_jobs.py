"""Tests for jobs that write workbooks. Files are read with a reference reader and scores are checked against SQL."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pillarcard.cli import main
from pillarcard.kernels import pack
from pillarcard.plans.deliveries import repair_in_place
from pillarcard.plans.spreadsheets import repair_workbooks, score_workbooks
from pillarcard.queries import files, owners_sql, scores_sql, weights_sql
from pillarcard.queries.tables_sql import build_query
from pillarcard.schema import CELL_HEADERS
from tests import plain_readers
from tests.comparison import (
    insert_measurements,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    to_tuples,
)
from tests.faults import InjectedFailure
from tests.samples import (
    ALL_HEADERS,
    UNIDENTIFIED,
    bodies,
    make_row_cells,
    make_hierarchy_df,
    make_measurements_df,
    make_owners_df,
    save_files,
    make_simple_workbook,
)

SHEETS = [
    "Dados Filtrados",
    "Resumo",
    "Visao Indicadores",
    "Visao Pilares",
    "Config Pilares",
]
WEIGHTS = """[{"Pilar": "P", "Peso Pilar %": 50, "Indicadores": [
    {"Indicador": "I1", "Peso Indicador %": 100, "Requisitos": [{"Requisito": "R1", "Peso Requisito %": 100}]}]}]"""


@pytest.fixture
def database_of_workbooks(medium_folder, first_sheets):
    """Return a DuckDB connection factory that loads measurements from workbooks with the required headers."""

    def connect(required_headers: list[str]):
        conn = connect_duckdb(medium_folder)
        conn.execute("DELETE FROM measurements")
        insert_measurements(
            conn, plain_readers.extract_measurement_rows(first_sheets, required_headers)
        )
        return conn

    return connect


def read_output_workbook(folder, relative_path: str) -> dict:
    return plain_readers.read_workbook(Path(folder, relative_path).read_bytes())


def list_workbooks(folder) -> list[str]:
    return sorted(
        str(path.relative_to(folder)) for path in Path(folder).rglob("*.xlsx")
    )


def test_score_workbooks_matches_sql(spark, medium_folder, database_of_workbooks):
    conn = database_of_workbooks(plain_readers.SCORE_HEADERS)
    assert_matches_sql(
        files.score_workbooks(spark, medium_folder), conn, scores_sql.SCORE_REPORT
    )


def test_suggest_weights_from_workbooks_matches_sql(
    spark, medium_folder, database_of_workbooks
):
    conn = database_of_workbooks(
        ["Diretoria", "Comunidade/Supt", "Indicador", "Requisito"]
    )
    suggested_df = files.suggest_weights_from_workbooks(spark, medium_folder)
    assert_matches_sql(suggested_df, conn, weights_sql.SUGGEST_WEIGHTS)


def test_repair_workbooks_matches_sql(spark, medium_folder, database_of_workbooks):
    value_columns = ", ".join(CELL_HEADERS)
    expected_sql = f"""
        SELECT source_path, source_row, repaired_name AS output_name, {value_columns}
        FROM ({owners_sql.REPAIR_OWNERSHIP}) JOIN ({scores_sql.SOURCE_PROVENANCE}) USING (source_path)
        WHERE coalesce({value_columns}) IS NOT NULL"""
    conn = database_of_workbooks(["Squad", "Release Train", "Sigla"])
    assert_matches_sql(files.repair_workbooks(spark, medium_folder), conn, expected_sql)


def test_workbook_workflow_matches_sql(spark, medium_folder, database_of_workbooks):
    conn = database_of_workbooks(ALL_HEADERS)
    conn.execute(
        f"CREATE OR REPLACE TABLE measurements AS {owners_sql.REPAIR_OWNERSHIP}"
    )
    assert_matches_sql(
        files.workbook_workflow(spark, medium_folder), conn, scores_sql.SCORE_REPORT
    )


def test_union_of_landed_workbook_and_csv_sources_matches_sql(
    spark, medium_folder, first_sheets, csv_sheets
):
    conn = connect_duckdb(medium_folder)
    conn.execute("ALTER TABLE measurements ADD source VARCHAR")
    conn.execute("UPDATE measurements SET source = 'landed'")
    for source, sheets in (("workbook", first_sheets), ("csv", csv_sheets)):
        insert_measurements(conn, plain_readers.extract_measurement_rows(sheets))
        conn.execute(
            f"UPDATE measurements SET source = '{source}' WHERE source IS NULL"
        )
    keys = "release_train, squad, indicator, requirement"
    counts = ", ".join(
        f"count(*) FILTER (source = '{name}') AS n_{name}"
        for name in ("landed", "workbook", "csv")
    )
    expected_sql = f"SELECT * FROM team_summary JOIN (SELECT {keys}, {counts} FROM counted GROUP BY {keys}) USING ({keys})"
    assert_matches_sql(
        files.union_sources(spark, medium_folder), conn, build_query(expected_sql)
    )


def test_release_train_workbooks_contain_sorted_scores(spark, odd_folder):
    sheets = [
        (
            "Resumo",
            scores_sql.REQUIREMENT_SCORES,
            "indicator, requirement, match_no",
            "indicator, requirement, requirement_score",
        ),
        (
            "Visao Indicadores",
            scores_sql.INDICATOR_SCORES,
            "pillar, indicator, pillar_weight, indicator_weight",
            "indicator, NULL, indicator_score",
        ),
        (
            "Visao Pilares",
            scores_sql.SCORE_REPORT,
            "pillar, pillar_weight",
            "NULL, NULL, pillar_score",
        ),
    ]
    expected_sql = " UNION ALL ".join(
        f"""SELECT release_train, '{name}' AS sheet,
            row_number() OVER (PARTITION BY release_train ORDER BY squad, {sort_keys}) AS row_no,
            squad, pillar, {columns} AS score FROM ({subquery})"""
        for name, subquery, sort_keys, columns in sheets
    )
    assert_matches_sql(
        files.report_workbooks_by_train(spark, odd_folder),
        connect_duckdb(odd_folder),
        expected_sql,
    )


def test_only_latest_repaired_copies_are_scored(spark, tmp_path, output):
    def make_workbook(percentage):
        return make_simple_workbook(
            ALL_HEADERS, make_row_cells(status="Percentual obtido", quantity=percentage)
        )

    save_files(
        tmp_path / "v1",
        {"DIR A.xlsx": make_workbook(40), "late/DIR B.xlsx": make_workbook(5)},
    )
    save_files(tmp_path / "v2", {"DIR A.xlsx": make_workbook(50)})
    for input_path in ("v1", "v2/DIR A.xlsx"):
        repair_workbooks(spark, tmp_path / input_path, make_owners_df(spark), output)
    assert list_workbooks(output) == [
        "DIR A_squads_atualizadas.xlsx",
        "late/DIR B_squads_atualizadas.xlsx",
    ]

    score_workbooks(
        spark, output, make_hierarchy_df(spark), f"{tmp_path}/report", name="all"
    )
    pillar_sheet = read_output_workbook(tmp_path, "report/all_filtrado.xlsx")[SHEETS[3]]
    assert plain_readers.parse_records(pillar_sheet)[2]["Percentual obtido"] == (
        "number",
        "50",
    )


def test_repaired_copies_are_written_to_source_folder_unless_names_collide(
    spark, tmp_path, output
):
    valid_workbook = make_simple_workbook(
        ALL_HEADERS, make_row_cells(squad=UNIDENTIFIED), [], make_row_cells()
    )
    names = ["é+1 %/A.xlsx", "B.xlsx", "B_squads_atualizadas.xlsx", "C.xlsx", "C.XLSX"]
    input_dir = save_files(
        tmp_path / "in", dict.fromkeys(names, valid_workbook) | {"D.xlsx": b""}
    )
    owners_df = make_owners_df(spark, ("AAA", "S", "RT"))
    copy_names = ["A_squads_atualizadas.xlsx", f"B{'_squads_atualizadas' * 2}.xlsx"]
    expected = [
        (names[0], "written", f"é+1 %/{copy_names[0]}", 2, 1),
        (names[2], "written", copy_names[1], 2, 1),
    ]
    expected += [
        (name, "name_clash", None, None, None) for name in (names[1], *names[3:])
    ]
    for _ in range(2):
        outcomes_df = repair_in_place(
            spark, input_dir, owners_df, output, skip_invalid=True
        )
        assert_same_rows(
            outcomes_df, [*expected, ("D.xlsx", "unreadable", None, None, None)]
        )
    assert len(list_workbooks(input_dir)) == 7
    assert all(Path(input_dir, name).read_bytes() == valid_workbook for name in names)

    repair_in_place(
        spark,
        [f"{input_dir}/{names[0]}", f"{input_dir}/{names[2]}"],
        owners_df,
        output,
        copies_to=f"{tmp_path}/flat",
    )
    assert list_workbooks(tmp_path / "flat") == copy_names


def test_findings_csv_round_trip_preserves_rows_and_order(spark, odd_folder):
    expected_sql = f"""
        SELECT 'unmatched_acronyms' AS list_name, row_number() OVER (ORDER BY source_path, acronym) AS record_no,
            source_path, acronym, NULL AS indicator, NULL AS requirement, n_rows FROM ({owners_sql.UNMATCHED_ACRONYMS})
        UNION ALL SELECT 'requirement_inventory', row_number() OVER (ORDER BY indicator, requirement),
            NULL, NULL, indicator, requirement, n_rows FROM ({weights_sql.REQUIREMENT_INVENTORY})"""
    assert_matches_sql(
        files.findings_csv_export(spark, odd_folder),
        connect_duckdb(odd_folder),
        expected_sql,
    )


def test_task_failure_during_write_leaves_existing_workbook_intact(tmp_path):
    def generate_batches(value: int, should_fail: bool):
        yield pa.record_batch(
            {
                "file": ["a.xlsx"],
                "sheet_no": [0],
                "xml": [f"<c><v>{value}</v></c>"],
                "date1904": [False],
            }
        )
        if should_fail:
            raise InjectedFailure

    def write(value: int, should_fail: bool = False) -> None:
        list(
            pack.write_workbooks(
                generate_batches(value, should_fail), tmp_path.as_uri(), [("Data", "")]
            )
        )

    write(1)
    with pytest.raises(InjectedFailure):
        write(2, should_fail=True)
    assert read_output_workbook(tmp_path, "a.xlsx") == {"Data": [{0: ("number", "1")}]}
    write(2)
    assert read_output_workbook(tmp_path, "a.xlsx") == {"Data": [{0: ("number", "2")}]}


def test_workbook_repair_changes_only_team_columns(spark, output):
    headers = ["When", "Sigla", None, "Squad", "Flag", "Squad", "Release Train"]
    matched_row = [
        '<c s="2"><v>44000.123456789</v></c>',
        " abc",
        1.5,
        UNIDENTIFIED,
        '<c t="b"><v>1</v></c>',
    ]
    unmatched_row = [
        '<c t="e"><v>#REF!</v></c>',
        123,
        "N/A",
        UNIDENTIFIED,
        "=a\nb",
        UNIDENTIFIED,
        "RT",
    ]
    original = make_simple_workbook(
        headers, matched_row, [], unmatched_row, date1904=True
    )
    expected = make_simple_workbook(
        headers,
        [*matched_row[:3], "A & B", matched_row[4], None, "RT-A"],
        [],
        unmatched_row,
        date1904=True,
    )
    inputs = {
        "1/A.xlsx": original,
        "2/A.xlsx": make_simple_workbook(headers),
        "../1/A.XLSX": make_simple_workbook(headers),
    }

    for _ in range(2):
        result = repair_workbooks(
            spark,
            bodies(spark, inputs),
            make_owners_df(spark, ("ABC", "A & B", "RT-A")),
            output,
        )
    assert [path.name for path in Path(output).rglob("*.xlsx")] == [
        "A_squads_atualizadas.xlsx"
    ] * 3
    (repaired_path,) = (
        result.workbooks.files.filter(F.col("source_path") == "1/A.xlsx")
        .select("file")
        .first()
    )
    assert list(read_output_workbook(output, repaired_path).values()) == list(
        plain_readers.read_workbook(expected).values()
    )
    assert sorted(to_tuples(result.counts.select("n_rows", "n_repaired"))) == [
        (0, 0),
        (0, 0),
        (3, 1),
    ]
    assert to_tuples(result.unmatched) == [("1/A.xlsx", "123", 1, 1)]


def test_cli_runs_workbook_workflow(spark, tmp_path, output):
    row_with_date = [
        *make_row_cells(squad=UNIDENTIFIED, quantity=3),
        '<c s="1"><v>0.5</v></c>',
        "stale",
    ]
    contents = {
        "in/DIR A.xlsx": make_simple_workbook(
            [*ALL_HEADERS, "When", "Arquivo Origem"], row_with_date, date1904=True
        ),
        "in/DIR B.xlsx": make_simple_workbook(
            ["Own", *ALL_HEADERS],
            ["x", *make_row_cells(status="FAILED")],
            ["y", *make_row_cells(community="")],
        ),
        "owners.csv": "Sigla,Squad,Release Train\naaa,S1,RT1\n",
        "weights.json": WEIGHTS,
    }
    input_dir = save_files(tmp_path, contents)
    options = [
        "--owners",
        f"{input_dir}/owners.csv",
        "--weights",
        f"{input_dir}/weights.json",
        "--output",
        output,
    ]
    assert main(["workbook-workflow", f"{input_dir}/in", *options]) == 0

    report = read_output_workbook(output, "report/scorecard_filtrado.xlsx")
    headers = [*ALL_HEADERS, "When", "Own", "Arquivo Origem", "Diretoria Arquivo"]
    assert list(plain_readers.parse_headers(report[SHEETS[0]]).values()) == headers
    first_record, second_record = plain_readers.parse_records(
        report[SHEETS[0]]
    ).values()
    assert [first_record.get(header) for header in headers[-5:]] == [
        ("number", "3"),
        ("date", "1904-01-01 12:00:00"),
        None,
        ("text", "DIR A_squads_atualizadas.xlsx"),
        ("text", "DIR A"),
    ]
    assert second_record["Own"] == ("text", "x")
    assert plain_readers.parse_records(report[SHEETS[3]])[2][
        "Pontuacao Pilar Final"
    ] == ("number", "37.5")


def test_report_is_named_after_single_input_even_with_no_rows_in_scope(
    spark, tmp_path, output, capsys
):
    input_dir = save_files(
        tmp_path,
        {"DIR Ç.v2.xlsx": make_simple_workbook(ALL_HEADERS), "weights.json": WEIGHTS},
    )
    options = ["--weights", f"{input_dir}/weights.json", "--output", output]
    assert main(["score-workbooks", f"{input_dir}/DIR Ç.v2.xlsx", *options]) == 0
    assert [
        len(sheet)
        for sheet in read_output_workbook(output, "DIR Ç.v2_filtrado.xlsx").values()
    ] == [1, 1, 1, 1, 2]

    assert main(["score-workbooks", f"{input_dir}/absent.xlsx", *options]) == 1
    assert "Input not found" in capsys.readouterr().err
