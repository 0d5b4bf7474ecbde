"""Test the scoring job on a small dataset with hand-calculated expected values."""

import pytest
from pyspark.sql import functions as F

from pillarcard.errors import InputError
from pillarcard.operators.scope import Scope, filter_to_scope
from pillarcard.operators.scoring import score_pillars_from_summary, summarize_statuses
from pillarcard.operators.weights import flatten
from pillarcard.plans.workflow import build_initial_scorecard
from pillarcard.schema import HEADERS
from pillarcard.sinks.tables import check_inputs_not_overwritten
from pillarcard.sources.tables import load_measurements
from tests.comparison import assert_same_rows
from tests.samples import PILLARS, make_hierarchy_df, make_measurements_df, save_files

FILE_B = "in/DIR B_squads_atualizadas.xlsx"
ROWS = [
    {"quantity": "6"},
    {
        "source_path": FILE_B,
        "community": " cyber\xa0 security ",
        "status": " passed ",
        "quantity": "2",
    },
    {"status": "FAILED", "quantity": "2"},
    {"requirement": "R2", "status": "Percentual obtido", "quantity": "70"},
    {
        "source_path": FILE_B,
        "requirement": "R2",
        "status": "PERCENTUAL OBTIDO",
        "quantity": "50",
    },
    {"requirement": "R2", "status": "FAILED", "quantity": "4"},
    {"indicator": "I2", "requirement": "R3", "quantity": "3"},
    {"indicator": "I2", "requirement": "R3", "status": "FAILED"},
    {
        "indicator": "I2",
        "requirement": "R3",
        "status": "Percentual obtido",
        "quantity": "85,5",
    },
    {"indicator": "I3", "requirement": "R4", "quantity": "5"},
    {"requirement": "R1 ", "quantity": "9"},
    {"indicator": "I3", "requirement": "R5", "status": "SKIPPED"},
    {"indicator": "I3", "requirement": "R5", "status": "Percentual  obtido"},
    {"release_train": None, "quantity": "100"},
    {
        "source_path": FILE_B,
        "community": "OTHER",
        "status": "FAILED",
        "quantity": "100",
    },
    {"source_path": FILE_B, "release_train": "RT2", "squad": "S2", "quantity": None},
    {"source_path": FILE_B, "community": None, "release_train": "RT2", "squad": "S2"},
    {"source_path": FILE_B, "release_train": "RT2", "squad": "S2", "indicator": None},
]
EXPECTED_PILLARS = [
    ("RT1", "S1", "Build", 60, 11, 7, 120, 18, 92.5, 55.5),
    ("RT1", "S1", "Nao configurado", 0, 9, 0, 0, 9, 0, 0),
    ("RT1", "S1", "Run", 40, 5, 0, 0, 5, 25, 10),
    ("RT2", "S2", "Build", 60, 0, 0, 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def rows(spark):
    return make_measurements_df(spark, *ROWS)


def test_indicator_requirement_pair_configured_twice_counts_twice(spark, rows):
    weights_df = flatten(
        make_hierarchy_df(
            spark, [*PILLARS, (4, "Run", "40", [("I2", "10", [("R3", "100")])])]
        )
    )
    pillars_df = score_pillars_from_summary(
        summarize_statuses(filter_to_scope(rows.repartition(5))), weights_df
    )
    assert_same_rows(
        pillars_df.where("pillar = 'Run'").select("passed", "pillar_score"), [(8, 13)]
    )


@pytest.mark.parametrize(
    ("scope", "sheet_rows"),
    [
        (Scope(community=""), range(2, 20)),
        (Scope(community=" "), [18]),
        (Scope("dir  b"), [3, 6, 17, 19]),
        (Scope("IGNORED"), []),
    ],
)
def test_filter_to_scope(rows, scope, sheet_rows):
    assert sorted(
        row.source_row for row in filter_to_scope(rows, scope).collect()
    ) == list(sheet_rows)


def test_overwrite_check_detects_one_conflicting_input_among_many(spark, tmp_path):
    save_files(
        tmp_path,
        {f"in/{n}.txt": "x" for n in range(1000)}
        | {"é 1/filtered/a b.txt": "x", "é 1/z.txt": "x"},
    )
    df = spark.read.text(str(tmp_path), recursiveFileLookup=True)
    check_inputs_not_overwritten(spark, f"{tmp_path}/é 1", ["filter", "pillars"], df)
    with pytest.raises(InputError, match="a b.txt lies in a table"):
        check_inputs_not_overwritten(spark, f"{tmp_path}/é 1", ["filtered"], df)


def test_tables_with_spreadsheet_headers_are_unioned_by_name(spark, tmp_path):
    source_df = (
        make_measurements_df(spark, {})
        .drop("source_path", "note")
        .withColumns({"quantity": F.lit(4), "a.b": F.lit(1)})
    )
    source_df.withColumnsRenamed(HEADERS).toPandas().to_parquet(
        tmp_path / "DIR A+B 100%.parquet", coerce_timestamps="us"
    )
    make_measurements_df(spark, {"quantity": "x"}).withColumn(
        "a.b", F.lit("one")
    ).write.parquet(str(tmp_path / "landed"))

    combined_df = load_measurements(
        spark, [tmp_path / "DIR A+B 100%.parquet", tmp_path / "landed"], ["score"]
    )
    assert_same_rows(
        combined_df.select("quantity", "`a.b`"), [("4", "1"), ("x", "one")]
    )
    assert filter_to_scope(combined_df, Scope("dir a+b 100%")).count() == 1
