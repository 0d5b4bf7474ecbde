"""Tests for rankings, trends and audits against hand-calculated expected values.

With the sample weights, a 100% result earns 21 points on R1 or R2, 18 on R3, 10 on R4 and 30 on R5.
"""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from pillarcard.operators.weights import flatten
from pillarcard.queries import insights, quality, weights
from pillarcard.runtime import create_literal_df
from tests.comparison import assert_same_rows
from tests.samples import UNIDENTIFIED, make_hierarchy_df, make_measurements_df

FAILED = {"status": "FAILED"}
PERCENTAGE = {"status": "Percentual obtido"}
R2 = {"requirement": "R2"}
R3 = {"indicator": "I2", "requirement": "R3"}
R4, R5 = ({"indicator": "I3", "requirement": name} for name in ("R4", "R5"))
S2 = {"squad": "S2"}
NOBODY = {"squad": UNIDENTIFIED}


def measured_on(month, day=1):
    return {"measured_at": datetime(2025, month, day)}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given measurement rows, the sample weights and any extra tables."""

    def run_query(query, *rows, **tables):
        default_tables = {
            "measurements": make_measurements_df(spark, *rows),
            "pillar_config": make_hierarchy_df(spark),
        }
        for name, df in (default_tables | tables).items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def test_tied_teams_share_rank_and_next_rank_is_skipped(ask):
    result_df = ask(
        insights.team_leaderboard,
        {},
        S2 | R2,
        {"squad": "S3"} | R4,
        {"release_train": "RT2"} | R5,
    )
    assert_same_rows(
        result_df,
        [
            ("RT2", "S1", 30, 1, 1),
            ("RT1", "S1", 21, 2, 1),
            ("RT1", "S2", 21, 2, 1),
            ("RT1", "S3", 10, 4, 3),
        ],
    )


def test_draft_weights_can_reverse_ranking(spark, ask):
    draft_json = """[{"Pilar": "P", "Peso Pilar %": 50, "Indicadores": [
        {"Indicador": "I3", "Peso Indicador %": 100, "Requisitos": [{"Requisito": "R4", "Peso Requisito %": 80}]}]}]"""
    drafts_df = create_literal_df(
        spark, [(1, draft_json), (2, "[]")], "draft_id bigint, body string"
    )
    result_df = ask(insights.what_if_weights, {}, S2 | R4, weight_drafts=drafts_df)
    assert_same_rows(
        result_df, [(1, "RT1", "S1", 21, 1, 0, 2), (1, "RT1", "S2", 10, 2, 40, 1)]
    )


def test_unmeasured_squad_lowers_train_mean_but_is_not_reported_as_weakest(ask):
    result_df = ask(insights.release_train_scorecard, {}, S2 | R3, {"squad": "S3"} | R5)
    assert_same_rows(
        result_df,
        [
            ("RT1", "Build", 60, 3, 2, 13, 18, 21, "S2"),
            ("RT1", "Run", 40, 3, 1, 10, 30, 30, "S3"),
        ],
    )


def test_pass_rates_roll_up_org_hierarchy(ask):
    result_df = ask(
        insights.org_pass_rate_rollup,
        {"quantity": "3"},
        FAILED | {"squad": None},
        PERCENTAGE,
    )
    org_path = ("DIR A", "CYBER SECURITY", "RT1")
    totals = [
        (depth, *org_path[:depth], *[None] * (4 - depth), 2, 3, 1, 75)
        for depth in range(4)
    ]
    assert_same_rows(
        result_df,
        [*totals, (4, *org_path, "S1", 1, 3, 0, 100), (4, *org_path, "", 1, 0, 1, 0)],
    )


def test_system_scores_aggregate_across_teams_and_acronym_variants(ask):
    result_df = ask(
        insights.system_scores,
        {"quantity": "2"},
        FAILED | {"acronym": " aaa", "squad": None},
        {"acronym": ""},
    )
    assert_same_rows(result_df, [("AAA", "Build", 60, 2, 1, 0, 3, 70 / 3, 14)])


def test_coverage_gaps_include_misspelled_but_not_failed_requirements(ask):
    result_df = ask(insights.coverage_gaps, FAILED, {"requirement": "r2 "}, R3, R4)
    assert_same_rows(
        result_df,
        [("RT1", "S1", "I1", "R2", 21, True), ("RT1", "S1", "I3", "R5", 30, False)],
    )


def test_improvement_priorities_are_top_three_by_points_lost(ask):
    result_df = ask(
        insights.improvement_priorities,
        FAILED,
        R2 | FAILED,
        R3,
        R4 | FAILED,
        R5,
        R5 | FAILED,
    )
    expected = [(1, "I1", "R1", 0, 21), (2, "I1", "R2", 0, 21), (3, "I3", "R5", 50, 15)]
    assert_same_rows(result_df.drop("release_train", "squad"), expected)


def test_benchmark_percentiles_interpolate_between_teams(ask):
    rows = (
        PERCENTAGE | {"squad": value, "quantity": value}
        for value in ("10", "20", "40", "130")
    )
    assert_same_rows(
        ask(insights.requirement_benchmarks, *rows),
        [("I1", "R1", 4, 50, 17.5, 30, 62.5)],
    )


def test_monthly_trend_does_not_fill_missing_months(ask):
    result_df = ask(
        insights.monthly_score_trend,
        measured_on(1),
        measured_on(2) | R5,
        measured_on(4) | R4,
        {"measured_at": None},
    )
    expected = [
        ("2025-01", 21, None, 21),
        ("2025-02", 30, 21, 25.5),
        ("2025-04", 10, None, 20),
    ]
    assert_same_rows(result_df.drop("release_train", "squad"), expected)


def test_score_change_causes_list_largest_monthly_changes(ask):
    january = [{}, R2, R3]
    february = [FAILED, R2, R4, R5]
    rows = [
        *(row | measured_on(1) for row in january),
        *(row | measured_on(2) for row in february),
        measured_on(4),
    ]
    assert_same_rows(
        ask(insights.score_change_causes, *rows).drop(
            "release_train", "squad", "indicator"
        ),
        [
            ("2025-02", 1, "R5", None, 30, 30),
            ("2025-02", 2, "R1", 21, 0, -21),
            ("2025-02", 3, "R3", 18, None, -18),
        ],
    )


def test_only_latest_check_per_system_is_scored(ask):
    rows = [
        measured_on(1) | {"quantity": "50"},
        measured_on(2),
        measured_on(2) | FAILED,
        {"measured_at": None},
    ]
    result_df = ask(
        insights.latest_check_scores, *rows, {"acronym": "B", "measured_at": None}
    )
    assert_same_rows(result_df, [("RT1", "S1", "Build", 60, 2, 1, 0, 3, 70 / 3, 14)])


def test_month_without_failures_ends_streak(ask):
    rows = [FAILED | measured_on(month) for month in (1, 2, 2, 3, 5, 6)]
    result_df = ask(
        insights.failing_streaks, *rows, FAILED | measured_on(4) | {"quantity": "0"}
    )
    assert_same_rows(result_df, [("AAA", "I1", "R1", "2025-01", "2025-03", 3, 4)])


def test_time_to_fix_censors_open_failures_at_last_check(ask):
    checks = {
        "A": [(1, FAILED), (3, {})],
        "B": [(1, FAILED), (5, FAILED)],
        "C": [(1, {}), (2, FAILED), (9, {})],
    }
    rows = [
        status | measured_on(1, day) | {"acronym": acronym}
        for acronym, events in checks.items()
        for day, status in events
    ]
    result_df = ask(
        insights.time_to_fix, *rows, measured_on(1, 2) | {"acronym": "C"}
    ).drop("indicator", "requirement")
    assert_same_rows(
        result_df, [(2, 3, 1, 0, 1 / 3), (4, 2, 0, 1, 1 / 3), (7, 1, 1, 0, 1)]
    )


def test_cofailing_requirements_need_at_least_five_cooccurrences(ask):
    failure_months = [({}, range(1, 7)), (R2, range(1, 6)), (R3, range(3, 9))]
    rows = [
        FAILED | requirement | measured_on(month)
        for requirement, months in failure_months
        for month in months
    ]
    assert_same_rows(
        ask(insights.cofailing_requirements, *rows),
        [("I1", "R1", "I1", "R2", 5, 6, 5, 5 * 8 / 30)],
    )


def test_inventory_drift_skips_empty_months(ask):
    result_df = ask(
        insights.inventory_drift,
        measured_on(1),
        measured_on(1),
        measured_on(1) | R2,
        measured_on(3) | R2,
        measured_on(3) | R3,
    )
    assert_same_rows(
        result_df,
        [
            ("2025-03", "I1", "R1", "vanished", 2),
            ("2025-03", "I2", "R3", "appeared", 1),
        ],
    )


def test_duplicates_are_counted_within_and_across_files(ask):
    duplicate_row = {"quantity": "4"}
    result_df = ask(
        quality.duplicate_measurements,
        duplicate_row,
        duplicate_row | {"source_row": 2},
        duplicate_row | {"source_path": "a"},
        {},
    )
    assert_same_rows(result_df, [("a", 4, 3, 2, 2, 8)])


def test_audit_lists_percentages_that_are_summed_or_override_counts(ask):
    rows = [PERCENTAGE | {"quantity": value} for value in ("70", "50", "-10")]
    result_df = ask(
        quality.percentage_override_audit,
        *rows,
        R2 | PERCENTAGE,
        R2,
        R2 | FAILED,
        R3 | PERCENTAGE,
    )
    expected = [("R1", 2, 110, 60, 70, None), ("R2", 1, 1, 1, 1, 50)]
    assert_same_rows(result_df.drop("release_train", "squad", "indicator"), expected)


def test_most_frequent_team_spelling_is_canonical(ask):
    result_df = ask(
        quality.team_spelling_variants,
        {},
        {"squad": "s1 "},
        {"squad": "s1 "},
        {"release_train": "RT2"},
    )
    assert_same_rows(
        result_df,
        [("RT1", "S1", 1, 2, "RT1", "s1 "), ("RT1", "s1 ", 2, 2, "RT1", "s1 ")],
    )


def test_quantity_at_threshold_is_not_an_outlier(ask):
    rows = [{"quantity": str(amount)} for amount in (10, 10, 11, 11, 12, 12, 18, 19)]
    small_group = [
        R2 | {"quantity": str(amount), "source_row": 20 + amount}
        for amount in (1, 1, 2, 3, 4, 5, 6, 900)
    ]
    assert_same_rows(
        ask(quality.quantity_outliers, *rows, *small_group),
        [("in/DIR A.xlsx", 9, 19, 10, 12, 8)],
    )


def test_score_impact_is_reported_per_cleanup_step(ask):
    result_df = ask(
        quality.cleanup_score_impact,
        R4,
        R5 | PERCENTAGE | {"quantity": "50,0%"},
        {"requirement": " r2"},
    )
    assert_same_rows(result_df, [("RT1", "S1", 10, 25, 31, 46)])


def test_weight_audit_sums_each_hierarchy_level(spark, ask):
    pillars = [
        (1, "P", "60", [("I1", "x", [("R1", "30"), ("R1", None)]), ("I2", "20", [])]),
        (2, "Q", "15", []),
    ]
    result_df = ask(
        weights.weight_config_audit,
        {},
        S2,
        pillar_config=make_hierarchy_df(spark, pillars),
    )
    assert_same_rows(
        result_df, [(1, 1, 1, 30, 20, 75, 1, 2, 2), (1, 1, 2, 30, 20, 75, 2, 2, 2)]
    )


def test_unconfigured_requirements_include_suggested_spelling(ask):
    misspelled_row = {"requirement": " r1"}
    result_df = ask(
        weights.unconfigured_requirements,
        {},
        misspelled_row,
        misspelled_row,
        misspelled_row | S2,
        {"requirement": "Ŕ1"},
    )
    assert_same_rows(
        result_df, [("I1", " r1", 2, 3, "I1", "R1"), ("I1", "Ŕ1", 1, 1, None, None)]
    )
