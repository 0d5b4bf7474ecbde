"""Test estimates against exact values, and models against brute-force results, synthetic patterns or held-out rows."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from pillarcard.models import difficulty, forecast, likely_owners
from pillarcard.operators.estimates import find_frequent_failing_systems
from pillarcard.operators.ownership import build_ownership_lookup
from pillarcard.queries import tables_sql as sql
from pillarcard.queries.tables import Tables
from pillarcard.runtime import override_session_conf
from tests.comparison import assert_same_rows, connect_duckdb, to_tuples
from tests.samples import UNIDENTIFIED, make_measurements_df, make_owners_df

NORMALIZED_ACRONYM_SQL = sql.normalize_sql("acronym")
PILLAR_RESULTS_SCHEMA = (
    "release_train string, squad string, pillar string, pillar_result_pct double"
)


@pytest.fixture(params=["medium_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_query(folder: str, select_sql: str) -> list[tuple]:
    return connect_duckdb(folder).execute(sql.build_query(select_sql)).fetchall()


def compute_exact_profiles(folder: str) -> tuple[list[str], dict[tuple, np.ndarray]]:
    pillar_names = [
        name
        for (name,) in run_reference_query(
            folder, "SELECT DISTINCT pillar FROM weights WHERE pillar IS NOT NULL"
        )
    ]
    profiles = {}
    for *team, pillar, result in run_reference_query(
        folder, f"SELECT {sql.TEAM}, pillar, pillar_result_pct FROM team_pillars"
    ):
        profiles[*team] = profiles.get(tuple(team), 0) + result * (
            np.array(pillar_names) == pillar
        )
    return pillar_names, {
        team: profile.clip(0, 100) for team, profile in profiles.items()
    }


def test_finds_frequent_systems_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    acronym_col = (
        F.when(id_col % 50 == 0, "AT 2%")
        .when(id_col % 70 == 1, "UNDER 1.5%")
        .when(id_col % 3 == 0, "HOT")
        .otherwise(F.hex(id_col))
    )
    defaults = make_measurements_df(spark, {"status": "FAILED"}).first().asDict()
    df = spark.range(70_000).withColumns(
        {
            **{name: F.lit(value) for name, value in defaults.items()},
            "acronym": acronym_col,
        }
    )
    true_counts = dict(to_tuples(df.groupBy("acronym").count()))
    frequent_systems = to_tuples(find_frequent_failing_systems(df))
    assert sorted(row[:3] for row in frequent_systems) == [
        ("DIR A", "AT 2%", 70_000),
        ("DIR A", "HOT", 70_000),
    ]
    assert all(
        abs(count - true_counts[name]) <= 0.005 * total
        for _, name, total, count in frequent_systems
    )


def test_difficulty_equals_dense_ridge_regression(spark, folder):
    observed = run_reference_query(
        folder,
        f"SELECT {sql.TEAM}, indicator, requirement, {sql.RESULT_PCT} FROM team_summary",
    )
    results = np.clip([row[4] for row in observed], 0, 100)
    teams = list({row[:2] for row in observed})
    pairs = list({row[2:4] for row in observed})
    design = (
        np.array(
            [
                [row[2:4] == key for key in pairs] + [row[:2] == key for key in teams]
                for row in observed
            ]
        )
        * 1.0
    )
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (results - results.mean()),
    )
    expected = [
        (
            *pair,
            design[:, n].sum(),
            np.average(results, weights=design[:, n]),
            results.mean() + effects[n],
        )
        for n, pair in enumerate(pairs)
    ]
    actual_df = difficulty.estimate_requirement_difficulty(
        Tables(spark, folder).summary()
    )
    assert_same_rows(actual_df, expected, tolerance=1e-7)


def test_forecast_beats_baseline_without_target_leakage(spark, medium_folder, tmp_path):
    df = Tables(spark, medium_folder).scoped()
    result = forecast.train_and_evaluate(df, "2025-12", str(tmp_path))
    cases = to_tuples(result.cases)
    n_cases, error, baseline_error = result.error.first()
    assert (n_cases, error) == (
        len(cases),
        pytest.approx(np.mean([(row[3] - row[4]) ** 2 for row in cases])),
    )
    assert error < 0.95 * baseline_error

    predictions = {
        row[:3]: row[3]
        for row in to_tuples(forecast.predict(df, "2025-12", f"{tmp_path}/model"))
    }
    cases_with_history = [row[:4] for row in cases if row[:3] in predictions]
    assert len(cases_with_history) > n_cases / 2
    assert_same_rows(
        cases_with_history,
        [(*row[:3], predictions[row[:3]]) for row in cases_with_history],
    )

    masked_df = df.withColumn(
        "quantity", F.when(F.month("measured_at") < 12, F.col("quantity"))
    )
    masked_cases_df = forecast.train_and_evaluate(
        masked_df, "2025-12", f"{tmp_path}/blind"
    ).cases
    assert_same_rows(masked_cases_df, [(*row[:4], False) for row in cases])


def test_forecast_defaults_to_fifty_percent_without_history(spark, output):
    cases_df = forecast.train_and_evaluate(
        make_measurements_df(spark, {"status": "FAILED"}), "2025-01", output
    ).cases
    assert to_tuples(cases_df) == [("AAA", "I1", "R1", 0.5, True)]


@pytest.mark.parametrize(("status", "probability"), [("PASSED", 0), ("FAILED", 1)])
def test_single_class_history_predicts_that_class(spark, output, status, probability):
    df = make_measurements_df(
        spark,
        {"status": status},
        {"acronym": "NEW", "measured_at": datetime(2025, 2, 1)},
    )
    cases_df = forecast.train_and_evaluate(df, "2025-02", output).cases
    assert to_tuples(cases_df) == [("NEW", "I1", "R1", probability, False)]


def test_masked_owners_are_recovered(spark, medium_folder):
    df = Tables(spark, medium_folder)["measurements"]
    hash_bucket = F.pmod(F.xxhash64("source_path", "source_row"), F.lit(100))
    is_held_out = (
        F.col("squad").rlike("^SQUAD (?!.*IDENTIFICADA)")
        & F.col("release_train").startswith("RT")
        & (hash_bucket < 2)
    )
    masked_df = df.withColumns(
        {
            "squad": F.when(is_held_out, UNIDENTIFIED).otherwise(F.col("squad")),
            "acronym": F.when(is_held_out & (hash_bucket == 0), None).otherwise(
                F.col("acronym")
            ),
        }
    )
    ground_truth_df = df.filter(is_held_out).select(
        "source_path",
        "source_row",
        F.trim("squad").alias("true"),
        hash_bucket.alias("named"),
    )
    predictions_df = likely_owners.infer_owners(
        masked_df, build_ownership_lookup(make_owners_df(spark))
    )
    is_correct = (F.col("squad") == F.col("true")).cast("int")
    metrics_df = (
        predictions_df.join(ground_truth_df, ["source_path", "source_row"])
        .groupBy("named")
        .agg(F.avg(is_correct), F.avg("confidence"))
    )
    (_, accuracy_without_acronym, confidence), (_, accuracy_with_acronym, _) = sorted(
        to_tuples(metrics_df)
    )
    assert accuracy_with_acronym > 0.95
    assert accuracy_without_acronym > 0.6
    assert confidence == pytest.approx(accuracy_without_acronym, abs=0.1)


@pytest.mark.parametrize(
    ("whole", "one_in", "accuracy"),
    [
        (["source_path", "measured_at", "indicator", "requirement"], 30, 0.9),
        (["upper(trim(acronym))"], 5, 0.1),
    ],
    ids=["checks", "systems"],
)
def test_confidence_matches_accuracy_on_held_out_groups(
    spark, medium_folder, whole, one_in, accuracy
):
    df = Tables(spark, medium_folder)["measurements"]
    df = df.filter(
        F.col("squad").rlike("^SQUAD (?!.*IDENTIFICADA)")
        & F.col("acronym").rlike(r"^\w+$")
    )
    is_held_out = F.xxhash64(*map(F.expr, whole)) % one_in == 0
    masked_df = df.withColumn(
        "squad", F.when(is_held_out, UNIDENTIFIED).otherwise(F.col("squad"))
    )
    ground_truth_df = df.filter(is_held_out).select(
        "source_path", "source_row", F.trim("squad").alias("true")
    )
    predictions_df = likely_owners.infer_owners(
        masked_df, build_ownership_lookup(make_owners_df(spark))
    )
    is_correct = (F.col("squad") == F.col("true")).cast("int")
    actual_accuracy, confidence = (
        predictions_df.join(ground_truth_df, ["source_path", "source_row"])
        .agg(F.avg(is_correct), F.avg("confidence"))
        .first()
    )
    assert actual_accuracy > accuracy
    assert confidence == pytest.approx(actual_accuracy, abs=0.1)


def test_every_unresolved_row_is_returned_even_without_a_signal(spark):
    df = make_measurements_df(
        spark,
        *({"squad": UNIDENTIFIED, "acronym": acronym} for acronym in ("ABCDEF", None)),
    )
    predictions_df = likely_owners.infer_owners(
        df.union(df),
        build_ownership_lookup(make_owners_df(spark, ("ABCDE", "Owner", "RT"))),
    )
    assert_same_rows(
        predictions_df.select("source_row", "squad", "clue"),
        [(2, "Owner", "similar acronym"), (3, None, None)],
    )


def test_partial_vote_counts_from_one_task_are_summed(spark, monkeypatch):
    monkeypatch.setattr(likely_owners, "_HELD_BALLOTS", 3)
    squads = ["Most", "Next", "Next", "Most", "Other", "Other", "Most", UNIDENTIFIED]
    df = make_measurements_df(
        spark,
        *({"squad": squad, "acronym": None, "measured_at": None} for squad in squads),
    )
    with override_session_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        predictions_df = likely_owners.infer_owners(
            df.coalesce(1), build_ownership_lookup(make_owners_df(spark))
        )
    assert_same_rows(predictions_df.select("source_row", "squad"), [(9, "Most")])
