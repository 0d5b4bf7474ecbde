"""Team comparisons: rankings, rollups, benchmarks and breakdowns of lost points."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarcard.functions import filenames
from pillarcard.functions.numbers import (
    round_for_ranking,
    pass_rate,
    result_pct,
    apply_weight,
)
from pillarcard.functions.status import sum_amount_by_status
from pillarcard.functions.text import normalize_text
from pillarcard.operators.catalogs import absent_entries
from pillarcard.operators.ordering import compute_order_statistics, add_ranks
from pillarcard.operators.scoring import (
    classify_rows,
    compute_pair_max_points,
    compute_total_scores,
)
from pillarcard.operators.weights import normalized_pair_key
from pillarcard.runtime import materialize
from pillarcard.schema import FAILED, REQUIREMENT_KEY, PASSED, PERCENTAGE, TEAM_KEY

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def build_leaderboard(summary_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return each team's total score, ranked overall and within its release train."""
    rank_partitions = {"overall_rank": [], "train_rank": ["release_train"]}
    return add_ranks(
        compute_total_scores(summary_df, weights_df),
        round_for_ranking("total_score"),
        rank_partitions,
    )


def compare_drafts(
    summary_df: DataFrame, weights_df: DataFrame, drafts_df: DataFrame
) -> DataFrame:
    """Return each team's total score and rank under the current weights and under each draft.

    `drafts_df` contains flattened weights with a `draft_id` column.
    """
    summary_df = materialize(summary_df)
    drafts_df = materialize(drafts_df)
    current_ranks_df = add_ranks(
        compute_total_scores(summary_df, weights_df).withColumnRenamed(
            "total_score", "current_score"
        ),
        round_for_ranking("current_score"),
        {"current_rank": []},
    )
    matched_df = materialize(
        summary_df.join(
            compute_pair_max_points(drafts_df, by=["draft_id"]), list(REQUIREMENT_KEY)
        )
        .groupBy("draft_id", *TEAM_KEY)
        .agg(F.sum(apply_weight(result_pct(), "worth")).alias("draft_score"))
    )
    unmatched_df = absent_entries(
        current_ranks_df.select(*TEAM_KEY),
        drafts_df.select("draft_id").distinct(),
        matched_df,
    )
    draft_scores_df = matched_df.unionByName(
        unmatched_df.withColumn("draft_score", F.lit(0.0))
    )
    draft_ranks_df = add_ranks(
        draft_scores_df, round_for_ranking("draft_score"), {"draft_rank": ["draft_id"]}
    )
    return draft_ranks_df.join(current_ranks_df, list(TEAM_KEY)).select(
        "draft_id",
        *TEAM_KEY,
        "current_score",
        "current_rank",
        "draft_score",
        "draft_rank",
    )


def build_train_scorecard(pillars_df: DataFrame) -> DataFrame:
    """Aggregate scores by release train and pillar. Squads that do not measure a pillar count as 0 in the mean."""
    pillars_df = materialize(
        pillars_df.select(*TEAM_KEY, "pillar", "pillar_weight", "pillar_score")
    )
    squad_counts_df = pillars_df.groupBy("release_train").agg(
        F.count_distinct("squad").alias("n_squads")
    )
    pillar_stats_df = pillars_df.groupBy(
        "release_train", "pillar", "pillar_weight"
    ).agg(
        F.count("*").alias("n_measured"),
        F.sum("pillar_score").alias("points"),
        F.min("pillar_score").alias("min_score"),
        F.max("pillar_score").alias("max_score"),
        F.min(F.struct(round_for_ranking("pillar_score"), "squad"))["squad"].alias(
            "weakest_squad"
        ),
    )
    return pillar_stats_df.join(squad_counts_df, "release_train").select(
        "release_train",
        "pillar",
        "pillar_weight",
        "n_squads",
        "n_measured",
        (F.col("points") / F.col("n_squads")).alias("mean_score"),
        "min_score",
        "max_score",
        "weakest_squad",
    )


def roll_up_pass_rates(measurements_df: DataFrame) -> DataFrame:
    """Compute pass rates with subtotals by normalized directorate, community, release train and squad."""
    base_counts_df = (
        classify_rows(measurements_df)
        .filter(F.col("status_class") != PERCENTAGE)
        .groupBy(filenames.file_name().alias("source_file"), "community", *TEAM_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            sum_amount_by_status(PASSED).alias("passed"),
            sum_amount_by_status(FAILED).alias("failed"),
        )
        .withColumn("directorate", filenames.directorate("source_file"))
    )
    rollup_cols = ["directorate", "community", *TEAM_KEY]
    sum_cols = ["n_rows", "passed", "failed"]
    depth = len(rollup_cols) - F.bit_count(F.grouping_id())
    return (
        base_counts_df.withColumns({name: normalize_text(name) for name in rollup_cols})
        .rollup(*rollup_cols)
        .agg(depth.alias("depth"), *(F.sum(name).alias(name) for name in sum_cols))
        .select("depth", *rollup_cols, *sum_cols, pass_rate().alias("pass_rate"))
    )


def find_coverage_gaps(summary_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return the configured requirements each team never measured, flagging those it reported under a misspelled key."""
    measured_df = materialize(summary_df.select(*TEAM_KEY, *REQUIREMENT_KEY))
    max_points_df = materialize(compute_pair_max_points(weights_df))
    gaps_df = absent_entries(
        measured_df.select(*TEAM_KEY).distinct(),
        max_points_df.select(*REQUIREMENT_KEY),
        measured_df,
    )
    configured_keys_df = max_points_df.select(
        normalized_pair_key().alias("spelling"),
        F.struct(*REQUIREMENT_KEY).alias("meant"),
    )
    misspelled_df = (
        measured_df.withColumn("spelling", normalized_pair_key())
        .join(configured_keys_df, "spelling")
        .filter(F.col("meant") != F.struct(*REQUIREMENT_KEY))
        .select(*TEAM_KEY, "meant.*", F.lit(True).alias("misspelt"))
        .distinct()
    )
    return (
        gaps_df.join(max_points_df, list(REQUIREMENT_KEY))
        .join(misspelled_df, [*TEAM_KEY, *REQUIREMENT_KEY], "left")
        .select(
            *TEAM_KEY,
            *REQUIREMENT_KEY,
            F.col("worth").alias("points_at_stake"),
            "misspelt",
        )
        .fillna(False, "misspelt")
    )


def rank_improvement_priorities(
    summary_df: DataFrame, weights_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` measured requirements on which each team loses the most points."""
    rounded_loss = round_for_ranking("points_lost")
    return (
        summary_df.join(compute_pair_max_points(weights_df), list(REQUIREMENT_KEY))
        .withColumn("result_pct", result_pct())
        .withColumn("points_lost", apply_weight("worth", 100 - F.col("result_pct")))
        .filter(rounded_loss > 0)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*TEAM_KEY).orderBy(
                    rounded_loss.desc(), *REQUIREMENT_KEY
                )
            ),
        )
        .filter(F.col("place") <= top_n)
        .select(*TEAM_KEY, "place", *REQUIREMENT_KEY, "result_pct", "points_lost")
    )


def compute_requirement_benchmarks(summary_df: DataFrame) -> DataFrame:
    """Compute the mean and the exact, linearly interpolated quartiles of team results for each requirement."""
    rank_fns = {}
    for name, quantile in _QUARTILES.items():
        rank_fns[f"{name}_below"] = (
            lambda n, quantile=quantile: F.floor(quantile * (n - 1)) + 1
        )
        rank_fns[f"{name}_above"] = (
            lambda n, quantile=quantile: F.ceil(quantile * (n - 1)) + 1
        )
    stats_df = compute_order_statistics(
        summary_df.withColumn("result_pct", result_pct()),
        REQUIREMENT_KEY,
        "result_pct",
        rank_fns,
    )
    quartiles = (
        _interpolate_quantile(name, quantile).alias(name)
        for name, quantile in _QUARTILES.items()
    )
    return stats_df.select(
        *REQUIREMENT_KEY,
        F.col("n").alias("n_teams"),
        F.col("mean").alias("mean_pct"),
        *quartiles,
    )


def _interpolate_quantile(name: str, quantile: float) -> Column:
    position = quantile * (F.col("n") - 1)
    lower = F.col(f"{name}_below")
    upper = F.col(f"{name}_above")
    return F.when(lower == upper, lower).otherwise(
        lower + (position - F.floor(position)) * (upper - lower)
    )
