"""Analytical queries on scores: rankings, coverage gaps, priorities and trends."""

from pyspark.sql import DataFrame, SparkSession

from pillarcard.operators import scoring, standings, trends
from pillarcard.queries.tables import Tables
from pillarcard.sources.weight_files import accepted_drafts, import_drafts


def team_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank teams by total score, overall and within each release train."""
    tables = Tables(spark, folder)
    return standings.build_leaderboard(tables.summary(), tables.weights())


def what_if_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each team's total score and rank under each valid draft of the weights."""
    tables = Tables(spark, folder)
    drafts = accepted_drafts(import_drafts(tables["weight_drafts"]))
    return standings.compare_drafts(tables.summary(), tables.weights(), drafts)


def release_train_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate scores by release train and pillar, including the lowest-scoring squad."""
    return standings.build_train_scorecard(Tables(spark, folder).pillars())


def org_pass_rate_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up pass rates with subtotals by directorate, community, release train and squad."""
    return standings.roll_up_pass_rates(Tables(spark, folder)["measurements"])


def system_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each system's pillar scores across all teams that report it."""
    tables = Tables(spark, folder)
    group_keys = ["acronym"]
    summary = scoring.summarize_statuses(
        scoring.filter_named_systems(tables.scoped()), group_keys
    )
    return scoring.score_pillars_from_summary(summary, tables.weights(), group_keys)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the configured requirements that each team never measured, and the points they are worth."""
    tables = Tables(spark, folder)
    return standings.find_coverage_gaps(tables.summary(), tables.weights())


def improvement_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's top three measured requirements by points lost."""
    tables = Tables(spark, folder)
    return standings.rank_improvement_priorities(tables.summary(), tables.weights())


def requirement_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of team results for each requirement."""
    return standings.compute_requirement_benchmarks(Tables(spark, folder).summary())


def monthly_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's total score by month."""
    tables = Tables(spark, folder)
    return trends.compute_monthly_scores(tables.scoped(), tables.weights())


def score_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three requirements that contributed most to each team's month-over-month score change."""
    tables = Tables(spark, folder)
    return trends.find_top_score_changes(tables.scoped(), tables.weights())


def latest_check_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pillar scores using only the latest check for each system and requirement."""
    tables = Tables(spark, folder)
    return scoring.score_pillars_from_summary(
        trends.summarize_latest_checks(tables.scoped()), tables.weights()
    )


def failing_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find systems that fail the same requirement for three or more consecutive months."""
    return trends.find_failing_streaks(Tables(spark, folder).scoped())


def time_to_fix(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the share of each requirement's failures fixed within N days, treating open failures as censored."""
    return trends.compute_time_to_fix(Tables(spark, folder).scoped())


def cofailing_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Find requirements that tend to fail together."""
    return trends.find_cofailing_requirements(Tables(spark, folder).scoped())


def inventory_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the requirements that appear in or disappear from the data each month."""
    return trends.detect_inventory_drift(Tables(spark, folder).scoped())
