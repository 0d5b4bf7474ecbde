"""Scoring: roll measurement rows up to requirement, indicator and pillar scores.

Each step takes `unit`, the grouping columns of the entity being scored. It defaults to the team key, but can be
any columns, such as a system or a team and month. Rows are aggregated before they are joined to the weights,
so the only shuffle of the large table carries one partial aggregate per unit and requirement.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarcard.functions.numbers import parse_amount, result_pct, apply_weight
from pillarcard.functions.status import sum_amount_by_status, status_class
from pillarcard.functions.text import normalize_text
from pillarcard.operators.joins import join_lookup
from pillarcard.runtime import materialize
from pillarcard.schema import (
    DECLARATION_ORDER,
    FAILED,
    MEASURE_COLUMNS,
    REQUIREMENT_KEY,
    PASSED,
    PERCENTAGE,
    TEAM_KEY,
    UNCONFIGURED_PILLAR,
    WEIGHT_COLUMNS,
)

_WEIGHT_COLUMNS = ("pillar_weight", "indicator_weight", "requirement_weight")

# Sort keys for displaying each table: string columns first, then numeric columns.
REPORT_SORT_ORDER = {
    "filtered": (["source_path"], ["source_row"]),
    "requirements": ([*TEAM_KEY, *REQUIREMENT_KEY], ["match_no"]),
    "indicators": (
        [*TEAM_KEY, "pillar", "indicator"],
        ["pillar_weight", "indicator_weight"],
    ),
    "pillars": ([*TEAM_KEY, "pillar"], ["pillar_weight"]),
    "weights": ([], list(DECLARATION_ORDER)),
}


@dataclass(frozen=True)
class Report:
    """The five tables of a scorecard."""

    filtered: DataFrame
    requirements: DataFrame
    indicators: DataFrame
    pillars: DataFrame
    weights: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def scores(self) -> dict[str, DataFrame]:
        """Return all tables except `filtered`."""
        return {
            name: table for name, table in self.tables().items() if name != "filtered"
        }

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Report":
        return Report(*map(transform, self.tables().values()))

    def with_sorted_scores(self) -> "Report":
        """Return a copy with the tables in display order, except `filtered`, which is too large to sort."""
        tables = {
            name: table.orderBy(*chain(*REPORT_SORT_ORDER[name]))
            for name, table in self.scores().items()
        }
        return replace(self, **tables)

    def unnumbered(self) -> "Report":
        """Return a copy for publishing, without the internal ordering columns."""
        requirements = self.requirements.drop("match_no")
        weights = self.weights.drop(*DECLARATION_ORDER)
        return replace(self, requirements=requirements, weights=weights)


def classify_rows(df: DataFrame) -> DataFrame:
    """Add `status_class` and `amount`, and drop rows with an unrecognized status."""
    classified = df.withColumns(
        {"status_class": status_class(), "amount": parse_amount("quantity")}
    )
    return classified.filter(F.col("status_class").isNotNull())


def filter_scorable_rows(df: DataFrame, unit: Sequence[str] = TEAM_KEY) -> DataFrame:
    """Return the classified rows that have no nulls in the unit columns or the requirement key."""
    return classify_rows(df.dropna(subset=[*unit, *REQUIREMENT_KEY]))


def filter_named_systems(df: DataFrame) -> DataFrame:
    """Normalize `acronym` and keep the rows where it is non-empty."""
    return df.withColumn("acronym", normalize_text("acronym")).filter(
        F.col("acronym") != ""
    )


def status_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the four measures from classified rows."""
    passed = sum_amount_by_status(PASSED)
    failed = sum_amount_by_status(FAILED)
    totals = (passed, failed, sum_amount_by_status(PERCENTAGE), passed + failed)
    return [
        total.alias(name) for total, name in zip(totals, MEASURE_COLUMNS, strict=True)
    ]


def summarize_statuses(
    df: DataFrame, unit: Sequence[str] = TEAM_KEY, extras: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate the four measures, plus any aggregates in `extras`, per unit and requirement.

    Keys are not normalized, rows are not deduplicated, and percentages are summed like counts.
    """
    return (
        filter_scorable_rows(df, unit)
        .groupBy(*unit, *REQUIREMENT_KEY)
        .agg(*status_aggregates(), *extras)
    )


def summarize_with_counts(
    df: DataFrame, condition: Column, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute, in one pass, `summarize_statuses` for rows matching `condition` and `n_rows` for all rows grouped on `by`."""
    summary_key = F.struct(*TEAM_KEY, *REQUIREMENT_KEY)
    is_scorable = reduce(
        and_,
        (
            F.col(name).isNotNull()
            for name in (*TEAM_KEY, *REQUIREMENT_KEY, "status_class")
        ),
        condition,
    )
    flagged = df.withColumn("status_class", status_class()).withColumn(
        "counts", is_scorable
    )
    flagged = flagged.withColumns(
        {
            "entry": F.when(F.col("counts"), summary_key),
            "amount": F.when(F.col("counts"), parse_amount("quantity")),
        }
    )
    grouped = flagged.groupingSets([["entry"], list(by)], "entry", *by)
    grouped = materialize(
        grouped.agg(
            *status_aggregates(),
            F.count("*").alias("n_rows"),
            F.grouping("entry").alias("is_count"),
        )
    )
    summary = grouped.filter(F.col("entry").isNotNull()).select(
        "entry.*", *MEASURE_COLUMNS
    )
    return summary, grouped.filter("is_count = 1").select(*by, "n_rows")


def merge_summaries(
    partials: DataFrame, unit: Sequence[str] = TEAM_KEY, extras: Sequence[Column] = ()
) -> DataFrame:
    """Re-aggregate finer-grained summaries into one row per unit and requirement."""
    sums = [F.sum(name).alias(name) for name in ("passed", "failed", "pct_obtained")]
    total = (F.sum("passed") + F.sum("failed")).alias("total")
    return partials.groupBy(*unit, *REQUIREMENT_KEY).agg(*sums, total, *extras)


def compute_requirement_scores(
    summary: DataFrame,
    weights: DataFrame,
    unit: Sequence[str] = TEAM_KEY,
    join_fn: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Join each summary row to its weights and compute its result and score.

    A requirement key that is configured twice produces two rows, numbered by `match_no`. An unconfigured key is
    kept with zero weights under the unconfigured pillar. By default Spark chooses the join strategy and
    auto-broadcasts small, hand-written weights; pass `join_lookup` as `join_fn` if the weights may be large.
    """
    match_no = F.row_number().over(
        Window.partitionBy(*REQUIREMENT_KEY).orderBy(*DECLARATION_ORDER)
    )
    configured = weights.select(*WEIGHT_COLUMNS, match_no.alias("match_no"))
    defaults = {
        "match_no": 1,
        "pillar": UNCONFIGURED_PILLAR,
        **dict.fromkeys(_WEIGHT_COLUMNS, 0.0),
    }
    joined = (
        join_fn(summary, configured, REQUIREMENT_KEY, "left")
        if join_fn
        else summary.join(configured, list(REQUIREMENT_KEY), "left")
    )
    return (
        joined.fillna(defaults)
        .select(
            *unit,
            *REQUIREMENT_KEY,
            "match_no",
            *MEASURE_COLUMNS,
            "pillar",
            *_WEIGHT_COLUMNS,
            result_pct().alias("result_pct"),
        )
        .withColumn(
            "requirement_score", apply_weight("result_pct", "requirement_weight")
        )
    )


def compute_indicator_scores(
    requirements: DataFrame, unit: Sequence[str] = TEAM_KEY
) -> DataFrame:
    """Roll requirement scores up to indicators. Weights are not rescaled to compensate for missing requirements."""
    return (
        requirements.groupBy(
            *unit, "pillar", "pillar_weight", "indicator", "indicator_weight"
        )
        .agg(
            F.sum("requirement_weight").alias("requirement_weight_sum"),
            *_sum_measures(),
            F.sum("requirement_score").alias("indicator_result_pct"),
        )
        .withColumn(
            "indicator_score", apply_weight("indicator_result_pct", "indicator_weight")
        )
    )


def compute_pillar_scores(
    requirements: DataFrame, unit: Sequence[str] = TEAM_KEY
) -> DataFrame:
    """Roll requirement scores up to pillars.

    A pillar's result is the sum of its indicator scores. Weighting distributes over that sum, so the result is
    computed directly from the requirements, which saves a shuffle.
    """
    pillar_result = F.sum(apply_weight("requirement_score", "indicator_weight"))
    return (
        requirements.groupBy(*unit, "pillar", "pillar_weight")
        .agg(*_sum_measures(), pillar_result.alias("pillar_result_pct"))
        .withColumn("pillar_score", apply_weight("pillar_result_pct", "pillar_weight"))
    )


def score_pillars_from_summary(
    summary: DataFrame, weights: DataFrame, unit: Sequence[str] = TEAM_KEY
) -> DataFrame:
    """Compute pillar scores from a status summary."""
    return compute_pillar_scores(
        compute_requirement_scores(summary, weights, unit), unit
    )


def compute_pair_max_points(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `worth`, the points a 100% result adds to the total score, for each configured requirement key."""
    points = (
        F.col("pillar_weight")
        * F.col("indicator_weight")
        * F.col("requirement_weight")
        / 10_000
    )
    return (
        weights.dropna(subset=REQUIREMENT_KEY)
        .groupBy(*by, *REQUIREMENT_KEY)
        .agg(F.sum(points).alias("worth"))
    )


def compute_total_scores(
    summary: DataFrame,
    weights: DataFrame,
    unit: Sequence[str] = TEAM_KEY,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Compute `total_score` per unit: the sum of its pillar scores, or 0 if none of its requirements are configured."""
    points = F.coalesce(apply_weight(result_pct(), "worth"), F.lit(0.0))
    joined = summary.join(
        compute_pair_max_points(weights), list(REQUIREMENT_KEY), "left"
    )
    return joined.groupBy(*unit).agg(F.sum(points).alias("total_score"), *extras)


def build_report(
    filtered: DataFrame,
    summary: DataFrame,
    weights: DataFrame,
    unit: Sequence[str] = TEAM_KEY,
) -> Report:
    """Build the five report tables from the in-scope rows and their summary. The weights table can be any size."""
    requirements = compute_requirement_scores(summary, weights, unit, join_lookup)
    return Report(
        filtered,
        requirements,
        compute_indicator_scores(requirements, unit),
        compute_pillar_scores(requirements, unit),
        weights,
    )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURE_COLUMNS]
