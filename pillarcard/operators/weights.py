"""Flatten and validate the weight hierarchy, and reconcile it with the measured requirements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarcard.errors import InputError
from pillarcard.functions.numbers import parse_amount, parse_number
from pillarcard.functions.text import normalize_text, strip_whitespace
from pillarcard.operators.ordering import add_row_number
from pillarcard.operators.scoring import filter_scorable_rows
from pillarcard.schema import (
    DECLARATION_ORDER,
    REQUIREMENT_KEY,
    TEAM_KEY,
    WEIGHT_COLUMNS,
)

_WEIGHT_COLUMNS = ("pillar_weight", "indicator_weight", "requirement_weight")


def flatten(hierarchy_df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per configured requirement, numbered in declaration order, with numeric weights.

    Empty pillars and indicators produce no rows but keep their positions. Non-numeric weights become 0.
    """
    requirements_df = _explode_requirements(hierarchy_df).withColumns(
        {name: parse_amount(name) for name in _WEIGHT_COLUMNS}
    )
    return requirements_df.select(
        *passthrough_cols, *DECLARATION_ORDER, *WEIGHT_COLUMNS
    )


def validate_weights(weights_df: DataFrame) -> DataFrame:
    """Return the flattened weights unchanged, or raise `InputError` if they contain no requirements."""
    if weights_df.isEmpty():
        raise InputError("The weights hold no requirement")
    return weights_df


def audit_weights(hierarchy_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Report the weight sums per level, unparseable weight count and usage counts for each configured requirement."""
    pillar_sum = hierarchy_df.agg(F.sum(parse_amount("pillar_weight"))).scalar()
    pillars_df = hierarchy_df.withColumn(
        "indicator_sum", _sum_weight_array(F.col("indicators.indicator_weight"))
    )
    requirements_df = _explode_requirements(pillars_df).select(
        *DECLARATION_ORDER,
        *REQUIREMENT_KEY,
        _sum_weight_array(F.col("_indicator.requirements.requirement_weight")).alias(
            "requirement_sum"
        ),
        "indicator_sum",
        pillar_sum.alias("pillar_sum"),
        sum(parse_number(name).isNull().cast("int") for name in _WEIGHT_COLUMNS).alias(
            "n_unusable"
        ),
        F.count("*")
        .over(Window.partitionBy(*REQUIREMENT_KEY))
        .alias("times_configured"),
    )
    team_counts_df = summary_df.groupBy(*REQUIREMENT_KEY).agg(
        F.count("*").alias("n_teams")
    )
    return (
        requirements_df.join(team_counts_df, list(REQUIREMENT_KEY), "left")
        .fillna(0, "n_teams")
        .drop(*REQUIREMENT_KEY)
    )


def find_unconfigured_pairs(
    measurements_df: DataFrame, weights_df: DataFrame
) -> DataFrame:
    """Return measured requirement keys that have no weight, each with the first configured key it may be a misspelling of."""
    measured_df = (
        filter_scorable_rows(measurements_df)
        .groupBy(*REQUIREMENT_KEY)
        .agg(F.count_distinct(*TEAM_KEY).alias("n_teams"), F.count("*").alias("n_rows"))
    )
    return match_misspelled_pairs(measured_df, weights_df)


def match_misspelled_pairs(pairs_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Filter distinct requirement keys to the unconfigured ones, adding any near match as `near_indicator` and `near_requirement`."""
    unconfigured_df = pairs_df.join(
        weights_df.select(*REQUIREMENT_KEY), list(REQUIREMENT_KEY), "left_anti"
    )
    first_declared = F.min(F.struct(*DECLARATION_ORDER, *REQUIREMENT_KEY))
    near_matches_df = (
        weights_df.dropna(subset=REQUIREMENT_KEY)
        .groupBy(normalized_pair_key().alias("spelling"))
        .agg(*(first_declared[name].alias(f"near_{name}") for name in REQUIREMENT_KEY))
    )
    return (
        unconfigured_df.withColumn("spelling", normalized_pair_key())
        .join(near_matches_df, "spelling", "left")
        .drop("spelling")
    )


def merge_suggestion(stored_df: DataFrame, suggested_df: DataFrame) -> DataFrame:
    """Add the suggested requirements missing from the stored weights, and label every row with an `outcome`.

    Manually configured rows are unchanged. A row added by an earlier merge keeps its names and weights, and stays
    marked 'added' while it is measured, since its weight has not been set manually yet. It takes its position numbers
    from the latest suggestion, or moves to indicator number 0 once it is no longer measured, so position numbers are
    unique within each outcome.
    """
    join_key = F.struct(
        *(strip_whitespace(name).alias(name) for name in REQUIREMENT_KEY)
    )
    was_added = (
        F.expr("outcome = 'added' OR indicator_no = 0")
        if "outcome" in stored_df.columns
        else F.lit(False)
    )
    stored_df = stored_df.withColumns({"key": join_key, "was_added": was_added})
    suggested_df = suggested_df.withColumn("key", join_key)
    existing_df = stored_df.join(
        suggested_df.select("key", F.struct(*DECLARATION_ORDER).alias("latest")),
        "key",
        "left",
    )
    is_measured = F.col("latest").isNotNull()
    output_cols = (*DECLARATION_ORDER, *WEIGHT_COLUMNS)

    manual_df = existing_df.filter("NOT was_added")
    auto_added_df = existing_df.filter("was_added")
    active_added_df = auto_added_df.filter(is_measured).withColumns(
        {name: F.col(f"latest.{name}") for name in DECLARATION_ORDER[1:]}
    )
    stale_added_df = add_row_number(
        auto_added_df.filter(~is_measured), [], REQUIREMENT_KEY, "number"
    ).withColumns(
        {"indicator_no": F.lit(0), "requirement_no": F.col("number").cast("int")}
    )
    return (
        manual_df.select(
            F.when(is_measured, "kept").otherwise("unmeasured").alias("outcome"),
            *output_cols,
        )
        .union(stale_added_df.select(F.lit("unmeasured"), *output_cols))
        .union(active_added_df.select(F.lit("added"), *output_cols))
        .union(
            suggested_df.join(stored_df.select("key"), "key", "left_anti").select(
                F.lit("added"), *output_cols
            )
        )
    )


def normalized_pair_key() -> Column:
    """Return the requirement key with case and whitespace normalized, as a join key for matching spelling variants."""
    return F.struct(*(normalize_text(name).alias(name) for name in REQUIREMENT_KEY))


def _explode_requirements(hierarchy_df: DataFrame) -> DataFrame:
    indicators_df = hierarchy_df.select(
        "*", F.posexplode("indicators").alias("_i", "_indicator")
    ).withColumns(
        {
            "indicator_no": F.col("_i") + 1,
            "indicator": F.col("_indicator.indicator"),
            "indicator_weight": F.col("_indicator.indicator_weight"),
        }
    )
    requirements_df = indicators_df.select(
        "*", F.posexplode("_indicator.requirements").alias("_r", "_requirement")
    )
    return requirements_df.withColumns(
        {
            "requirement_no": F.col("_r") + 1,
            "requirement": F.col("_requirement.requirement"),
            "requirement_weight": F.col("_requirement.requirement_weight"),
        }
    )


def _sum_weight_array(weights: Column) -> Column:
    return F.aggregate(
        weights, F.lit(0.0), lambda acc, weight: acc + parse_amount(weight)
    )
