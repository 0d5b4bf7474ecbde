"""Trend analysis: monthly scores, latest checks, failure streaks, inventory drift and failure co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarcard.functions.months import format_month, month_index
from pillarcard.functions.numbers import round_for_ranking, result_pct, apply_weight
from pillarcard.functions.status import is_failure
from pillarcard.functions.text import normalize_text
from pillarcard.operators.cooccurrence import compute_cooccurrence
from pillarcard.operators.inventory import stripped_pair
from pillarcard.operators.joins import Lookup
from pillarcard.operators.ordering import add_row_number, add_running_aggregates
from pillarcard.operators.scoring import (
    filter_scorable_rows,
    merge_summaries,
    filter_named_systems,
    compute_pair_max_points,
    summarize_statuses,
    status_aggregates,
    compute_total_scores,
)
from pillarcard.runtime import materialize
from pillarcard.schema import REQUIREMENT_KEY, PERCENTAGE, TEAM_KEY

SYSTEM_PAIR_KEYS = ("acronym", *REQUIREMENT_KEY)


def filter_dated_rows(measurements_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `measured_at` and add the `month_no` column."""
    return measurements_df.filter(F.col("measured_at").isNotNull()).withColumn(
        "month_no", month_index()
    )


def filter_dated_checks(measurements_df: DataFrame) -> DataFrame:
    """Keep scorable, dated rows that report a passed or failed count."""
    return filter_scorable_rows(filter_dated_rows(measurements_df)).filter(
        F.col("status_class") != PERCENTAGE
    )


def compute_monthly_scores(
    measurements_df: DataFrame, weights_df: DataFrame
) -> DataFrame:
    """Compute each team's monthly total score, with the previous month's score and a three-month rolling mean."""
    group_keys = (*TEAM_KEY, "month_no")
    team_window = Window.partitionBy(*TEAM_KEY).orderBy("month_no")
    return compute_total_scores(
        summarize_statuses(filter_dated_rows(measurements_df), group_keys),
        weights_df,
        group_keys,
    ).select(
        *TEAM_KEY,
        format_month().alias("month"),
        "total_score",
        F.max("total_score")
        .over(team_window.rangeBetween(-1, -1))
        .alias("previous_score"),
        F.avg("total_score").over(team_window.rangeBetween(-2, 0)).alias("mean_3m"),
    )


def find_top_score_changes(
    measurements_df: DataFrame, weights_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` requirements with the largest month-over-month change in points for each team and month.

    A requirement measured in only one of the two calendar months has null points in the other, which count as 0.
    """
    group_keys = (*TEAM_KEY, "month_no")
    points = F.coalesce(apply_weight(result_pct(), "worth"), F.lit(0.0))
    # Each month's points are used in two comparisons: as the current month (lag 0) and as the previous one (lag 1).
    lag = F.col("lag")
    changes_df = (
        summarize_statuses(filter_dated_rows(measurements_df), group_keys)
        .join(compute_pair_max_points(weights_df), list(REQUIREMENT_KEY), "left")
        .withColumn("lag", F.explode(F.lit([0, 1])))
        .withColumn("month_no", F.col("month_no") + lag)
        .repartition(*group_keys)
        .groupBy(*group_keys, *REQUIREMENT_KEY)
        .agg(
            F.max(F.when(lag == 1, points)).alias("points_before"),
            F.max(F.when(lag == 0, points)).alias("points"),
        )
        .withColumn("change", F.zeroifnull("points") - F.zeroifnull("points_before"))
    )
    month_window = Window.partitionBy(*group_keys)
    abs_change = round_for_ranking(F.abs("change"))
    has_both_months = (F.count("points_before").over(month_window) > 0) & (
        F.count("points").over(month_window) > 0
    )
    return (
        changes_df.withColumns(
            {
                "both": has_both_months,
                "place": F.row_number().over(
                    month_window.orderBy(abs_change.desc(), *REQUIREMENT_KEY)
                ),
            }
        )
        .filter(F.col("both") & (abs_change > 0) & (F.col("place") <= top_n))
        .select(
            *TEAM_KEY,
            format_month().alias("month"),
            "place",
            *REQUIREMENT_KEY,
            "points_before",
            "points",
            "change",
        )
    )


def get_latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest row per key. Rows must be unique on `keys` and `time_col`; a null time sorts as the oldest."""
    value_cols = [name for name in df.columns if name not in (*keys, time_col)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(time_col, *value_cols)).alias("latest"))
        .select(*keys, "latest.*")
    )


def summarize_latest_checks(measurements_df: DataFrame) -> DataFrame:
    """Build the per-team summary using only the latest check for each system and requirement."""
    keys = [*TEAM_KEY, *SYSTEM_PAIR_KEYS]
    normalized_df = filter_scorable_rows(measurements_df).withColumn(
        "acronym", normalize_text("acronym")
    )
    checks_df = (
        normalized_df.groupBy(*keys, "measured_at")
        .agg(*status_aggregates())
        .drop("total")
    )
    return merge_summaries(get_latest_per_key(checks_df, keys, "measured_at"))


def find_failing_streaks(measurements_df: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least `min_months` consecutive months in which a system fails the same requirement."""
    monthly_failures_df = (
        _filter_failures(measurements_df)
        .groupBy(*SYSTEM_PAIR_KEYS, "month_no")
        .agg(F.sum("amount").alias("failed"))
    )
    # Gaps and islands: the month index minus the row number is constant within a streak, so it identifies the streak.
    streak_id = F.col("month_no") - F.row_number().over(
        Window.partitionBy(*SYSTEM_PAIR_KEYS).orderBy("month_no")
    )
    streaks_df = (
        monthly_failures_df.withColumn("run", streak_id)
        .groupBy(*SYSTEM_PAIR_KEYS, "run")
        .agg(
            F.min("month_no").alias("start"),
            F.count("*").alias("n_months"),
            F.sum("failed").alias("failed"),
        )
    )
    return streaks_df.filter(F.col("n_months") >= min_months).select(
        *SYSTEM_PAIR_KEYS,
        format_month("start").alias("first_month"),
        format_month(F.col("start") + F.col("n_months") - 1).alias("last_month"),
        F.col("n_months").cast("int"),
        "failed",
    )


def compute_time_to_fix(measurements_df: DataFrame) -> DataFrame:
    """Count failure episodes by requirement and duration in `days`, with the Kaplan-Meier cumulative fix rate.

    An episode is a sequence of consecutive failing checks for one system, fixed by the next passing check. Without
    one, the episode is right-censored at its last check and counts as at risk until then.
    """
    checks = filter_named_systems(filter_dated_checks(measurements_df)).groupBy(
        *SYSTEM_PAIR_KEYS, "measured_at"
    )
    checks = checks.agg(F.max(is_failure()).alias("fails"))
    pass_flag = (~F.col("fails")).cast("long")
    # An episode's failing checks and the check that ends it share the same count of prior passes, used as its key.
    running_passes_df = add_running_aggregates(
        checks, SYSTEM_PAIR_KEYS, ["measured_at"], {"passes": pass_flag}
    )
    check_date = F.col("measured_at").cast("date")
    episodes_df = running_passes_df.groupBy(
        *SYSTEM_PAIR_KEYS, F.col("passes") - pass_flag
    ).agg(
        F.datediff(F.max(check_date), F.min(F.when(F.col("fails"), check_date))).alias(
            "days"
        ),
        F.min("fails").alias("unfixed"),
    )
    durations = episodes_df.dropna(subset="days").groupBy(*REQUIREMENT_KEY, "days")
    durations = durations.agg(
        F.count_if(~F.col("unfixed")).alias("n_fixed"),
        F.count_if("unfixed").alias("n_unfixed"),
    )
    # From here on, each requirement has one row per duration, so window partitions are bounded by the date range.
    requirement_window = Window.partitionBy(*REQUIREMENT_KEY)
    at_risk = F.sum(F.col("n_fixed") + F.col("n_unfixed")).over(
        requirement_window.orderBy(F.desc("days"))
    )
    survival_prob = F.product(1 - F.col("n_fixed") / F.col("n_at_risk")).over(
        requirement_window.orderBy("days")
    )
    risk_table_df = durations.select(
        *REQUIREMENT_KEY, "days", at_risk.alias("n_at_risk"), "n_fixed", "n_unfixed"
    )
    return risk_table_df.withColumn("fixed_share", 1 - survival_prob)


def detect_inventory_drift(measurements_df: DataFrame) -> DataFrame:
    """Find requirement keys that appear or disappear between successive months that have measurements."""
    raw_counts_df = (
        filter_dated_rows(measurements_df).groupBy("month_no", *REQUIREMENT_KEY).count()
    )
    monthly_counts_df = materialize(
        raw_counts_df.groupBy("month_no", *stripped_pair()).agg(
            F.sum("count").alias("n_rows")
        )
    )
    # The array has one element per month, so it stays small regardless of the row count.
    months_df = monthly_counts_df.agg(
        F.sort_array(F.collect_set("month_no")).alias("months")
    )
    adjacent_months_df = months_df.select(
        "months", F.posexplode("months").alias("index", "month_no")
    ).select(
        "month_no",
        F.get("months", F.col("index") - 1).alias("earlier"),
        F.get("months", F.col("index") + 1).alias("later"),
    )
    requirement_window = Window.partitionBy(*REQUIREMENT_KEY).orderBy("month_no")
    appeared = ~F.lag("month_no").over(requirement_window).eqNullSafe(F.col("earlier"))
    vanished = ~F.lead("month_no").over(requirement_window).eqNullSafe(F.col("later"))
    drift_df = monthly_counts_df.join(adjacent_months_df, "month_no").withColumns(
        {
            "appeared": F.when(appeared, F.col("month_no")),
            "vanished": F.when(vanished, F.col("later")),
        }
    )
    return (
        drift_df.unpivot(
            [*REQUIREMENT_KEY, "n_rows"],
            ["appeared", "vanished"],
            "movement",
            "month_no",
        )
        .dropna(subset="month_no")
        .select(format_month().alias("month"), *REQUIREMENT_KEY, "movement", "n_rows")
    )


def find_cofailing_requirements(
    measurements_df: DataFrame, min_support: int = 5
) -> DataFrame:
    """Find pairs of requirements that fail in the same system and month at least `min_support` times, with their lift."""
    basket_keys = ["acronym", "month_no"]
    failures_df = materialize(
        _filter_failures(measurements_df)
        .select(*basket_keys, *stripped_pair())
        .distinct()
    )
    n_baskets = failures_df.select(*basket_keys).distinct().count()
    frequent_items_df = (
        failures_df.groupBy(*REQUIREMENT_KEY)
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_support)
    )
    item_lookup = Lookup(
        add_row_number(frequent_items_df, [], [F.desc("n"), *REQUIREMENT_KEY], "item"),
        REQUIREMENT_KEY,
    )

    basket_items_df = item_lookup.join(failures_df).withColumn("weight", F.lit(1.0))
    cooccurrence_df = compute_cooccurrence(
        basket_items_df, basket_keys, min_support
    ).filter(F.col("a") != F.col("b"))
    for side in "ab":
        item_details_df = item_lookup.table.select(
            F.col("item").alias(side),
            F.struct(*REQUIREMENT_KEY, "n").alias(f"item_{side}"),
        )
        cooccurrence_df = cooccurrence_df.join(item_details_df, side)
    ordered_items = {
        "a": F.least("item_a", "item_b"),
        "b": F.greatest("item_a", "item_b"),
    }
    return cooccurrence_df.select(
        *(
            item[name].alias(f"{name}_{side}")
            for side, item in ordered_items.items()
            for name in REQUIREMENT_KEY
        ),
        F.col("together").cast("long").alias("n_both"),
        *(item["n"].alias(f"n_{side}") for side, item in ordered_items.items()),
        (
            F.col("together")
            * n_baskets
            / (F.col("item_a.n").cast("double") * F.col("item_b.n"))
        ).alias("lift"),
    )


def _filter_failures(measurements_df: DataFrame) -> DataFrame:
    return filter_named_systems(
        filter_scorable_rows(filter_dated_rows(measurements_df)).filter(is_failure())
    )
