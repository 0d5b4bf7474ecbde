"""Data quality reports: profile raw values and find rows that distort scores or are excluded from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.functions.numbers import (
    parse_amount,
    parse_localized_amount,
    parse_number,
    pass_rate,
)
from pillarcard.functions.status import sum_amount_by_status, status_class
from pillarcard.functions.text import display_label, normalize_text, strip_whitespace
from pillarcard.operators.joins import join_lookup
from pillarcard.operators.ordering import compute_order_statistics
from pillarcard.operators.scope import DEFAULT_SCOPE, Scope
from pillarcard.operators.scoring import (
    filter_scorable_rows,
    merge_summaries,
    filter_named_systems,
    summarize_statuses,
    compute_total_scores,
)
from pillarcard.operators.sieve import Sieve
from pillarcard.operators.weights import match_misspelled_pairs
from pillarcard.runtime import limit_task_size, materialize
from pillarcard.schema import (
    FAILED,
    REQUIREMENT_KEY,
    PASSED,
    PERCENTAGE,
    SOURCE_ROW_KEY,
    TEAM_KEY,
)

LABEL_COLUMNS = ("community", *TEAM_KEY, "acronym", *REQUIREMENT_KEY)
MEASUREMENT_VALUE_COLUMNS = (*LABEL_COLUMNS, "status", "quantity", "measured_at")

_STATUS_BY_MEASURE = {"passed": PASSED, "failed": FAILED, "pct_obtained": PERCENTAGE}

# Scenario name -> (parsed quantity column to use, whether to correct misspelled requirement keys).
_CLEANUP_SCENARIOS = {
    "as_delivered": ("amount", False),
    "with_local_numbers": ("local", False),
    "with_pairs_respelt": ("amount", True),
    "with_both": ("local", True),
}


def profile_labels(df: DataFrame) -> DataFrame:
    """Return each distinct value of the label columns with its row count and three cleaned forms."""
    values = df.unpivot([], list(LABEL_COLUMNS), "column_name", "raw_value")
    transforms = {
        "stripped": strip_whitespace,
        "normalized": normalize_text,
        "label": display_label,
    }
    counts = values.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("n_rows")
    )
    return counts.withColumns(
        {name: transform("raw_value") for name, transform in transforms.items()}
    )


def profile_quantities(df: DataFrame) -> DataFrame:
    """Return each distinct quantity string with its row count, whether it is numeric, and its parsed amount."""
    counts = df.groupBy("quantity").agg(F.count("*").alias("n_rows"))
    return counts.withColumns(
        {
            "usable": parse_number("quantity").isNotNull(),
            "amount": parse_amount("quantity"),
        }
    )


def profile_statuses(df: DataFrame) -> DataFrame:
    """Return each distinct status string with its class, row count and total amount."""
    counts = df.groupBy("status").agg(
        F.count("*").alias("n_rows"),
        F.sum(parse_amount("quantity")).alias("amount_sum"),
    )
    return counts.select(
        "status", status_class().alias("status_class"), "n_rows", "amount_sum"
    )


def with_disposition(
    df: DataFrame, weights: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Add a `disposition` column with the first reason the row cannot earn points, or 'scored'."""
    configured = weights.select(
        *REQUIREMENT_KEY, F.lit(True).alias("_configured")
    ).distinct()
    disposition = (
        F.when(~scope.keeps(), "out_of_scope")
        .when(status_class().isNull(), "unknown_status")
        .when(
            F.greatest(
                *(F.col(name).isNull() for name in (*TEAM_KEY, *REQUIREMENT_KEY))
            ),
            "null_key",
        )
        .when(parse_number("quantity").isNull(), "bad_quantity")
        .when(F.col("_configured").isNull(), "unconfigured")
        .otherwise("scored")
    )
    return (
        join_lookup(df, configured, REQUIREMENT_KEY, "left")
        .withColumn("disposition", disposition)
        .drop("_configured")
    )


def count_dispositions(dispositions: DataFrame) -> DataFrame:
    """Return the row count and first source row for each file and disposition."""
    return dispositions.groupBy("source_path", "disposition").agg(
        F.count("*").alias("n_rows"), F.min("source_row").alias("first_row")
    )


def find_duplicate_groups(df: DataFrame) -> DataFrame:
    """Find groups of duplicate rows within and across files, with the excess amount the duplicates add.

    Nearly all rows are unique, so a first pass filters those out while shuffling only a hash of each row.
    The remaining rows are grouped by their actual values, so hash collisions cannot affect the result.
    """
    value_columns = list(MEASUREMENT_VALUE_COLUMNS)
    row_hash = F.xxhash64(*value_columns)
    with limit_task_size(df.sparkSession):
        bloom_filter = Sieve.of_repeats(df, row_hash)
    per_file = (
        bloom_filter.passing(df.select(*value_columns, *SOURCE_ROW_KEY), row_hash)
        .groupBy(*value_columns, "source_path")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source_row").alias("n_sheet_rows"),
            F.min("source_row").alias("source_row"),
        )
    )
    groups = per_file.groupBy(*value_columns).agg(
        F.min("source_path").alias("first_path"),
        F.min_by("source_row", "source_path").alias("first_row"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_sheet_rows").alias("n_sheet_rows"),
        F.count("*").alias("n_files"),
    )
    excess_amount = parse_amount("quantity") * (F.col("n_rows") - 1)
    return (
        groups.filter(F.col("n_rows") > 1)
        .withColumn("excess_amount", excess_amount)
        .drop(*value_columns)
    )


def find_percentage_overrides(df: DataFrame) -> DataFrame:
    """Find summary rows whose result sums several percentages, or where a percentage overrides pass/fail counts."""
    reported_pct = F.when(
        (F.col("status_class") == PERCENTAGE) & (F.col("amount") > 0), F.col("amount")
    )
    extras = [
        F.count(reported_pct).alias("n_percent_rows"),
        F.avg(reported_pct).alias("pct_mean"),
        F.max(reported_pct).alias("pct_max"),
    ]
    has_counts = F.col("total") > 0
    return (
        summarize_statuses(df, extras=extras)
        .filter(
            (F.col("pct_obtained") > 0) & ((F.col("n_percent_rows") > 1) | has_counts)
        )
        .withColumn("pass_rate", F.when(has_counts, pass_rate()))
        .select(
            *TEAM_KEY,
            *REQUIREMENT_KEY,
            "n_percent_rows",
            "pct_obtained",
            "pct_mean",
            "pct_max",
            "pass_rate",
        )
    )


def find_team_variants(df: DataFrame) -> DataFrame:
    """Find raw team names that differ only in case or whitespace, along with their most frequent spelling."""
    normalized_key = F.struct(*(normalize_text(name).alias(name) for name in TEAM_KEY))
    teams = materialize(
        filter_scorable_rows(df)
        .groupBy(*TEAM_KEY)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("team", normalized_key)
    )
    most_frequent = F.min(F.struct((-F.col("n_rows")).alias("fewer"), *TEAM_KEY))
    variant_groups = teams.groupBy("team").agg(
        F.count("*").alias("n_variants"),
        *(most_frequent[name].alias(f"main_{name}") for name in TEAM_KEY),
    )
    return join_lookup(
        teams, variant_groups.filter(F.col("n_variants") > 1), ["team"]
    ).drop("team")


def find_quantity_outliers(
    df: DataFrame, min_group_size: int = 8, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find counts more than `iqr_multiplier` interquartile ranges (IQR) outside their group's quartiles.

    Rows are grouped by system, requirement and status class. The IQR has a minimum of 1, so small changes
    are not flagged for a system that otherwise always reports the same count.
    """
    group_keys = ["acronym", *REQUIREMENT_KEY, "status_class"]
    counts = (
        filter_named_systems(filter_scorable_rows(df))
        .filter(
            (F.col("status_class") != PERCENTAGE) & parse_number("quantity").isNotNull()
        )
        .select(*SOURCE_ROW_KEY, *group_keys, "amount")
    )
    # Prune most groups using aggregates that need no sort. This is safe to do before deduplication.
    group_stats = counts.groupBy(*group_keys).agg(
        F.count("*").alias("n"), (F.max("amount") - F.min("amount")).alias("range")
    )
    candidate_groups = group_stats.filter(
        (F.col("n") >= min_group_size) & (F.col("range") >= iqr_multiplier)
    ).select(*group_keys)
    counts = materialize(
        join_lookup(counts, candidate_groups, group_keys, "left_semi").distinct()
    )
    ranks = {
        "lowest": lambda n: F.lit(1),
        "q1": lambda n: F.ceil(n / 4),
        "q3": lambda n: F.ceil(n * 3 / 4),
        "highest": lambda n: n,
    }
    margin = iqr_multiplier * F.greatest(F.col("q3") - F.col("q1"), F.lit(1.0))
    lower_bound = F.col("q1") - margin
    upper_bound = F.col("q3") + margin
    outlier_groups = (
        compute_order_statistics(counts, group_keys, "amount", ranks)
        .filter(
            (F.col("n") >= min_group_size)
            & ((F.col("lowest") < lower_bound) | (F.col("highest") > upper_bound))
        )
        .select(*group_keys, "q1", "q3", F.col("n").alias("n_group"))
    )
    outliers = join_lookup(counts, outlier_groups, group_keys).filter(
        ~F.col("amount").between(lower_bound, upper_bound)
    )
    return outliers.drop(*group_keys)


def compute_cleanup_impact(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each team's total score as delivered and under each cleanup scenario.

    The scenarios parse localized numbers, correct misspelled requirement keys, or do both. This shows whether
    the data quality issues in the other reports are worth fixing. The input is scanned once.
    """
    sums = (
        sum_amount_by_status(status, amount_column).alias(f"{measure}_{amount_column}")
        for amount_column in ("amount", "local")
        for measure, status in _STATUS_BY_MEASURE.items()
    )
    summary = materialize(
        filter_scorable_rows(df)
        .withColumn("local", parse_localized_amount("quantity"))
        .groupBy(*TEAM_KEY, *REQUIREMENT_KEY)
        .agg(*sums)
    )
    corrections = match_misspelled_pairs(
        summary.select(*REQUIREMENT_KEY).distinct(), weights
    )

    def build_scenario(name: str, amount_column: str, fix_spelling: bool) -> Column:
        key_columns = (
            F.coalesce(f"near_{key}", key).alias(key) if fix_spelling else key
            for key in REQUIREMENT_KEY
        )
        measures = (
            F.col(f"{measure}_{amount_column}").alias(measure)
            for measure in _STATUS_BY_MEASURE
        )
        return F.struct(F.lit(name).alias("variant"), *key_columns, *measures)

    scenarios = F.array(
        *(
            build_scenario(name, *options)
            for name, options in _CLEANUP_SCENARIOS.items()
        )
    )
    partials = join_lookup(summary, corrections, REQUIREMENT_KEY, "left").select(
        *TEAM_KEY, F.inline(scenarios)
    )
    unit = ("variant", *TEAM_KEY)
    scores = (
        F.max(F.when(F.col("variant") == name, F.col("total_score"))).alias(name)
        for name in _CLEANUP_SCENARIOS
    )
    return (
        compute_total_scores(merge_summaries(partials, unit), weights, unit)
        .groupBy(*TEAM_KEY)
        .agg(*scores)
    )
