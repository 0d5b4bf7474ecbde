"""Sketch-based approximate aggregations and deterministic audit sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarcard.functions import filenames
from pillarcard.functions.months import format_month, month_index
from pillarcard.functions.numbers import parse_number
from pillarcard.functions.status import is_failure
from pillarcard.functions.text import normalize_text, strip_whitespace
from pillarcard.operators.scoring import (
    classify_rows,
    filter_scorable_rows,
    filter_named_systems,
)
from pillarcard.schema import REQUIREMENT_KEY, PASSED, SOURCE_ROW_KEY, TEAM_KEY

# 2 ** 14 registers: a standard error of 0.8% in at most 16 KiB.
_SKETCH_PRECISION = 14

# Percentile rank error is at most 0.1% of the row count.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, the frequent-items count error is below 0.2% of the row count.
_TRACKED_SYSTEMS = 2000
_COUNT_RELATIVE_ERROR = 0.0025


def build_system_sketches(rows: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the distinct systems per indicator and month."""
    sketches = (
        filter_named_systems(rows)
        .groupBy(
            strip_whitespace("indicator").alias("indicator"),
            month_index().alias("month_no"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("acronym", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    period = F.when(F.col("month_no").isNull(), "undated").otherwise(format_month())
    return sketches.select("indicator", period.alias("period"), "n_rows", "sketch")


def estimate_distinct_systems(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate the distinct systems per indicator and period, including an 'all' rollup."""
    with_rollup = sketches.withColumn(
        "period", F.explode(F.array("period", F.lit("all")))
    )
    return with_rollup.groupBy("indicator", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_systems"),
    )


def estimate_quantity_percentiles(rows: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate percentiles of valid quantities per indicator and status class."""
    parsed = classify_rows(rows).withColumn("amount", parse_number("quantity"))
    percentiles = F.percentile_approx(
        "amount", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    stats = parsed.groupBy(
        strip_whitespace("indicator").alias("indicator"), "status_class"
    ).agg(
        F.count("amount").alias("n_rows"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *(percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )
    return stats.filter(F.col("n_rows") > 0)


def find_frequent_failing_systems(
    rows: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Find systems that account for at least `min_share` of a directorate's failed checks, using a top-k sketch.

    The threshold is lowered by the sketch's error bound, so there are no false negatives, but systems just below
    `min_share` may be included.
    """
    if min_share < 2 * _COUNT_RELATIVE_ERROR:
        raise ValueError(
            f"Shares below {2 * _COUNT_RELATIVE_ERROR} are within the error of the sketch"
        )
    threshold = min_share - _COUNT_RELATIVE_ERROR
    max_candidates = int(1 / threshold) + 1
    top_systems = F.call_function(
        "approx_top_k", F.col("acronym"), F.lit(max_candidates), F.lit(_TRACKED_SYSTEMS)
    )
    return (
        filter_named_systems(classify_rows(rows).filter(is_failure()))
        .groupBy(normalize_text(filenames.directorate()).alias("directorate"))
        .agg(F.count("*").alias("n_failures"), top_systems.alias("leaders"))
        .select(
            "directorate",
            "n_failures",
            F.inline("leaders").alias("acronym", "est_failures"),
        )
        .filter(F.col("est_failures") >= threshold * F.col("n_failures"))
        .select("directorate", "acronym", "n_failures", "est_failures")
    )


def draw_audit_sample(
    rows: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` passed checks per team, uniformly over source rows.

    Rows are ranked by a hash of their source row key, so the sample is unaffected by row order or duplicates. Spark
    limits each partition to `sample_size` rows per team before the shuffle, so large teams do not cause skew.
    """
    columns = [*SOURCE_ROW_KEY, *TEAM_KEY, "acronym", *REQUIREMENT_KEY, "quantity"]
    passed = filter_scorable_rows(rows).filter(
        (F.col("status_class") == PASSED) & (F.col("amount") > 0)
    )
    candidate_counts = passed.groupBy(*TEAM_KEY).agg(
        F.count_distinct(*SOURCE_ROW_KEY).alias("n_candidates")
    )
    sample_window = Window.partitionBy(*TEAM_KEY).orderBy(
        F.xxhash64(F.lit(seed), *SOURCE_ROW_KEY), *SOURCE_ROW_KEY
    )
    candidates = passed.select(*columns).distinct()
    sampled = candidates.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= sample_size
    )
    return sampled.join(candidate_counts, list(TEAM_KEY)).select(
        *columns, "n_candidates"
    )
