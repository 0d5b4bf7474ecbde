"""SCD Type 2 history of published pillar scores: a version stays open while a team's result is unchanged.

A closing is a calendar month with at least one delivery. Its scores use all data delivered by month end, taking the
highest revision of each file at that point. The store holds current (`open`) and finalized (`closed`) versions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarcard.functions.months import format_month, month_index
from pillarcard.operators.joins import join_lookup
from pillarcard.operators.scope import DEFAULT_SCOPE, Scope, filter_to_scope
from pillarcard.operators.scoring import (
    filter_scorable_rows,
    merge_summaries,
    score_pillars_from_summary,
    status_aggregates,
)
from pillarcard.operators.sieve import deduplicate_rows
from pillarcard.runtime import (
    limit_task_size,
    materialize,
    run_concurrently,
    get_max_task_rows,
)
from pillarcard.schema import REQUIREMENT_KEY, TEAM_KEY
from pillarcard.sinks.store import Store

_PILLAR_KEYS = [*TEAM_KEY, "pillar", "pillar_weight"]
_SCORE_COLUMNS = ["pillar_result_pct", "pillar_score"]
_DELIVERY_KEYS = ["source_path", "revision", "month"]

# Sentinel that sorts below any revision of a corrected file.
_FIRST_DELIVERY_REVISION = -(2**63)


def close_months(
    store: Store,
    measurements_df: DataFrame,
    corrections_df: DataFrame,
    weights_df: DataFrame,
    until: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> None:
    """Incrementally add the closings after the last stored one, up to and including `until` ('YYYY-MM') if given.

    Rows are aggregated once, regardless of the number of closings. Stored closings are not reprocessed.
    """
    initial_df = measurements_df.withColumn("revision", F.lit(_FIRST_DELIVERY_REVISION))
    delivered_df = initial_df.unionByName(
        corrections_df, allowMissingColumns=True
    ).withColumn("month", month_index("delivered_at"))
    delivery_counts_df = materialize(delivered_df.groupBy(_DELIVERY_KEYS).count())
    # Safe to collect: there is one row per month, regardless of the input size.
    months = (
        delivery_counts_df.select("month", format_month("month")).distinct().collect()
    )
    last_closing = store.properties.get("last_closing", "")
    closings = sorted(
        month for month in months if last_closing < month[1] <= (until or month[1])
    )
    if not closings and store.has("open"):
        return
    month_indexes, month_labels = ([closing[i] for closing in closings] for i in (0, 1))
    with limit_task_size(store.spark):
        reports_df = _build_monthly_reports(
            filter_to_scope(delivered_df, scope),
            delivery_counts_df,
            weights_df,
            month_indexes,
        )
        if store.has("open"):
            reports_df = reports_df.unionByName(
                store.read("open").withColumn("step", F.lit(-1))
            )
        versions_df = materialize(_build_score_versions(reports_df, month_labels))
    with store.transaction() as txn:
        txn.properties["last_closing"] = max(month_labels, default=last_closing)
        run_concurrently(
            store.spark,
            lambda: txn.replace(
                "open", versions_df.filter("valid_to IS NULL").drop("valid_to")
            ),
            lambda: txn.append(
                "closed", versions_df.filter("valid_to IS NOT NULL").drop("latest_pct")
            ),
        )


def read_score_history(store: Store) -> DataFrame:
    """Return all versions, each with the scores of its first closing (`valid_from`).

    `valid_to` is exclusive, and null for open versions.
    """
    versions_df = store.read("closed").unionByName(
        store.read("open"), allowMissingColumns=True
    )
    return versions_df.select(*_PILLAR_KEYS, "valid_from", "valid_to", *_SCORE_COLUMNS)


def read_scores_as_of(store: Store, month: str) -> DataFrame:
    """Return the published pillar scores as of the end of `month` ('YYYY-MM')."""
    is_effective = (F.col("valid_from") <= month) & F.coalesce(
        F.col("valid_to") > month, F.lit(True)
    )
    return (
        read_score_history(store)
        .filter(is_effective)
        .select(*_PILLAR_KEYS, *_SCORE_COLUMNS)
    )


def _build_monthly_reports(
    delivered_df: DataFrame,
    delivery_counts_df: DataFrame,
    weights_df: DataFrame,
    month_indexes: list[int],
) -> DataFrame:
    """Compute the pillar scores for each closing. `step` is the closing's position in `month_indexes`."""
    higher_revisions_window = (
        Window.partitionBy("source_path")
        .orderBy(F.desc("revision"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    arrivals_df = delivery_counts_df.groupBy("source_path", "revision").agg(
        F.min("month").alias("month")
    )
    superseded_df = arrivals_df.select(
        "source_path",
        "revision",
        F.min("month").over(higher_revisions_window).alias("replaced"),
    ).dropna()

    amounts_df = filter_scorable_rows(delivered_df).select(
        *_DELIVERY_KEYS,
        "source_row",
        *TEAM_KEY,
        *REQUIREMENT_KEY,
        "status_class",
        "amount",
    )
    deduplicated_df = deduplicate_rows(amounts_df, [*_DELIVERY_KEYS, "source_row"])
    effective_dated_df = join_lookup(
        deduplicated_df, superseded_df, ["source_path", "revision"], "left"
    )
    partial_aggs_df = effective_dated_df.groupBy(
        "month", "replaced", *TEAM_KEY, *REQUIREMENT_KEY
    ).agg(*status_aggregates())
    # Repartition the aggregates by team before exploding them per closing, to avoid shuffling the exploded rows.
    spark = delivered_df.sparkSession
    n_rows = delivery_counts_df.agg(F.sum("count")).first()[0] or 0
    partial_aggs_df = partial_aggs_df.repartition(
        max(n_rows // get_max_task_rows(spark), spark.sparkContext.defaultParallelism),
        *TEAM_KEY,
    )
    snapshots_df = partial_aggs_df.select(
        "*",
        F.posexplode(F.lit(month_indexes).cast("array<int>")).alias("step", "closing"),
    ).filter("month <= closing AND (replaced IS NULL OR closing < replaced)")
    group_keys = ("step", "closing", *TEAM_KEY)
    pillars_df = score_pillars_from_summary(
        merge_summaries(snapshots_df, group_keys), weights_df, group_keys
    )
    latest_pct = F.col("pillar_result_pct").alias("latest_pct")
    return pillars_df.select(
        *_PILLAR_KEYS,
        format_month("closing").alias("valid_from"),
        *_SCORE_COLUMNS,
        latest_pct,
        "step",
    )


def _build_score_versions(reports_df: DataFrame, month_labels: list[str]) -> DataFrame:
    pillar_window = Window.partitionBy(*_PILLAR_KEYS).orderBy("step")
    is_consecutive = F.lag("step").over(pillar_window) == F.col("step") - 1
    is_unchanged = is_consecutive & (
        F.abs(F.col("latest_pct") - F.lag("latest_pct").over(pillar_window)) <= 1e-6
    )
    change_flags_df = reports_df.withColumn(
        "starts", F.when(is_unchanged, 0).otherwise(1)
    )
    return (
        change_flags_df.withColumn("version", F.sum("starts").over(pillar_window))
        .groupBy(*_PILLAR_KEYS, "version")
        .agg(
            *(
                F.min_by(name, "step").alias(name)
                for name in ("valid_from", *_SCORE_COLUMNS)
            ),
            F.max_by("latest_pct", "step").alias("latest_pct"),
            F.get(F.lit(month_labels).cast("array<string>"), F.max("step") + 1).alias(
                "valid_to"
            ),
        )
        .drop("version")
    )
