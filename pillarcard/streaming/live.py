"""Streaming jobs that incrementally update pillar scores, the inventory, weekly pass rates and open failures.

Each batch reads only the buckets for its keys and writes only the changed rows. Results are independent of
arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pillarcard.functions.numbers import pass_rate
from pillarcard.functions.status import sum_amount_by_status, is_failure
from pillarcard.operators.inventory import stripped_pair
from pillarcard.operators.scope import DEFAULT_SCOPE, Scope, filter_to_scope
from pillarcard.operators.scoring import (
    filter_named_systems,
    score_pillars_from_summary,
    summarize_statuses,
)
from pillarcard.operators.trends import (
    SYSTEM_PAIR_KEYS,
    filter_dated_checks,
    get_latest_per_key,
)
from pillarcard.runtime import materialize
from pillarcard.schema import FAILED, REQUIREMENT_KEY, PASSED, TEAM_KEY
from pillarcard.sinks.store import Transaction
from pillarcard.streaming.feeds import start_transactional_stream


def maintain_pillar_scores(
    stream_df: DataFrame,
    weights_df: DataFrame,
    output_path: str,
    scope: Scope = DEFAULT_SCOPE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the store's `summary` and `pillars` tables to reflect all rows read so far.

    The summary is the streaming state. Scores are not additive, so they are recomputed for each team in a batch.
    """
    weights_df = materialize(weights_df)

    def process_batch(updates_df: DataFrame, txn: Transaction) -> None:
        upserted_df = txn.upsert(
            "summary", updates_df, [*TEAM_KEY, *REQUIREMENT_KEY], bucket_by=TEAM_KEY
        )
        txn.upsert(
            "pillars",
            score_pillars_from_summary(txn.look_up("summary", upserted_df), weights_df),
            TEAM_KEY,
        )

    return start_transactional_stream(
        summarize_statuses(filter_to_scope(stream_df, scope)),
        output_path,
        process_batch,
        trigger_interval,
        "update",
    )


def maintain_inventory(
    stream_df: DataFrame,
    weights_df: DataFrame,
    output_path: str,
    scope: Scope = DEFAULT_SCOPE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the store's `inventory` table and add one `alerts` row per requirement with no configured weight."""
    configured_df = materialize(
        weights_df.select(*REQUIREMENT_KEY, F.lit(True).alias("configured")).distinct()
    )
    inventory_df = (
        filter_to_scope(stream_df, scope)
        .groupBy(*stripped_pair())
        .agg(
            F.count("*").alias("n_rows"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )

    def process_batch(updates_df: DataFrame, txn: Transaction) -> None:
        flagged_df = updates_df.join(
            configured_df, list(REQUIREMENT_KEY), "left"
        ).fillna(False, "configured")
        alerts_df = txn.upsert("inventory", flagged_df, REQUIREMENT_KEY).filter(
            ~F.col("configured")
        )
        if txn.has("alerts"):
            alerts_df = alerts_df.join(
                txn.look_up("alerts", alerts_df), list(REQUIREMENT_KEY), "left_anti"
            )
        txn.upsert(
            "alerts",
            alerts_df.select(*REQUIREMENT_KEY, "first_delivered_at"),
            REQUIREMENT_KEY,
        )

    return start_transactional_stream(
        inventory_df, output_path, process_batch, trigger_interval, "update"
    )


def maintain_weekly_pass_rates(
    stream_df: DataFrame,
    output_path: str,
    scope: Scope = DEFAULT_SCOPE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert pass rates by week (Monday to Sunday), release train and indicator into the store's `weeks` table."""
    week_start = F.trunc(F.col("measured_at").cast("date"), "week")
    weekly_df = (
        filter_dated_checks(filter_to_scope(stream_df, scope))
        .groupBy(week_start.alias("week_start"), "release_train", "indicator")
        .agg(
            F.count("*").alias("n_rows"),
            sum_amount_by_status(PASSED).alias("passed"),
            sum_amount_by_status(FAILED).alias("failed"),
        )
        .withColumn("pass_rate", pass_rate())
    )
    keys = ["week_start", "release_train", "indicator"]
    return start_transactional_stream(
        weekly_df,
        output_path,
        lambda updates_df, txn: txn.upsert("weeks", updates_df, keys),
        trigger_interval,
        "update",
    )


def maintain_open_failures(
    stream_df: DataFrame,
    output_path: str,
    scope: Scope = DEFAULT_SCOPE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the store's `open_failures` table of systems whose latest check of a requirement failed.

    State is stored in the `latest_checks` table, which holds only one row per system and requirement.
    It includes passed checks so that an older, late-arriving failure is not reported as open.
    """
    measurements_df = filter_named_systems(
        filter_dated_checks(filter_to_scope(stream_df, scope))
    ).withColumnRenamed("measured_at", "checked_at")
    check_keys = [*SYSTEM_PAIR_KEYS, "checked_at"]

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        checks_df = batch_df.groupBy(*check_keys).agg(
            sum_amount_by_status(PASSED).alias("passed"),
            sum_amount_by_status(FAILED).alias("failed"),
            F.max(is_failure()).alias("open"),
        )
        latest_df = get_latest_per_key(checks_df, SYSTEM_PAIR_KEYS, "checked_at")
        if txn.has("latest_checks"):
            incoming_df = materialize(latest_df)
            grouped_checks = (
                txn.look_up("latest_checks", incoming_df)
                .unionByName(incoming_df)
                .groupBy(*check_keys)
            )
            merged_df = grouped_checks.agg(
                *(F.sum(name).alias(name) for name in ("passed", "failed")),
                F.max("open").alias("open")
            )
            latest_df = get_latest_per_key(merged_df, SYSTEM_PAIR_KEYS, "checked_at")
        latest_df = txn.upsert("latest_checks", latest_df, SYSTEM_PAIR_KEYS)
        open_df = latest_df.filter("open").drop("open")
        closed_df = latest_df.filter(~F.col("open"))
        txn.upsert("open_failures", open_df, SYSTEM_PAIR_KEYS, touched=closed_df)

    return start_transactional_stream(
        measurements_df.select(*check_keys, "status_class", "amount"),
        output_path,
        process_batch,
        trigger_interval,
    )
