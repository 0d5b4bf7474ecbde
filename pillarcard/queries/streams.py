"""Streaming queries: each replays a full table in micro-batches and runs until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from pillarcard.queries.tables import Tables
from pillarcard.runtime import new_scratch_path
from pillarcard.schema import SOURCE_ROW_KEY, TEAM_KEY, WORKBOOK_SCHEMA
from pillarcard.sinks.store import Store
from pillarcard.streaming import landing, live
from pillarcard.streaming.feeds import replay_table


def stream_pillar_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pillar scores maintained incrementally from the measurement stream."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "live-scores")
    live.maintain_pillar_scores(
        _replay_measurements(tables), tables.weights(), output_path
    ).awaitTermination()
    return Store(spark, output_path).read("pillars")


def stream_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running requirement inventory, emitting one alert per requirement with no configured weight."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "live-inventory")
    live.maintain_inventory(
        _replay_measurements(tables), tables.weights(), output_path
    ).awaitTermination()
    return Store(spark, output_path).read("inventory")


def stream_weekly_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly pass rates per release train and indicator, updated for late-arriving rows."""
    output_path = new_scratch_path(spark, "live-weeks")
    live.maintain_weekly_pass_rates(
        _replay_measurements(Tables(spark, folder)), output_path
    ).awaitTermination()
    return Store(spark, output_path).read("weeks")


def stream_open_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the systems whose latest check of a requirement failed."""
    output_path = new_scratch_path(spark, "live-failures")
    live.maintain_open_failures(
        _replay_measurements(Tables(spark, folder)), output_path
    ).awaitTermination()
    return Store(spark, output_path).read("open_failures")


def stream_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ownership repair stream and return each ingested row's team and repair outcome."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "live-repair")
    landing.ingest_repaired(
        _replay_measurements(tables), tables.lookup(), output_path
    ).awaitTermination()
    return (
        Store(spark, output_path)
        .read("repaired")
        .select(*SOURCE_ROW_KEY, *TEAM_KEY, "acronym", "outcome")
    )


def stream_landing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the measurement stream, deduplicating by source row, and return the landed table."""
    output_path = new_scratch_path(spark, "live-landing")
    landing.ingest_deduplicated(
        _replay_measurements(Tables(spark, folder)), output_path
    ).awaitTermination()
    return Store(spark, output_path).read("landed")


def stream_workbook_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, decode and ingest each streamed workbook once, and return the ingestion log."""
    output_path = new_scratch_path(spark, "live-intake")
    workbook_stream = replay_table(
        spark, Tables(spark, folder).path("workbooks"), WORKBOOK_SCHEMA
    )
    landing.ingest_workbooks(workbook_stream, output_path).awaitTermination()
    return Store(spark, output_path).read("log")


def _replay_measurements(tables: Tables) -> DataFrame:
    return replay_table(tables.spark, tables.path("measurements"))
