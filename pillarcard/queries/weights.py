"""Queries for the requirement inventory and the weight configuration."""

from pyspark.sql import DataFrame, SparkSession

from pillarcard.operators import inventory, weights
from pillarcard.plans import suggest, upkeep
from pillarcard.queries.tables import Tables
from pillarcard.runtime import new_scratch_path
from pillarcard.sinks.store import Store
from pillarcard.sources.weight_files import load_weights


def suggest_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Run the inventory job and return the suggested weight hierarchy, read back from its output."""
    output_path = new_scratch_path(spark, "suggestion")
    return suggest.suggest_weights(
        spark, Tables(spark, folder)["measurements"], output_path
    ).outline


def requirement_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered in-scope (indicator, requirement) pairs with row counts and equal initial weights."""
    return inventory.take_inventory(Tables(spark, folder).scoped()).drop(
        "indicator_no", "requirement_no"
    )


def pillar_weight_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the named pillars for each run request, with a total weight of 100 split among them."""
    return upkeep.split_requested_pillars(
        Tables(spark, folder)["run_requests"], new_scratch_path(spark, "pillars")
    )


def flatten_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the active weight hierarchy to one row per configured requirement."""
    return load_weights(spark, Tables(spark, folder)["pillar_config"])


def weight_config_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report weight sums, unparseable weights, duplicates and team counts for each configured requirement."""
    tables = Tables(spark, folder)
    return weights.audit_weights(tables["pillar_config"], tables.summary())


def unconfigured_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Return measured pairs that have no configured weight, each with its likely match in the configuration."""
    tables = Tables(spark, folder)
    return weights.find_unconfigured_pairs(tables.scoped(), tables.weights())


def weights_merge_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Store the weights, merge in newly measured pairs and return the stored result."""
    tables = Tables(spark, folder)
    store = Store(spark, new_scratch_path(spark, "weights"))
    upkeep.store_weights(store, tables.weights())
    hierarchy_df = inventory.suggest_hierarchy(
        inventory.take_inventory(tables.scoped()), inventory.equal_pillars(spark)
    )
    return upkeep.merge_into_weights(store, inventory.outline_weights(hierarchy_df))


def weight_draft_import(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and flatten the saved JSON drafts, writing the valid ones as weight tables."""
    return upkeep.import_weight_drafts(
        Tables(spark, folder)["weight_drafts"], new_scratch_path(spark, "drafts")
    )
