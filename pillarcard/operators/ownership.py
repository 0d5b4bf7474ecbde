"""Ownership repair: assign unidentified rows to the team that owns their system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.functions.status import is_unidentified
from pillarcard.functions.text import normalize_text, strip_whitespace
from pillarcard.operators.joins import Lookup
from pillarcard.operators.ordering import add_row_number
from pillarcard.runtime import get_broadcast_threshold, materialize
from pillarcard.schema import TEAM_KEY

OWNER_COLUMNS = ("owner_release_train", "owner_squad")


def normalize_owner_entries(entries: DataFrame) -> DataFrame:
    """Normalize the acronym and strip whitespace from the team columns of owner list entries or edits."""
    return entries.withColumns(
        {
            "acronym": normalize_text("acronym"),
            **{name: strip_whitespace(name) for name in TEAM_KEY},
        }
    )


def is_complete() -> Column:
    """Return whether a normalized entry has a non-empty acronym, squad and release train."""
    return (
        (F.col("acronym") != "")
        & (F.col("squad") != "")
        & (F.col("release_train") != "")
    )


def build_ownership_lookup(entries: DataFrame) -> DataFrame:
    """Return the latest complete entry for each normalized acronym. Incomplete entries never override it."""
    latest_entry = F.max(F.struct("entry_id", "squad", "release_train"))
    complete_entries = normalize_owner_entries(entries).filter(is_complete())
    return (
        complete_entries.groupBy("acronym")
        .agg(latest_entry.alias("last"))
        .select("acronym", "last.*")
    )


def prepare_lookup(lookup: DataFrame | Lookup) -> Lookup:
    """Wrap the ownership table in a `Lookup` that can be reused across calls to the functions below."""
    if isinstance(lookup, Lookup):
        return lookup
    return Lookup(
        lookup.select("acronym", *TEAM_KEY).toDF("_system", *OWNER_COLUMNS), ["_system"]
    )


def with_owner(
    df: DataFrame, lookup: DataFrame | Lookup, condition: Column
) -> DataFrame:
    """Add the system's listed owner to rows that match `condition`. Other rows get null owner columns."""
    keyed = df.withColumn("_system", F.when(condition, normalize_text("acronym")))
    return prepare_lookup(lookup).join(keyed, "left").drop("_system")


def has_owner() -> Column:
    return F.col("owner_squad").isNotNull()


def repaired_team_columns() -> dict[str, Column]:
    """Return expressions for both repaired team columns: the owner's value, falling back to the original."""
    return {
        name: F.coalesce(owner_column, name)
        for name, owner_column in zip(TEAM_KEY, OWNER_COLUMNS, strict=True)
    }


def repair_teams(df: DataFrame, lookup: DataFrame | Lookup) -> DataFrame:
    """Replace the team of each unidentified row whose system is listed, and flag it as `repaired`.

    The release train is overwritten even if the row already has one. No rows are added or dropped.
    """
    enriched = with_owner(df, lookup, is_unidentified())
    return enriched.withColumns(
        {**repaired_team_columns(), "repaired": has_owner()}
    ).drop(*OWNER_COLUMNS)


def repair_outcome() -> Column:
    """Return the outcome of `repair_teams` for a row: 'repaired', 'unresolved' or 'untouched'."""
    return (
        F.when(F.col("repaired"), "repaired")
        .when(is_unidentified(), "unresolved")
        .otherwise("untouched")
    )


def aggregate_repairs(df: DataFrame, lookup: DataFrame | Lookup) -> DataFrame:
    """Aggregate raw rows into a compact summary of the repair.

    Each file gets one row for all its identified rows, and one row per raw acronym and release train among
    its unidentified rows, with the assigned owner.
    """
    flagged = df.withColumn("unidentified", is_unidentified())
    detail_columns = (
        F.when(F.col("unidentified"), F.col(name)).alias(name)
        for name in ("acronym", "release_train")
    )
    counts = flagged.groupBy("source_path", "unidentified", *detail_columns).agg(
        F.count("*").alias("n_rows")
    )
    owners = prepare_lookup(lookup)
    if owners.size_in_bytes > get_broadcast_threshold(df.sparkSession):
        # A salted join reads its left side three times, so materialize it to avoid recomputing the aggregation.
        counts = materialize(counts)
    return with_owner(counts, owners, F.col("unidentified"))


def compute_repair_counts(repair_summary: DataFrame) -> DataFrame:
    """Count rows per file: total, unidentified, repaired, unresolved and moved to another release train."""
    unidentified = F.col("unidentified")
    conditions = {
        "n_rows": F.lit(True),
        "n_unidentified": unidentified,
        "n_repaired": has_owner(),
        "n_unresolved": unidentified & ~has_owner(),
        "n_train_changed": has_owner()
        & ~F.col("release_train").eqNullSafe(F.col("owner_release_train")),
    }
    counts = (
        F.sum(F.when(condition, F.col("n_rows")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return repair_summary.groupBy("source_path").agg(*counts)


def list_unmatched_acronyms(repair_summary: DataFrame) -> DataFrame:
    """List each file's stripped acronyms whose unidentified rows matched no owner, numbered in sort order."""
    unmatched = (
        repair_summary.filter(F.col("acronym").isNotNull() & ~has_owner())
        .groupBy("source_path", strip_whitespace("acronym").alias("acronym"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    numbered = add_row_number(unmatched, ["source_path"], ["acronym"], "list_no")
    return numbered.select(
        "source_path", "acronym", F.col("list_no").cast("int"), "n_rows"
    )
