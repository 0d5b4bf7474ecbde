"""Diff the revisions of corrected files. Rows are compared by content because row numbers may change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarcard.functions.numbers import parse_amount
from pillarcard.operators.joins import join_lookup
from pillarcard.runtime import materialize
from pillarcard.schema import REQUIREMENT_KEY, SOURCE_ROW_KEY, TEAM_KEY

_VERSION_KEYS = ["source_path", "revision"]
_ENTRY_KEYS = [
    "community",
    *TEAM_KEY,
    "acronym",
    *REQUIREMENT_KEY,
    "status",
    "measured_at",
]


def compare_revisions(rows: DataFrame, revised_rows: DataFrame) -> DataFrame:
    """Return the entries whose raw quantities differ between each version in `revised_rows` and the previous one.

    The previous version is the path's next lower revision, or else its original delivery in `rows`. Entries are
    keyed by raw community, team, system, requirement, status and time. Each is marked 'added', 'removed' or
    'changed', with row counts and amounts before and after.
    """
    revision_window = Window.partitionBy("source_path").orderBy("revision")
    versions = materialize(
        revised_rows.select(_VERSION_KEYS)
        .distinct()
        .withColumn("next", F.lead("revision").over(revision_window))
    )
    columns = [*SOURCE_ROW_KEY, *_ENTRY_KEYS, "quantity"]
    first_revisions = versions.groupBy("source_path").agg(
        F.min("revision").alias("revision")
    )
    originals = join_lookup(
        rows.select(columns), first_revisions, ["source_path"]
    ).withColumn("is_new", F.lit(False))
    # Emit each corrected row twice: as the new side of its own revision and the old side of the next.
    sides = F.stack(F.lit(2), "revision", F.lit(True), "next", F.lit(False)).alias(
        "version", "is_new"
    )
    corrected = join_lookup(
        revised_rows.select(*columns, "revision"), versions, _VERSION_KEYS
    ).select(*columns, sides)
    combined = originals.union(corrected).dropna(subset="revision").distinct()

    quantity_counts = combined.groupBy(*_VERSION_KEYS, *_ENTRY_KEYS, "quantity").agg(
        F.count_if(~F.col("is_new")).alias("before"),
        F.count_if("is_new").alias("after"),
    )
    change_type = (
        F.when(F.sum("before") == 0, "added")
        .when(F.sum("after") == 0, "removed")
        .otherwise("changed")
    )
    entries = quantity_counts.groupBy(*_VERSION_KEYS, *_ENTRY_KEYS).agg(
        F.bool_or(F.col("before") != F.col("after")).alias("differs"),
        change_type.alias("outcome"),
        *(F.sum(side).alias(f"n_{side}") for side in ("before", "after")),
        *(
            F.sum(F.col(side) * parse_amount("quantity")).alias(f"amount_{side}")
            for side in ("before", "after")
        ),
    )
    return entries.filter("differs").drop("differs")
