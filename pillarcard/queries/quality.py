"""Data quality queries: profile raw values and find rows that distort scores or are excluded from scoring."""

from pyspark.sql import DataFrame, SparkSession

from pillarcard.operators import quality
from pillarcard.plans import upkeep
from pillarcard.queries.tables import Tables
from pillarcard.runtime import new_scratch_path


def text_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct label with its stripped, normalized and display forms."""
    return quality.profile_labels(Tables(spark, folder)["measurements"])


def quantity_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct quantity string with its parsed numeric value."""
    return quality.profile_quantities(Tables(spark, folder)["measurements"])


def status_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct status string with its class, row count and total amount."""
    return quality.profile_statuses(Tables(spark, folder)["measurements"])


def row_disposition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each file's rows by disposition (scored or the exclusion reason) and quarantine invalid rows."""
    tables = Tables(spark, folder)
    return upkeep.account_for_rows(
        tables["measurements"],
        tables.weights(),
        new_scratch_path(spark, "dispositions"),
    )


def duplicate_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Find measurements that were entered or loaded more than once."""
    return quality.find_duplicate_groups(Tables(spark, folder)["measurements"])


def percentage_override_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find results where multiple percentages are summed or a percentage overrides pass/fail counts."""
    return quality.find_percentage_overrides(Tables(spark, folder).scoped())


def team_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find teams whose score is split across multiple spellings of their name."""
    return quality.find_team_variants(Tables(spark, folder).scoped())


def quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outlier counts relative to the same system's other counts for a requirement."""
    return quality.find_quantity_outliers(Tables(spark, folder).scoped())


def cleanup_score_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute what each team's total would be if decimal commas were parsed and misspelled requirements matched."""
    tables = Tables(spark, folder)
    return quality.compute_cleanup_impact(tables.scoped(), tables.weights())
