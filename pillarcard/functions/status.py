"""Column expressions for classifying status and squad values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pillarcard.functions.columns import as_column, map_lookup
from pillarcard.functions.text import equals_normalized, strip_whitespace
from pillarcard.schema import FAILED, PASSED, PERCENTAGE, UNIDENTIFIED_SQUAD

_STATUS_CLASSES = (PASSED, FAILED, PERCENTAGE)


def status_class(status: Column | str = "status") -> Column:
    """Map a status to its status class, or to null if it is not recognized.

    Matching ignores case and leading or trailing whitespace. Words must be separated by a single regular space.
    """
    text = as_column(status).cast("string")
    matched_class = map_lookup(
        F.upper(strip_whitespace(text)),
        {name.upper(): name for name in _STATUS_CLASSES},
    )
    return F.when(text.isin(*_STATUS_CLASSES), text).otherwise(matched_class)


def sum_amount_by_status(status_class: str, amount_col: str = "amount") -> Column:
    """Sum the amounts of classified rows in the given status class, returning 0 if no row matches."""
    return F.sum(
        F.when(F.col("status_class") == status_class, F.col(amount_col)).otherwise(0.0)
    )


def is_failure() -> Column:
    """Check whether a classified row has a failed status and a positive amount."""
    return (F.col("status_class") == FAILED) & (F.col("amount") > 0)


def is_unidentified(squad: Column | str = "squad") -> Column:
    """Check whether a squad is the placeholder that the exports use for an unknown owner."""
    return equals_normalized(squad, UNIDENTIFIED_SQUAD)
