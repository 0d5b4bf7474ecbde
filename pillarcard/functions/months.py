"""Calendar months as consecutive integer indexes, so that the previous month is `index - 1`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pillarcard.functions.columns import as_column


def month_index(timestamp: Column | str = "measured_at") -> Column:
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def format_month(index: Column | str = "month_no") -> Column:
    """Format a month index as 'YYYY-MM'."""
    month = as_column(index)
    return F.format_string(
        "%04d-%02d", F.floor(month / 12), F.pmod(month, F.lit(12)) + 1
    )
