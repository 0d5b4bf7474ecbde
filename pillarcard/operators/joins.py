"""Skew-resistant joins between large DataFrames and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.functions.columns import quote_identifier
from pillarcard.runtime import get_broadcast_threshold, materialize, get_max_task_rows

_FIELD_OVERHEAD_BYTES = 16

# Cap the number of salted keys to bound the size of the hot-key broadcast. Any remaining key accounts for
# at most 0.01% of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 10_000


class Lookup:
    """A lookup table that is materialized and sized once for reuse across joins with larger DataFrames.

    Uses a broadcast join if the table fits within the session's broadcast threshold, which avoids shuffling the
    other side. Otherwise falls back to a shuffle join with hot keys salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = materialize(table)
        self.keys = list(keys)
        self.size_in_bytes = _estimate_size_bytes(self.table)

    def is_empty(self) -> bool:
        return self.size_in_bytes == 0

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Equi-join `rows` to the table; `how` is inner, left, left_semi or left_anti.

        The columns of `rows` come first and keep their order.
        """
        if self.size_in_bytes <= get_broadcast_threshold(rows.sparkSession):
            joined = rows.join(F.broadcast(self.table), self.keys, how)
        else:
            joined = _salted_join(rows, self.table, self.keys, how)
        lookup_cols = (
            [name for name in self.table.columns if name not in self.keys]
            if how in ("inner", "left")
            else []
        )
        return joined.selectExpr(*map(quote_identifier, [*rows.columns, *lookup_cols]))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup` through a single-use `Lookup`."""
    return Lookup(lookup, keys).join(rows, how)


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = F.octet_length(
        F.struct("*").cast("string")
    ) + _FIELD_OVERHEAD_BYTES * len(df.columns)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    keyed_rows = rows.dropna(subset=keys)
    hot_keys = materialize(
        keyed_rows.groupBy(*keys)
        .agg(
            F.ceil(F.count("*") / get_max_task_rows(rows.sparkSession))
            .cast("int")
            .alias("_salts")
        )
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    # Salt by input partition ID: unlike a random number it is stable across task retries,
    # and unlike a row hash it also spreads out exact duplicates.
    left = keyed_rows.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", F.spark_partition_id() % n_salts
    )
    right = lookup.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined = left.drop("_salts").join(
        right.drop("_salts").hint("merge"), [*keys, "_salt"], how
    )
    if how in ("inner", "left_semi"):
        return joined
    # Rows with a null join key never match, so they bypass the shuffle.
    null_key_rows = rows.filter(
        F.greatest(F.lit(False), *(F.col(key).isNull() for key in keys))
    )
    return joined.unionByName(null_key_rows, allowMissingColumns=True)
