"""Use a Bloom filter to isolate the few candidate matches or duplicates, so all other rows avoid a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.functions.columns import quote_identifier
from pillarcard.runtime import materialize

_HASHES_PER_WORD = 4
# Caps the broadcast size. Beyond this, more hashes share each word, which only raises the false positive rate.
_MAX_WORDS = 1 << 20


class Sieve:
    """A Bloom filter over a column of 64-bit hashes, stored as a broadcast table of 64-bit words.

    There are no false negatives, but false positives are possible, so matches need an exact check afterwards.
    """

    def __init__(self, hashes: DataFrame):
        hashes = materialize(hashes.toDF("hash"))
        hash_col = F.col("hash")
        self._n_words = min(hashes.count() // _HASHES_PER_WORD + 1, _MAX_WORDS)
        words = hashes.groupBy(self._word_no(hash_col).alias("_word_no")).agg(
            F.bit_or(_bits(hash_col)).alias("_word")
        )
        self._words = materialize(words)

    @classmethod
    def of_repeats(cls, rows: DataFrame, hash_col: Column) -> "Sieve":
        """Build a filter from the hashes that occur in more than one row. Only the hashes are shuffled."""
        return cls(
            rows.groupBy(hash_col.alias("hash"))
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )

    def split(
        self, rows: DataFrame, hash_col: Column, anyway: Column | bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into (candidates, rest). A candidate passes the filter or satisfies the `anyway` condition."""
        probed = rows.join(
            F.broadcast(self._words),
            self._word_no(hash_col) == F.col("_word_no"),
            "left",
        )
        mask = _bits(hash_col)
        is_candidate = F.coalesce(
            (F.col("_word").bitwiseAND(mask) == mask) | anyway, F.lit(False)
        )
        return probed.filter(is_candidate).drop("_word_no", "_word"), probed.filter(
            ~is_candidate
        ).drop("_word_no", "_word")

    def passing(
        self, rows: DataFrame, hash_col: Column, anyway: Column | bool = False
    ) -> DataFrame:
        return self.split(rows, hash_col, anyway)[0]

    def _word_no(self, hash_col: Column) -> Column:
        return F.pmod(hash_col, F.lit(self._n_words))


def deduplicate_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `rows.distinct()`, but shuffle full rows only if they may share their `keys`.

    Intended for scans with few duplicate keys. If any key column is missing, all columns are used as keys.
    """
    key_hash = F.xxhash64(
        *(
            keys
            if set(keys) <= set(rows.columns)
            else map(quote_identifier, rows.columns)
        )
    )
    candidates, unique_rows = Sieve.of_repeats(rows, key_hash).split(rows, key_hash)
    return unique_rows.union(candidates.distinct())


def _bits(hash_col: Column) -> Column:
    """Return a 64-bit mask with up to four bits set, at positions taken from the upper 24 bits of the hash."""
    positions = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
