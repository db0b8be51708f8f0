"""Bloom filters that avoid shuffling rows with no possible match."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.operators.limits import MAX_BROADCAST_KEYS

_DIGEST = "_filter_digest"
_WORD = "_filter_word"
_BITS = "_filter_bits"


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over a set of keys, used to split any DataFrame that has the key columns. Null is a valid key.

    It is broadcast as at most ``MAX_BROADCAST_KEYS`` 64-bit words, regardless of the number of keys. It has no false
    negatives, but the false positive rate grows as it fills, so it must be followed by an exact check.
    """

    key: Sequence[str]
    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "KeyFilter":
        return cls._holding(_hash_keys(df, key), key)

    @classmethod
    def of_repeated(cls, df: DataFrame, key: Sequence[str]) -> "KeyFilter":
        """Build a filter of the duplicate keys. Only key hashes are shuffled to find them."""
        return cls._holding(
            _hash_keys(df, key).groupBy(_DIGEST).count().where("count > 1"), key
        )

    @classmethod
    def _holding(cls, key_hashes: DataFrame, key: Sequence[str]) -> "KeyFilter":
        num_words = max(MAX_BROADCAST_KEYS.of(key_hashes), 1)
        key_hash = F.col(_DIGEST)
        words = key_hashes.groupBy(_word_index(key_hash, num_words).alias(_WORD)).agg(
            F.bit_or(_bit_mask(key_hash)).alias(_BITS)
        )
        return cls(key, words, num_words)

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key passes the filter, including false positives."""
        return self._select(df, "left_semi")

    def excluded(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent, the complement of ``possible``."""
        return self._select(df, "left_anti")

    def _select(self, df: DataFrame, how: str) -> DataFrame:
        key_hash = F.xxhash64(*self.key)
        mask = _bit_mask(key_hash)
        might_contain = (_word_index(key_hash, self.size) == F.col(_WORD)) & (
            F.col(_BITS).bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, how)


def drop_sparse_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate like ``df.distinct()`` when duplicate keys are rare, shuffling only rows that may share a ``key``.

    ``df`` is read three times, once for just its key columns, and should be a direct file scan.
    """
    duplicate_filter = KeyFilter.of_repeated(df, key)
    return duplicate_filter.excluded(df).union(duplicate_filter.possible(df).distinct())


def _hash_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.select(F.xxhash64(*key).alias(_DIGEST))


def _word_index(key_hash: Column, num_words: int) -> Column:
    # A non-nullable join key avoids an inferred null filter, so the semi and anti joins reuse one broadcast.
    return F.coalesce(F.pmod(key_hash, F.lit(num_words)), F.lit(0))


def _bit_mask(key_hash: Column) -> Column:
    """Build a mask from three hash-derived bit positions. ``shiftleft`` uses only the low six bits of each position."""
    positions = (
        F.shiftrightunsigned(key_hash, shift).cast("int") for shift in (46, 52, 58)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        ),
    )
