"""Detect hot keys that need skew handling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.operators.limits import MAX_LISTED_KEYS
from tallymark.operators.staging import stage

_KEY_HASH = "_key_digest"


@dataclass(frozen=True)
class HotKeys:
    """A set of detected hot keys, used to split any DataFrame that has the key columns. Falsy when empty.

    Keys are counted by their 64-bit hash to keep the shuffled rows small. A collision can only route
    an ordinary key through the hot-key path, which gives the same result. Up to ``MAX_LISTED_KEYS``
    keys are inlined as an ``isin`` filter; larger sets are staged and joined.
    """

    keys: Sequence[str]
    digests: list[int] | DataFrame

    @classmethod
    def with_more_rows(
        cls, df: DataFrame, keys: Sequence[str], threshold: int
    ) -> "HotKeys":
        """Find the keys with more than ``threshold`` rows."""
        counts = df.groupBy(F.xxhash64(*keys).alias(_KEY_HASH)).count()
        return cls._measured(
            keys, counts.where(F.col("count") > threshold).select(_KEY_HASH)
        )

    @classmethod
    def with_more_pairs(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str], threshold: int
    ) -> "HotKeys":
        """Find the keys for which joining ``left`` and ``right`` would produce more than ``threshold`` pairs."""
        key_hash = F.xxhash64(*keys).alias(_KEY_HASH)
        tagged_keys = left.select(key_hash, F.lit(True).alias("is_left")).union(
            right.select(key_hash, F.lit(False))
        )
        pair_count = F.count_if("is_left").cast("double") * F.count_if(
            ~F.col("is_left")
        )
        counts = tagged_keys.groupBy(_KEY_HASH).agg(pair_count.alias("pairs"))
        return cls._measured(
            keys, counts.where(F.col("pairs") > threshold).select(_KEY_HASH)
        )

    @classmethod
    def of(cls, hot_keys_df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Build the set from a DataFrame with one row per hot key."""
        return cls._measured(
            keys, hot_keys_df.select(F.xxhash64(*keys).alias(_KEY_HASH))
        )

    @classmethod
    def _measured(cls, keys: Sequence[str], key_hashes: DataFrame) -> "HotKeys":
        max_keys = MAX_LISTED_KEYS.of(key_hashes)
        collected = [
            row[_KEY_HASH] for row in key_hashes.orderBy(_KEY_HASH).take(max_keys + 1)
        ]
        return cls(
            keys,
            collected if len(collected) <= max_keys else stage(key_hashes, "hot-keys"),
        )

    def __bool__(self) -> bool:
        return self.digests != []

    def hot(self, df: DataFrame) -> DataFrame:
        return self._select(df, hot=True)

    def ordinary(self, df: DataFrame) -> DataFrame:
        return self._select(df, hot=False) if self else df

    def _select(self, df: DataFrame, hot: bool) -> DataFrame:
        key_hash = F.xxhash64(*self.keys)
        if isinstance(self.digests, DataFrame):
            return df.join(
                self.digests,
                key_hash == F.col(_KEY_HASH),
                "left_semi" if hot else "left_anti",
            )
        return df.where(key_hash.isin(self.digests) == hot)
