"""Look up the few rows of a large history table that new data affects, without shuffling the history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.operators.limits import MAX_BROADCAST_KEYS
from tallymark.operators.staging import stage

_KEY_HASH = "_wanted_digest"


@dataclass(frozen=True)
class KeySet:
    """A set of keys stored as 64-bit hashes. A collision can only include an extra key, with all its rows.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast; larger sets use a regular join. A range predicate on the first
    key column is pushed down to the scan to skip files outside that range.
    """

    key: Sequence[str]
    digests: DataFrame
    in_range: Column

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "KeySet":
        first_col = F.col(key[0])
        keys_df = stage(
            df.select(first_col, F.xxhash64(*key).alias(_KEY_HASH)).distinct(), "keys"
        )
        key_count, min_value, max_value = keys_df.agg(
            F.count("*"), F.min(first_col), F.max(first_col)
        ).first()
        key_hashes = keys_df.select(_KEY_HASH)
        in_range = first_col.isNull() | first_col.between(min_value, max_value)
        return cls(
            key,
            (
                F.broadcast(key_hashes)
                if key_count <= MAX_BROADCAST_KEYS.of(df)
                else key_hashes
            ),
            in_range,
        )

    def restrict(self, history: DataFrame) -> DataFrame:
        """Filter ``history`` to the rows whose key is in this set."""
        return history.where(self.in_range).join(
            self.digests, F.xxhash64(*self.key) == F.col(_KEY_HASH), "left_semi"
        )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Stage fixed-width keys and add a broadcast hint if there are at most ``MAX_BROADCAST_KEYS``."""
    keys_df = stage(keys_df, "keys")
    return (
        F.broadcast(keys_df)
        if keys_df.count() <= MAX_BROADCAST_KEYS.of(keys_df)
        else keys_df
    )
