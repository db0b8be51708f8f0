"""The adjustable business rules: a cancellation fee per market and a date window per channel."""

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cached_property, partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.money import AMOUNT_TYPE
from tallymark.functions.text import translate
from tallymark.sources.tables import read_table

MAX_RULES = 5_000


@dataclass(frozen=True)
class Rules:
    """Business rule configuration, inlined into query plans as literals to avoid joins."""

    cancellation_fees: Mapping[str, Decimal] = field(default_factory=dict)
    date_windows: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Rules":
        """Create rules from the tables in a data folder. Each table is loaded lazily on first access."""
        return cls(
            _RuleTable(spark, data_dir, "market_rules"),
            _RuleTable(spark, data_dir, "channel_rules"),
        )

    def amended(self, overrides: "Rules") -> "Rules":
        """Return a copy of these rules merged with ``overrides``, whose entries take precedence."""
        return Rules(
            cancellation_fees={**self.cancellation_fees, **overrides.cancellation_fees},
            date_windows={**self.date_windows, **overrides.date_windows},
        )

    def fingerprint(self) -> str:
        """Return a short, deterministic hash of the rules."""
        fees = sorted(
            (market, f"{fee:.2f}") for market, fee in self.cancellation_fees.items()
        )
        return hashlib.sha256(
            repr((fees, sorted(self.date_windows.items()))).encode()
        ).hexdigest()[:16]

    def cancellation_fee(self) -> Column:
        """Look up the cancellation fee by ``market_code``; null if the market has no rule."""
        return translate(F.col("market_code"), self.cancellation_fees).cast(AMOUNT_TYPE)

    def date_window(self) -> Column:
        """Look up the maximum days between a line and its receipt by ``channel_type``; null if there is no rule."""
        return translate(F.col("channel_type"), self.date_windows).cast("bigint")


# Default fees and date windows, used when no rule tables are supplied.
STANDARD_RULES = Rules(
    cancellation_fees={
        "GB": Decimal("45.00"),
        "DE": Decimal("50.00"),
        "ES": Decimal("50.00"),
    },
    date_windows={"E_COMMERCE": 3, "CARD_PRESENT": 0},
)


class _RuleTable(Mapping):
    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._open = partial(read_table, spark, data_dir, name)

    @cached_property
    def _rules(self) -> dict:
        table = self._open()
        rows = table.take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(
                f"A rule table holds one row per {table.columns[0]}, but this one has over {MAX_RULES}."
            )
        return dict(sorted(rows))

    def __getitem__(self, code: str):
        return self._rules[code]

    def __iter__(self) -> Iterator[str]:
        return iter(self._rules)

    def __len__(self) -> int:
        return len(self._rules)
