"""Size thresholds above which an operator switches from its default plan to one that distributes the work.

These are session settings. They affect only how a result is computed, never the result itself.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum rows of one group that a single task may sort or hold in memory.
MAX_ROWS_PER_GROUP = Limit("spark.tallymark.maxRowsPerGroup", 100_000)
# Maximum line-receipt pairs that a join may produce for one key.
MAX_PAIRS_PER_KEY = Limit("spark.tallymark.maxPairsPerKey", 20_000)
# Maximum hot keys to inline in a query plan as a filter.
MAX_LISTED_KEYS = Limit("spark.tallymark.maxListedKeys", 1_000)
# Maximum pairs that one task may output when a result needs every pair.
MAX_PAIRS_PER_TASK = Limit("spark.tallymark.maxPairsPerTask", 5_000_000)
# Maximum keys, of one or two numeric values each, to broadcast when filtering a large table.
MAX_BROADCAST_KEYS = Limit("spark.tallymark.maxBroadcastKeys", 1_000_000)
# Maximum partial sums that a task may hold for one payer. Larger searches fail rather than return partial results.
MAX_SUMS_PER_TASK = Limit("spark.tallymark.maxSumsPerTask", 50_000_000)
# Number of lines from different payers batched into one search for the same receipt amounts.
LINES_PER_SEARCH = Limit("spark.tallymark.linesPerSearch", 20_000)
# Target average row count per bucket of a staged table.
ROWS_PER_BUCKET = Limit("spark.tallymark.rowsPerBucket", 500_000)
# Maximum files that one task may write, at one file per bucket.
MAX_FILES_PER_TASK = Limit("spark.tallymark.maxFilesPerTask", 512)
