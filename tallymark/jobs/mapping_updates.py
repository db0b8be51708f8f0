"""Analyst corrections to the gateway mapping. A correction is applied only if it has complete approval details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.text import normalise_code, null_if_empty
from tallymark.operators.concurrency import run_concurrently
from tallymark.operators.joins import splittable_join
from tallymark.operators.rows import first_per_group, empty_dataframe, union_all
from tallymark.parsing.gateway import TOKEN_KEY, get_token_mappings
from tallymark.sources.schemas import TABLES
from tallymark.sources.stored import KeyedTable

REQUIRED_COLUMNS = (
    "gateway_token",
    "market_code",
    "merchant_reference",
    "reason",
    "reviewer",
    "approval_date",
)


def check_required_values(updates: DataFrame) -> DataFrame:
    """Add a ``lacks`` column listing the required columns that are null or blank."""
    missing = [
        F.when(null_if_empty(F.trim(F.col(name).cast("string"))).isNull(), name)
        for name in REQUIRED_COLUMNS
    ]
    return updates.withColumn("lacks", F.array_compact(F.array(*missing)))


def get_latest_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the most recently approved valid update for each token and market."""
    valid = (
        check_required_values(updates)
        .where(F.size("lacks") == 0)
        .withColumn("market_code", normalise_code("market_code"))
    )
    return first_per_group(
        valid.drop("lacks"), TOKEN_KEY, [F.desc("approval_date"), F.desc("update_id")]
    )


def apply_mapping_updates(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the token mappings with the updates applied, without writing to storage."""
    latest_updates = get_latest_valid_updates(updates).select(
        *TOKEN_KEY, "merchant_reference"
    )
    return splittable_join(
        get_token_mappings(feed), latest_updates, TOKEN_KEY, "left_anti"
    ).unionByName(latest_updates)


class MappingStore:
    """Store for the gateway mapping, each correction's approval details, and rejected updates."""

    def __init__(self, spark: SparkSession, location: str):
        self.mapping = KeyedTable(spark, f"{location}/mapping", TOKEN_KEY)
        self.refused = KeyedTable(spark, f"{location}/refused", ["update_id"])

    def start_from(self, feed: DataFrame) -> None:
        """Initialise the store with the feed's token mappings. An existing store is left unchanged."""
        mappings = get_token_mappings(feed).withColumn("origin", F.lit("FEED"))
        empty_updates = empty_dataframe(feed.sparkSession, TABLES["mapping_updates"])
        self.mapping.upsert(union_all([empty_updates, mappings]), version=0)

    def apply(self, updates: DataFrame) -> None:
        """Upsert only updates newer than the stored rows, so duplicate and out-of-order updates are safe."""
        validated = check_required_values(updates)
        is_incomplete = F.size("lacks") > 0
        run_concurrently(
            updates.sparkSession,
            [
                lambda: self.mapping.upsert(
                    self._newer_than_stored(get_latest_valid_updates(updates))
                ),
                lambda: self.refused.upsert(
                    validated.where(is_incomplete),
                    removed_keys=validated.where(~is_incomplete),
                ),
            ],
        )

    def read(self) -> DataFrame:
        return self.mapping.read().select(
            *TOKEN_KEY, "merchant_reference", "update_id", "origin"
        )

    def _newer_than_stored(self, latest_updates: DataFrame) -> DataFrame:
        version = F.struct("approval_date", "update_id")
        existing = splittable_join(
            self.mapping.read(), latest_updates, TOKEN_KEY, "left_semi"
        )
        existing = existing.select(
            *TOKEN_KEY,
            version.alias("stored_approval"),
            F.col("origin").alias("stored_origin"),
        )
        joined = latest_updates.join(existing.distinct(), list(TOKEN_KEY), "left")
        updates = joined.where(
            F.isnull("stored_approval.update_id") | (version > F.col("stored_approval"))
        )
        return updates.withColumn(
            "origin",
            F.when(F.col("stored_origin") != "ADDED", "REPLACED").otherwise("ADDED"),
        )
