"""Parquet tables that persist between job runs: an append-only table and a table upserted by key.

Both take a version number with each write, such as a micro-batch ID. Writing an already committed
version is a no-op, and ``read(before=version)`` returns the table as it was before that write.
A job that updates several tables can therefore be safely replayed after a failure at any point.

When a table has too many versions, the newest ones are compacted into one. An older version is included only
if it is no larger than their combined size, which avoids rewriting a long history for a few small changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tallymark.operators.joins import null_safe_join
from tallymark.operators.key_filters import KeyFilter
from tallymark.operators.key_sets import KeySet
from tallymark.operators.rows import union_all
from tallymark.operators.staging import stage
from tallymark.sources import filesystem
from tallymark.sources.versions import Version, VersionedFolder

MAX_PENDING_CHANGES = 16

_ROWS = "rows"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
# Kind prefix for compacted versions: "since<N>" contains everything from version N onward.
_SINCE_PREFIX = "since"
_CHANGE_FIELDS = (
    StructField("_removed", BooleanType()),
    StructField("_version", LongType()),
)


class _StoredTable:
    """Base class for versioned Parquet tables. The first write determines the schema."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_pending_changes: int = MAX_PENDING_CHANGES,
    ):
        self.spark = spark
        self.max_pending_changes = max_pending_changes
        self.folder = VersionedFolder(spark, location)
        self._schema: StructType | None = None

    def exists(self, before: int | None = None) -> bool:
        return bool(self.folder.versions(before))

    def _write(self, df: DataFrame, kind: str, version_number: int) -> None:
        if not self.exists():
            self._schema = df.schema
        with self.folder.publish(kind, version_number) as path:
            df.write.parquet(path)

    def _read(
        self, versions: Sequence[Version], *extra_fields: StructField
    ) -> DataFrame:
        if not versions:
            raise FileNotFoundError(
                f"No table has been stored at {self.folder.location}."
            )
        if self._schema is None:
            self._schema = self.spark.read.parquet(versions[0].path).schema
        schema = StructType([*self._schema, *extra_fields])
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def _live_versions(self, before: int | None = None) -> list[Version]:
        """Return the versions not superseded by a later snapshot or compaction."""
        live_versions = []
        for version in self.folder.versions(before):
            live_versions = [
                *(
                    v
                    for v in live_versions
                    if v.number < _first_included_version(version)
                ),
                version,
            ]
        return live_versions

    def _due_for_merging(self, live_versions: list[Version]) -> list[Version]:
        if len(live_versions) <= self.max_pending_changes:
            return []
        sizes = [
            filesystem.get_folder_size(self.spark, version.path)
            for version in live_versions
        ]
        start = len(live_versions) // 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return live_versions[start:]


class AppendOnlyTable(_StoredTable):
    """A versioned table that only supports appends."""

    def read(self) -> DataFrame:
        return self._read(self._live_versions())

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append ``df`` as ``version`` unless it is already committed, and return that version's stored rows."""
        if version >= self.folder.next_number():
            if len(to_compact := self._due_for_merging(self._live_versions())) > 1:
                self._write(
                    self._read(to_compact),
                    f"{_SINCE_PREFIX}{_first_included_version(to_compact[0])}",
                    to_compact[-1].number,
                )
            self._write(df, _ROWS, version)
        return self._read(
            [v for v in self.folder.versions(before=version + 1) if v.kind == _ROWS][
                -1:
            ]
        )


class KeyedTable(_StoredTable):
    """A table where an upsert replaces all rows for each incoming key. Null is a valid key value.

    Uses merge-on-read: an upsert writes only its changes, and reads apply them to the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        max_pending_changes: int = MAX_PENDING_CHANGES,
    ):
        super().__init__(spark, location, max_pending_changes)
        self.key = key

    def read(self, before: int | None = None, only: KeySet | None = None) -> DataFrame:
        """Read the table. ``only`` filters it, on columns that must be immutable and populated in tombstones."""
        live_versions = self._live_versions(before)
        apply_filter = only.restrict if only else lambda df: df
        snapshot = apply_filter(self._read(live_versions[:1]))
        if len(live_versions) == 1:
            return snapshot
        changes = apply_filter(self._read(live_versions[1:], *_CHANGE_FIELDS))
        return self._overlay(
            snapshot, self._latest(changes) if len(live_versions) > 2 else changes
        )

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed_keys: DataFrame | None = None,
    ) -> None:
        """Replace the stored rows for each key in ``df``, and delete any ``removed_keys`` not present in ``df``."""
        next_number = self.folder.next_number()
        version_number = next_number if version is None else version
        if version_number < next_number:
            return
        changes = df.withColumn("_removed", F.lit(False))
        if removed_keys is not None:
            changes = union_all(
                [changes, removed_keys.select(*self.key, F.lit(True).alias("_removed"))]
            )
        changes = changes.withColumn("_version", F.lit(version_number).cast("long"))

        live_versions = self._live_versions()
        to_compact = self._due_for_merging(live_versions)
        if not live_versions:
            self._write(df, _SNAPSHOT, version_number)
        elif to_compact == live_versions:
            self._write(
                self._overlay(self.read(), stage(changes, "changes")),
                _SNAPSHOT,
                version_number,
            )
        elif to_compact:
            compacted = self._latest(
                self._read(to_compact, *_CHANGE_FIELDS).unionByName(changes)
            )
            self._write(
                compacted,
                f"{_SINCE_PREFIX}{_first_included_version(to_compact[0])}",
                version_number,
            )
        else:
            self._write(changes, _CHANGES, version_number)

    def merge(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert only the keys whose rows differ from the stored rows."""
        if self.exists():
            existing = self.read(only=KeySet.of(df, self.key))
            signed = df.withColumn("_sign", F.lit(1)).unionByName(
                existing.withColumn("_sign", F.lit(-1))
            )
            differences = (
                signed.groupBy(*df.columns)
                .agg(F.sum("_sign").alias("_sign"))
                .where("_sign != 0")
            )
            df = null_safe_join(
                df, differences.select(*self.key), self.key, "left_semi"
            )
        self.upsert(df, version)

    def _latest(self, changes: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return (
            changes.withColumn("_recency", version_rank)
            .where("_recency = 1")
            .drop("_recency")
        )

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        key_filter = KeyFilter.of(changes, self.key)
        unmatched = null_safe_join(
            key_filter.possible(snapshot),
            changes.select(*self.key),
            self.key,
            "left_anti",
        )
        unchanged = key_filter.excluded(snapshot).union(unmatched)
        return unchanged.unionByName(
            changes.where(~F.col("_removed")).select(*snapshot.columns)
        )


def _first_included_version(version: Version) -> int:
    if version.kind == _SNAPSHOT:
        return 0
    return (
        int(version.kind.removeprefix(_SINCE_PREFIX))
        if version.kind.startswith(_SINCE_PREFIX)
        else version.number
    )
