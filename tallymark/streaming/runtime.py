"""Base classes and helpers for reading export folders as streams and running checkpointed queries."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallymark.operators.staging import new_scratch_path, scratch_scope
from tallymark.sources import filesystem
from tallymark.sources.schemas import TABLES
from tallymark.sources.tables import table_path

# Approximate input limit per source for each micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30

_STATE_SETTINGS = {
    # Use RocksDB because state never expires and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Disable preallocation, which reserves megabytes of disk per partition regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class CheckpointedStream(ABC):
    """Base class for streams that keep their checkpoint and tables at ``location``.

    ``store`` versions its writes by batch ID, so replaying a micro-batch after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``, e.g. ``"5 minutes"``. If omitted, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.arrivals()
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
            .trigger(**trigger)
        )
        with _use_state_store_defaults(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.location}/checkpoint"
            ).start()

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the stream, wait for it to terminate, and return the result."""
        self.start(interval).awaitTermination()
        return self.result()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialise the micro-batch once and read it back in the main session, where AQE handles skew."""
        with scratch_scope(self.spark):
            path = new_scratch_path(self.spark, "batch")
            batch_df.write.parquet(path)
            self.store(self.spark.read.schema(batch_df.schema).parquet(path), batch_id)


class ExportStream(CheckpointedStream):
    """Base class for streams that read the exports in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, location: str):
        super().__init__(spark, location)
        self.data_dir = data_dir

    def source(self, table_name: str) -> DataFrame:
        """Read a source table as a file stream, using its declared schema."""
        return read_parquet_stream(
            self.spark, table_path(self.data_dir, table_name), TABLES[table_name]
        )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet file or folder as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # Without this, a late-arriving file with an old modification time would be skipped.
    reader = reader.option("maxFileAge", "36500d")
    if filesystem.is_folder(spark, path):
        return reader.parquet(path)
    # The file stream source only accepts a single file through a glob pattern.
    folder, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{file_name}}}")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults for any settings not already configured on the session."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
