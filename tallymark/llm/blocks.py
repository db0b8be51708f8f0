"""A corpus as compressed blocks that stay in place while an operator visits them again and again.

Finding repeats takes a record per word or per few bytes. As rows, with a document and a position each, these would
be many times the corpus. Instead a block sends each bucket one *parcel* with the bare values that belong there, and
gets back one bit per value. It remembers nothing: to read the bits, it works out again what it sent.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymark.llm.arrays import binaries, byte_lengths, flat_bytes, offsets_of, ranges
from tallymark.llm.tasks import in_slices, map_batches, schemas
from tallymark.operators.rows import union_all
from tallymark.operators.staging import in_repeatable_order, stage_bucketed

BLOCK_BYTES = 3 * 2**20

_REPLY_SCHEMA = "block long, bucket long, count long, bits binary"
# Rows are megabytes large and already compressed, so row groups must be able to end after any row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
_BLOCKS_PER_BUCKET = 2


@dataclass(frozen=True)
class Block:
    """Whole documents, and for each exchange so far the flags that came back, in the order of sending."""

    rows: pa.RecordBatch
    answers: list[np.ndarray]

    @property
    def texts(self) -> pa.Array:
        return self.rows["text"]

    @property
    def ids(self) -> np.ndarray:
        return self.rows["doc_id"].cast(pa.int64()).fill_null(0).to_numpy()

    def window_counts(self, sizes: np.ndarray, length: int) -> np.ndarray:
        """How many windows of ``length`` items each document has. One without an id has none."""
        return np.maximum(sizes - length + 1, 0) * self.rows[
            "doc_id"
        ].is_valid().to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Blocks:
    """The stored blocks, the schema of the rows in them, and a number of buckets that grows with the text."""

    stored: DataFrame
    row_schema: StructType
    buckets: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> "Blocks":
        """Cut ``docs`` as they lie, whatever their keys, into blocks of ``block_bytes`` of text or one document."""

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for rows in in_slices(batches, "text", block_bytes):
                yield {
                    "text_bytes": [byte_lengths(rows["text"]).sum()],
                    "content": [_serialised(rows)],
                }

        # A task that runs again after a lost executor must cut the same blocks.
        blocks = map_batches(
            in_repeatable_order(docs, "documents"),
            compress,
            "text_bytes long, content binary",
        )
        numbered = blocks.withColumn("block", F.monotonically_increasing_id())
        stored = stage_bucketed(numbered, "block", "text-blocks", **_PARQUET_OPTIONS)
        text_bytes = stored.agg(F.sum("text_bytes")).first()[0] or 1
        buckets = math.ceil(text_bytes / (_BLOCKS_PER_BUCKET * block_bytes))
        return cls(stored.drop("text_bytes"), docs.schema, buckets)

    def exchange(
        self,
        replies: list[DataFrame],
        send: Callable[[Block], dict],
        judge: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        columns: tuple[str, ...],
    ) -> DataFrame:
        """The replies of one more exchange, after those of ``replies``.

        ``send`` gives a block's parcels in ascending order of ``bucket``, with the binary ``columns``.
        ``judge`` takes all parcels of a bucket and gives their flags, and how many belong to each parcel.
        """
        _, reply_schema = schemas(_REPLY_SCHEMA)

        def addressed(number: int, block: Block) -> dict:
            parcels = send(block)
            return {"block": np.full(len(parcels["bucket"]), number), **parcels}

        def reply(parcels: pa.Table) -> pa.Table:
            flags, counts = judge(parcels)
            return pa.table(
                [parcels["block"], parcels["bucket"], counts, _as_bits(flags, counts)],
                schema=reply_schema,
            )

        parcel_schema = ", ".join(
            ["block long, bucket long", *(f"{name} binary" for name in columns)]
        )
        return (
            self._visit(replies, addressed, parcel_schema)
            .groupBy("bucket")
            .applyInArrow(reply, _REPLY_SCHEMA)
        )

    def with_results(
        self, replies: list[DataFrame], compute: Callable[[Block], dict], schema: str
    ) -> DataFrame:
        """The documents again, each with the columns of ``schema`` that ``compute`` gives for its block."""

        def extended(_: int, block: Block) -> dict:
            return {
                **dict(zip(block.rows.schema.names, block.rows.columns)),
                **compute(block),
            }

        return self._visit(
            replies,
            extended,
            StructType([*self.row_schema, *StructType.fromDDL(schema)]),
        )

    def _visit(
        self,
        replies: list[DataFrame],
        function: Callable[[int, Block], dict],
        schema: str | StructType,
    ) -> DataFrame:
        declared, arrow_schema = schemas(schema)
        steps = range(len(replies))

        def visit(
            stored: pa.Table | pa.RecordBatch, received: pa.Table | None
        ) -> pa.Table:
            rows = pa.ipc.open_stream(stored["content"][0].as_py()).read_next_batch()
            answers = [
                _as_flags(received.filter(pc.field("step") == step)) for step in steps
            ]
            return pa.Table.from_pydict(
                function(stored["block"][0].as_py(), Block(rows, answers)), arrow_schema
            )

        def visit_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from visit(batch.slice(row, 1), None).to_batches()

        if not replies:
            return self.stored.mapInArrow(visit_each, declared)
        received = union_all(
            reply.withColumn("step", F.lit(step)) for step, reply in enumerate(replies)
        )
        return (
            self.stored.groupBy("block")
            .cogroup(received.groupBy("block"))
            .applyInArrow(visit, declared)
        )


def contents(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The values that one column of some parcels holds, parcel after parcel."""
    return flat_bytes(column)[0].view(dtype)


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts 64-bit hashes by bucket, and the buckets in that order. Only the high half counts."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order].astype(np.int64)


def _serialised(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        # The copy frees a slice from the buffers of its whole batch.
        writer.write_batch(rows.take(np.arange(len(rows))))
    return sink.getvalue().to_pybytes()


def _as_bits(flags: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = offsets_of((counts + 7) // 8)
    padded = np.zeros(offsets[-1] * 8, bool)
    padded[ranges(offsets[:-1] * 8, counts)] = flags
    return binaries(np.packbits(padded), offsets)


def _as_flags(replies: pa.Table) -> np.ndarray:
    replies = replies.sort_by("bucket")
    bits, offsets = flat_bytes(replies["bits"])
    return np.unpackbits(bits).view(bool)[
        ranges(offsets[:-1] * 8, replies["count"].to_numpy())
    ]
