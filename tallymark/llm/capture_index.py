"""A two-level index of sorted text lines that supports prefix search.

Lines are range-partitioned into sorted shards. Each shard is one file: compressed blocks of lines, followed by a
sparse block index with the first and last line of every block. A lookup binary-searches the shards, then the block
index, and reads only the byte ranges of the blocks that may contain the prefix.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallymark.llm.tasks import map_records
from tallymark.llm.warc_format import MemberReader, MemberWriter

# Lines are ASCII without control characters, so this sorts after anything that can follow a prefix.
_UPPER_BOUND_CHAR = "\x7f"
_EXTENT_SCHEMA = "first string, last string, file string, offset long, length long"


class Extent(NamedTuple):
    """A range of lines from ``first`` to ``last``, with the byte range of its data block or block index."""

    first: str
    last: str
    file: str
    offset: int
    length: int


@dataclass(frozen=True)
class CaptureIndex:
    """An index stored in ``folder``, a fully qualified path accessible to all executors."""

    folder: str

    def write(self, lines_df: DataFrame, block_lines: int) -> None:
        """Index the ``line`` column. The shard manifest is written last, and files it doesn't list are ignored."""

        def write_shard(rows: Iterator[tuple]) -> Iterator[Extent]:
            with MemberWriter(self.folder, ".cdx.gz") as writer:
                blocks = [
                    Extent(
                        block[0],
                        block[-1],
                        writer.name,
                        *writer.append(_encode_lines(block)),
                    )
                    for block in batched((line for (line,) in rows), block_lines)
                ]
                if blocks:
                    index_range = writer.append(
                        _encode_lines(["\t".join(map(str, block)) for block in blocks])
                    )
                    yield Extent(
                        blocks[0].first, blocks[-1].last, writer.name, *index_range
                    )

        sorted_df = (
            lines_df.select("line")
            .repartitionByRange("line")
            .sortWithinPartitions("line")
        )
        map_records(sorted_df, write_shard, _EXTENT_SCHEMA).write.parquet(
            f"{self.folder}/shards"
        )

    def search(self, prefixes_df: DataFrame) -> DataFrame:
        """Return ``prefix`` and ``line`` for every line that starts with one of the distinct ``prefix`` values."""

        def read_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
            with MemberReader(self.folder) as reader:
                for block_location, lookups in groupby(rows, itemgetter(1, 2, 3)):
                    lines = reader.read(*block_location).decode().splitlines()
                    for prefix, *_ in lookups:
                        for line in lines[
                            bisect_left(lines, prefix) : bisect_left(
                                lines, prefix + _UPPER_BOUND_CHAR
                            )
                        ]:
                            yield prefix, line

        # Partition by block so each block is read once and a prefix with many matches is spread across tasks.
        blocks_df = (
            self.blocks(prefixes_df)
            .repartition("file", "offset")
            .sortWithinPartitions("file", "offset")
        )
        return map_records(blocks_df, read_blocks, "prefix string, line string")

    def blocks(self, prefixes_df: DataFrame) -> DataFrame:
        """Return each ``prefix`` with the ``file``, ``offset`` and ``length`` of every block that may contain it."""
        spark = prefixes_df.sparkSession
        # Safe to collect: there is one shard per sort task, regardless of the number of lines.
        shard_rows = (
            spark.read.schema(_EXTENT_SCHEMA).parquet(f"{self.folder}/shards").collect()
        )
        shards_bc = spark.sparkContext.broadcast(
            sorted(Extent(*shard) for shard in shard_rows)
        )

        def lookup_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
            with MemberReader(self.folder) as reader:
                read_block_index = lru_cache(2)(
                    lambda shard: _parse_extents(reader.read(*shard[2:]))
                )
                for (prefix,) in rows:
                    for shard in _holding(prefix, shards_bc.value):
                        yield from (
                            (prefix, *block[2:])
                            for block in _holding(prefix, read_block_index(shard))
                        )

        sorted_df = prefixes_df.select("prefix").dropna().distinct().orderBy("prefix")
        return map_records(
            sorted_df,
            lookup_blocks,
            "prefix string, file string, offset long, length long",
        )


def _holding(prefix: str, extents: list[Extent]) -> list[Extent]:
    start = bisect_left(extents, prefix, key=attrgetter("last"))
    return extents[
        start : bisect_left(
            extents, prefix + _UPPER_BOUND_CHAR, start, key=attrgetter("first")
        )
    ]


def _encode_lines(lines: Sequence[str]) -> bytes:
    return ("\n".join(lines) + "\n").encode()


def _parse_extents(block_index: bytes) -> list[Extent]:
    entries = (entry.split("\t") for entry in block_index.decode().splitlines())
    return [
        Extent(first, last, file, int(offset), int(length))
        for first, last, file, offset, length in entries
    ]
