"""Store web pages in WARC files, with a capture index for random access through range reads."""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.llm.capture_index import CaptureIndex
from tallymark.llm.tasks import map_records
from tallymark.llm.warc_format import (
    PAGE_ID_FIELD,
    Capture,
    MemberReader,
    MemberWriter,
    format_record,
    parse_record,
    sha1_base32,
    url_key,
)
from tallymark.operators.joins import splittable_join
from tallymark.operators.staging import stage
from tallymark.sources.versions import VersionedFolder

_RECORD_SCHEMA = "page_id long, target_uri string, record_type string, refers_to long, payload_digest string, payload binary"


class WebArchive:
    """A versioned WARC archive at ``location``. Each write replaces the previous version once it completes.

    Each index line holds a record's URL key, id, file name, offset and length. For a revisit record it also holds
    the key and id of the original response.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._versions = VersionedFolder(spark, location)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
        block_lines: int = 256,
    ) -> None:
        """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), one file per task, and the index.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is the response
        record, and pages with other ids are revisit records. Null ids sort last, and duplicate rows produce
        duplicate records. Null HTML is treated as empty, a missing URL becomes ``about:blank``, other columns are
        ignored, and empty input produces an empty archive.
        """
        warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with self._versions.publish() as folder:

            def write_records(rows: Iterator[tuple]) -> Iterator[tuple]:
                with MemberWriter(f"{folder}/warc", ".warc.gz") as writer:
                    for page_id, url, payload, first_page in rows:
                        digest = sha1_base32(payload)
                        capture = Capture.of(page_id, url, digest)
                        original = first_page and Capture.of(
                            first_page["page_id"], first_page["url"], digest
                        )
                        offset, length = writer.append(
                            format_record(capture, warc_date, payload, digest, original)
                        )
                        line = f"{capture.index_key} {writer.name} {offset} {length}"
                        yield (f"{line} {original.index_key}" if original else line,)

            index_lines = map_records(
                _with_originals(pages, min_revisit_bytes), write_records, "line string"
            )
            CaptureIndex(f"{folder}/index").write(
                stage(index_lines, "captures"), block_lines
            )

    def read_urls(self, urls: DataFrame) -> DataFrame:
        """Read each record whose URL key matches that of any ``url``, once. See ``read_prefixes`` for the schema."""
        utf8_urls = urls.select(F.make_valid_utf8("url"))
        keys = map_records(
            utf8_urls,
            lambda rows: ((f"{url_key(url)} ",) for (url,) in rows),
            "prefix string",
        )
        return self.read_prefixes(keys)

    def read_prefixes(self, prefixes: DataFrame) -> DataFrame:
        """Read the records whose URL key starts with a given ``prefix``, such as ``org,example)`` for a host.

        The result has ``page_id``, ``target_uri``, ``record_type``, ``refers_to`` (the original response's page id),
        ``payload_digest`` and the full ``payload``, which is also resolved for revisits. A digest mismatch raises
        an error.
        """
        folder = self._versions.current()
        index = CaptureIndex(f"{folder}/index")
        original_key = F.concat(
            _index_field(5), F.lit(" "), _index_field(6), F.lit(" ")
        ).alias("prefix")
        captures = stage(
            index.search(prefixes).select(
                _record_location().alias("record"), original_key
            ),
            "found-captures",
        )
        responses = (
            index.search(captures)
            .groupBy("prefix")
            .agg(F.min(_record_location()).alias("response"))
        )
        locations = splittable_join(
            captures, responses, ["prefix"], "left", scatter_nulls_by="record"
        )

        def read_records(rows: Iterator[tuple]) -> Iterator[tuple]:
            with MemberReader(f"{folder}/warc") as record_reader, MemberReader(
                f"{folder}/warc"
            ) as response_reader:
                for record, response in rows:
                    (fields, payload), refers_to = (
                        parse_record(record_reader.read(**record)),
                        None,
                    )
                    if response:
                        response_fields, payload = parse_record(
                            response_reader.read(**response)
                        )
                        refers_to = _parse_page_id(response_fields)
                    digest = sha1_base32(payload)
                    if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                        raise ValueError(
                            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest."
                        )
                    yield _parse_page_id(fields), fields["WARC-Target-URI"], fields[
                        "WARC-Type"
                    ], refers_to, digest, payload

        # These rows are tiny compared to the records they point to, so fix the partition count regardless of size.
        num_partitions = int(
            prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        offset_mib = F.shiftright("record.offset", 20)
        partitioned = locations.select("record", "response").repartition(
            num_partitions, "record.name", offset_mib
        )
        return map_records(
            partitioned.sortWithinPartitions("record"), read_records, _RECORD_SCHEMA
        )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and, for revisits, the original page's id and URL as ``first``."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    groups = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    first_page = F.min(
        F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))
    ).alias("first")
    duplicates = stage(
        groups.agg(first_page, F.count("*").alias("pages")).where("pages > 1"),
        "repeated-payloads",
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    joined = splittable_join(hashed_pages, duplicates, ["content"], "left")
    return joined.select(
        "page_id", "url", "payload", F.when(is_revisit, F.col("first")).alias("first")
    )


def _index_field(position: int) -> Column:
    return F.get(F.split("line", " "), position)


def _record_location() -> Column:
    offset = _index_field(3).cast("long").alias("offset")
    length = _index_field(4).cast("long").alias("length")
    return F.struct(_index_field(2).alias("name"), offset, length)


def _parse_page_id(fields: dict[str, str]) -> int | None:
    return int(fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in fields else None
