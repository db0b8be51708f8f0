"""Stateful streaming exact deduplication, using only built-in Spark functions.

State is keyed by text digest, stored in RocksDB and never expires. It holds no text: only the group size, the id and
*locator* (file and row index) of the retained row, and the locator of the first row seen (``witness``). A row that
matches a known digest is compared byte by byte with that first row. On a hash collision, the rows with that digest
are grouped by their full text instead, so correctness doesn't depend on the hash.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymark.operators.joins import semi_join, anti_join, splittable_join
from tallymark.operators.key_sets import broadcast_if_small
from tallymark.operators.rows import empty_dataframe
from tallymark.operators.staging import new_scratch_path, stage, write_and_read
from tallymark.sources.stored import AppendOnlyTable, KeyedTable
from tallymark.streaming.runtime import CheckpointedStream, read_parquet_stream

_WHITE_SPACE = " \t\n\v\f\r"
_SOURCE_SCHEMA = "doc_id long, text string"
_RESULT_SCHEMA = "doc_id long, keep_id long, group_size long, kept boolean, digest binary, locator struct<file: string, row: long>"


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


class ExactDedupStream(CheckpointedStream):
    """Groups documents streamed from ``source``, a Parquet file or directory, by their text with whitespace removed.

    Each group keeps the row with the most characters, breaking ties by smallest ``doc_id`` (nulls last). Exactly one
    row is kept among identical rows. Null text is treated as empty, text is never truncated, other columns are
    ignored, and empty input gives empty output. Source files must not be moved or deleted, as locators refer to them.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        location: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(spark, location)
        self.source = source
        self.digest = digest
        self.rows = AppendOnlyTable(spark, f"{location}/rows")
        self.groups = KeyedTable(spark, f"{location}/groups", ["digest"])
        self.collisions = AppendOnlyTable(spark, f"{location}/collisions")

    def arrivals(self) -> DataFrame:
        """Return the union of the new rows, without their text, and the state entries they updated."""
        rows_df = read_parquet_stream(self.spark, self.source, _SOURCE_SCHEMA).select(
            "doc_id",
            self.digest(_normalised_text_bytes()).alias("digest"),
            F.coalesce(F.length("text"), F.lit(0)).alias("characters"),
            _row_locator(),
        )
        state_df = rows_df.groupBy("digest").agg(
            *_group_aggregates(), F.first("locator").alias("witness")
        )
        return state_df.unionByName(rows_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        rows_df = batch_df.where("group_size IS NULL").select(
            "doc_id", "digest", "characters", "locator"
        )
        groups_df = batch_df.where("group_size IS NOT NULL").select(
            "digest", "group_size", "keeper", "witness"
        )
        hits_df = splittable_join(
            rows_df, groups_df.where("group_size > 1"), ["digest"]
        ).where("locator != witness")
        self.collisions.append(
            self._false_hits(
                stage(hits_df.select("digest", "locator", "witness"), "hits")
            ),
            batch_id,
        )
        self.groups.upsert(groups_df.drop("witness"), batch_id)
        self.rows.append(rows_df, batch_id)

    def result(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per processed row."""
        if not self.rows.exists():
            return empty_dataframe(self.spark, StructType.fromDDL(_RESULT_SCHEMA))
        rows_df = self.rows.read()
        collisions_df = self.collisions.read()
        by_digest_df = _build_dedup_results(rows_df, self.groups.read(), "digest")
        if collisions_df.isEmpty():
            return by_digest_df
        colliding_df = semi_join(rows_df, collisions_df, ["digest"])
        colliding_df = colliding_df.join(self._contents(colliding_df), "locator")
        by_content_df = _build_dedup_results(
            colliding_df,
            colliding_df.groupBy("content").agg(*_group_aggregates()),
            "content",
        )
        return (
            anti_join(by_digest_df, collisions_df, ["digest"])
            .unionByName(by_content_df)
            .select(*by_digest_df.columns)
        )

    def _false_hits(self, hits_df: DataFrame) -> DataFrame:
        """Return the digests with a hash collision, where a row's bytes differ from those of the first row seen."""
        contents_df = self._contents(
            hits_df.select(F.explode(F.array("locator", "witness")).alias("locator"))
        )
        hit_contents_df = splittable_join(hits_df, contents_df, ["locator"], "left")
        pairs_df = splittable_join(
            hit_contents_df,
            contents_df.toDF("witness", "witnessed"),
            ["witness"],
            "left",
        )
        missing_file_error = F.raise_error(
            "A source file that the state points to is no longer there."
        )
        return (
            pairs_df.where(
                F.coalesce(F.col("content") != F.col("witnessed"), missing_file_error)
            )
            .select("digest")
            .distinct()
        )

    def _contents(self, locators_df: DataFrame) -> DataFrame:
        """Read the normalised text bytes for the given locators, opening only the files they refer to.

        The collected file list is no larger than the listing Spark already builds for the source.
        """
        files = [
            file for (file,) in locators_df.select("locator.file").distinct().collect()
        ]
        docs_df = self.spark.read.schema(_SOURCE_SCHEMA).parquet(self.source)
        texts_df = docs_df.where(F.col("_metadata.file_path").isin(files)).select(
            _row_locator(), "text"
        )
        contents_df = _filter_by_locator(texts_df, locators_df, "left_semi").select(
            "locator", _normalised_text_bytes().alias("content")
        )
        return stage(contents_df, "hit-contents", compression="zstd")


def deduplicate_exact(docs_df: DataFrame) -> DataFrame:
    """Deduplicate a batch DataFrame with ``ExactDedupStream``, preserving all columns."""
    spark = docs_df.sparkSession
    source = new_scratch_path(spark, "documents")
    rows_df = docs_df.select(
        F.col("doc_id").cast("long"),
        "text",
        F.struct("*").dropFields("text").alias("others"),
    )
    staged_df = write_and_read(rows_df, source, compression="zstd")
    results_df = ExactDedupStream(
        spark, source, new_scratch_path(spark, "exact-dedup")
    ).run()
    with_locator_df = staged_df.select(
        _row_locator(), F.col("others").withField("text", F.col("text")).alias("row")
    )
    deduplicated_df = _filter_by_locator(
        with_locator_df, results_df.where(~F.col("kept")), "left_anti"
    )
    return deduplicated_df.select(
        *(F.col("row")[name].alias(name) for name in docs_df.columns)
    )


def _filter_by_locator(
    texts_df: DataFrame, locators_df: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join ``texts_df`` on locator. Small key sets are broadcast to avoid shuffling the text."""
    join_keys = {
        "file_hash": F.xxhash64("locator.file"),
        "row_index": F.col("locator.row"),
    }
    keys_df = broadcast_if_small(
        locators_df.withColumns(join_keys).select(*join_keys).distinct()
    )
    return texts_df.withColumns(join_keys).join(keys_df, list(join_keys), how)


def _normalised_text_bytes() -> Column:
    """Return the text as bytes with whitespace removed. Literal replacements are much faster than a regex."""
    text = F.coalesce(F.col("text"), F.lit(""))
    for character in _WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def _row_locator() -> Column:
    file = F.col("_metadata.file_path").alias("file")
    row = F.col("_metadata.row_index").alias("row")
    return F.struct(file, row).alias("locator")


def _group_aggregates() -> tuple[Column, Column]:
    neg_length = (-F.col("characters")).alias("brevity")
    id_is_null = F.isnull("doc_id").alias("has_no_id")
    return F.count("*").alias("group_size"), F.min(
        F.struct(neg_length, id_is_null, "doc_id", "locator")
    ).alias("keeper")


def _build_dedup_results(
    rows_df: DataFrame, groups_df: DataFrame, join_key: str
) -> DataFrame:
    keep_id = F.col("keeper.doc_id").alias("keep_id")
    is_kept = F.col("locator") == F.col("keeper.locator")
    joined_df = splittable_join(rows_df, groups_df, [join_key])
    return joined_df.select(
        "doc_id", keep_id, "group_size", is_kept.alias("kept"), "digest", "locator"
    )
