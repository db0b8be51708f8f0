"""Repeat exact matching on unmatched records until no new matches are found.

A thousand equal payments need a thousand rounds, which must not become a thousand Spark jobs. Unmatched
records are therefore split into independent match groups, identified by the ``contest`` column:

- In a uniform group, the lines are interchangeable and so are the receipts, so they match by position
  in id order. This takes one join regardless of group size and covers nearly all groups.
- In a non-uniform group, each round depends on the previous one, so a single task runs all rounds.
- If the group is too large for one task, its queues are numbered once and paginated. A task matches
  the leading pages, and the next task resumes from there with the following pages.
- If even the queue heads exceed the limit, one round runs as joins and the remainder is regrouped.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, count, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.matching import exact
from tallymark.matching.date_window import join_within_window
from tallymark.matching.links import LINE_ID, PAIR_COLUMNS, RECEIPT_ID
from tallymark.operators.components import with_connected_component
from tallymark.operators.joins import semi_join, anti_join, splittable_join
from tallymark.operators.limits import MAX_ROWS_PER_GROUP
from tallymark.operators.numbering import with_row_number
from tallymark.operators.rows import first_per_group, union_all
from tallymark.operators.shipping import distribute_package
from tallymark.operators.staging import new_scratch_path, stage
from tallymark.plans.cascade import Cascade
from tallymark.recovery.contest import QueueEntry, run_matching_rounds
from tallymark.reports.receipts import filter_unlinked
from tallymark.sources.rules import Rules
from tallymark.sources.stored import AppendOnlyTable

_RECORD_KEY = ("id", "is_line")
_QUEUE_KEY = ("contest", "key", "is_line", "day", "window")
_RESULT_TYPES = {
    "contest": "bigint",
    LINE_ID: "string",
    RECEIPT_ID: "string",
    "match_priority": "int",
    "match_round": "int",
}


def match_until_exhausted(cascade: Cascade) -> DataFrame:
    """Return all exact matches, each with the ``match_round`` in which it became a mutual best match."""
    first_round = cascade.exactly_matched
    lines = cascade.open_after_exact
    receipts = filter_unlinked(cascade.receipts, first_round)
    later_rounds = union_all(
        _match_remaining_rounds(
            _build_queue_entries(lines, receipts, cascade.rules), cascade
        )
    ).select(*_RESULT_TYPES)
    later_rounds = later_rounds.join(lines, LINE_ID).join(
        receipts.select(RECEIPT_ID, "receipt_ref").distinct(), RECEIPT_ID
    )
    return first_round.select(
        *PAIR_COLUMNS, "match_rule", F.lit(1).alias("match_round")
    ).unionByName(later_rounds.select(*PAIR_COLUMNS, exact.rule_name(), "match_round"))


def _match_remaining_rounds(
    entries: DataFrame, cascade: Cascade
) -> Iterator[DataFrame]:
    while True:
        entries = _with_match_groups(entries)
        entries_with_stats = stage(_measured(entries), "queues")
        yield _match_by_position(
            stage(
                _with_queue_position(entries_with_stats.where("is_uniform")), "places"
            ),
            cascade.rules,
        )

        unpaginated_flags = {"in_view": F.lit(True), "queue_has_more": F.lit(False)}
        yield _match_in_partitions(
            entries_with_stats.where("NOT is_uniform AND NOT is_large").withColumns(
                unpaginated_flags
            )
        )
        large_groups = entries_with_stats.where("NOT is_uniform AND is_large")
        if large_groups.isEmpty():
            return

        yield from _match_paginated(
            _with_queue_position(large_groups.where("depth > 0"))
        )
        oversized_groups = large_groups.where("depth = 0").select(*entries.columns)
        if oversized_groups.isEmpty():
            return
        round_matches = stage(_run_single_round(oversized_groups, cascade), "matches")
        yield round_matches
        entries = _filter_active_groups(
            anti_join(oversized_groups, _records(round_matches), _RECORD_KEY),
            round_matches,
        ).drop("contest")


def _build_queue_entries(
    lines: DataFrame, receipts: DataFrame, rules: Rules
) -> DataFrame:
    """Build one row per record and match key, with the number of completed rounds in ``played``."""
    line_entries = exact.keyed_lines(lines).select(
        *exact.MATCH_KEY, LINE_ID, "transaction_date", "channel_type"
    )
    receipt_entries = (
        exact.keyed_receipts(receipts)
        .select(*exact.MATCH_KEY, RECEIPT_ID, "receipt_date")
        .distinct()
    )
    entries = union_all([line_entries, receipt_entries]).withColumns(
        {
            "id": F.coalesce(LINE_ID, RECEIPT_ID),
            "is_line": F.isnotnull(LINE_ID),
            "key": F.to_json(F.struct(*exact.MATCH_KEY)),
            "day": F.unix_date(F.coalesce("transaction_date", "receipt_date")),
            "window": F.when(F.isnotnull(LINE_ID), rules.date_window()).otherwise(0),
            "played": F.lit(1),
        }
    )
    return entries.dropna(subset=["day", "window"])


def _with_match_groups(entries: DataFrame) -> DataFrame:
    """Keep keys present on both sides and assign each entry a match group. A hash collision only merges two groups."""
    key_stats = entries.groupBy("key").agg(
        (F.bool_or("is_line") & ~F.bool_and("is_line")).alias("has_both"),
        (F.max("window") > 0).alias("spans_days"),
    )
    key_node = F.xxhash64("key", F.when(~F.col("spans_days"), F.col("day")))
    edges = splittable_join(entries, key_stats.where("has_both"), ["key"]).select(
        *entries.columns,
        key_node.alias("source"),
        F.xxhash64("id", "is_line").alias("target"),
    )
    edges = stage(edges, "contested")
    grouped = with_connected_component(edges, "source", edges).drop("source", "target")
    return stage(grouped.withColumnRenamed("component", "contest"), "contests")


def _measured(entries: DataFrame) -> DataFrame:
    """Add match group statistics: ``depth`` (entries per queue that fit in one task), ``is_uniform`` and ``is_large``."""
    side_stats = entries.groupBy("contest", "is_line").agg(
        F.count("*").alias("seats"),
        F.count_distinct("id").alias("records"),
        F.count_distinct("key", "day", "window").alias("queues"),
    )
    group_stats = side_stats.groupBy("contest").agg(
        F.floor(MAX_ROWS_PER_GROUP.of(entries) / F.sum("queues")).alias("depth"),
        F.every(F.col("seats") / F.col("queues") == F.col("records")).alias(
            "is_uniform"
        ),
        (F.sum("seats") > MAX_ROWS_PER_GROUP.of(entries)).alias("is_large"),
    )
    return splittable_join(entries, group_stats, ["contest"])


def _with_queue_position(entries: DataFrame) -> DataFrame:
    return with_row_number(entries, _QUEUE_KEY, ["id"], "place")


def _match_by_position(entries: DataFrame, rules: Rules) -> DataFrame:
    join_key = [*exact.MATCH_KEY, "place", "in_contest"]
    lines, receipts = _split_lines_and_receipts(
        entries.withColumn("in_contest", F.col("contest")), join_key
    )
    pairs = join_within_window(lines, receipts, join_key, rules)
    best_matches = first_per_group(pairs, [LINE_ID], ["match_priority"])
    return best_matches.withColumn("match_round", F.expr("played + place").cast("int"))


def _match_paginated(entries: DataFrame) -> Iterator[DataFrame]:
    """Match in steps that read only the required pages and stage only the buffer, so work scales with the entry count."""
    pages = _paginate_entries(entries)
    initial_offsets = (
        F.max("page").alias("last_page"),
        F.min("page").alias("next_page"),
        F.lit(0).alias("waiting"),
    )
    queues = stage(
        pages.groupBy(*_QUEUE_KEY, "depth", "played").agg(*initial_offsets),
        "queue-offsets",
    )
    # A record can match through one queue before its page in another is read; ``matched_entries`` tracks those entries.
    buffer = pages.limit(0)
    matched_entries = AppendOnlyTable(
        entries.sparkSession, new_scratch_path(entries.sparkSession, "gone")
    )
    needs_next_page = F.expr("waiting < depth AND next_page <= last_page")

    for step in count():
        if queues.isEmpty():
            return
        pages_to_load = queues.where(needs_next_page).withColumnRenamed(
            "next_page", "page"
        )
        page_filter = F.col("page").isin(
            [page for (page,) in pages_to_load.select("page").distinct().collect()]
        )
        new_entries = semi_join(
            pages.where(page_filter), pages_to_load, [*_QUEUE_KEY, "page"]
        )
        if step:
            new_entries = anti_join(
                new_entries, matched_entries.read().where(page_filter), _RECORD_KEY
            )
        buffer = stage(buffer.unionByName(new_entries), "front")
        queues = _with_pending_counts(
            queues.withColumn(
                "next_page", F.col("next_page") + needs_next_page.cast("int")
            ),
            buffer,
        )
        queues = stage(
            queues.withColumn("queue_has_more", F.expr("next_page <= last_page")),
            "queue-offsets",
        )

        stalled_groups = queues.where("queue_has_more AND waiting = 0").select(
            "contest", F.col("played").alias("match_round")
        )
        ready_entries = splittable_join(
            _explode_entries(buffer),
            anti_join(queues, stalled_groups, ["contest"]),
            _QUEUE_KEY,
        )
        matches = stage(
            _match_in_partitions(
                ready_entries.withColumn("in_view", F.expr("page < next_page"))
            ),
            "matches",
        )
        yield matches

        matched_entries.append(
            _explode_entries(
                semi_join(buffer, _records(matches), _RECORD_KEY)
            ).sortWithinPartitions("page"),
            step,
        )
        buffer = anti_join(buffer, _records(matches), _RECORD_KEY)
        queues = stage(
            _with_pending_counts(
                _filter_active_groups(queues, union_all([matches, stalled_groups])),
                buffer,
            ),
            "queue-offsets",
        )


def _paginate_entries(entries: DataFrame) -> DataFrame:
    """Add each entry's ``page`` and all entries of its record, sorting by page to enable data skipping."""
    paged = stage(entries.withColumn("page", F.expr("(place - 1) DIV depth")), "places")
    entry = F.struct("key", "match_priority", "day", "window", "page")
    records = paged.groupBy(*_RECORD_KEY).agg(F.collect_list(entry).alias("all_seats"))
    pages = splittable_join(paged, records, _RECORD_KEY).select(
        *_QUEUE_KEY, "depth", "played", "page", "id", "all_seats"
    )
    return stage(pages.orderBy("page"), "pages")


def _explode_entries(buffer: DataFrame) -> DataFrame:
    return buffer.select("contest", *_RECORD_KEY, F.inline("all_seats")).distinct()


def _with_pending_counts(queues: DataFrame, buffer: DataFrame) -> DataFrame:
    counts = buffer.groupBy(*_QUEUE_KEY).agg(F.count("*").alias("waiting"))
    return (
        queues.drop("waiting")
        .join(counts, list(_QUEUE_KEY), "left")
        .fillna({"waiting": 0})
    )


def _run_single_round(entries: DataFrame, cascade: Cascade) -> DataFrame:
    matches = exact.match_keyed(
        *_split_lines_and_receipts(entries, exact.MATCH_KEY),
        cascade.rules,
        cascade.crowded,
    )
    return matches.withColumn("match_round", F.col("played") + 1)


def _split_lines_and_receipts(
    entries: DataFrame, join_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    lines = entries.where("is_line").select(
        *join_key, LINE_ID, "transaction_date", "channel_type", "contest", "played"
    )
    return lines, entries.where("NOT is_line").select(
        *join_key, RECEIPT_ID, "receipt_date"
    )


def _filter_active_groups(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep the groups present in ``matches`` and update ``played``. A group without a match has no candidates left."""
    progress = matches.groupBy("contest").agg(F.max("match_round").alias("played"))
    return splittable_join(df.drop("played"), progress, ["contest"])


def _records(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        f"stack(2, {LINE_ID}, true, {RECEIPT_ID}, false) AS (id, is_line)"
    )


def _match_in_partitions(entries: DataFrame) -> DataFrame:
    distribute_package(entries.sparkSession)
    partitioned = (
        entries.select("contest", "played", *QueueEntry._fields)
        .repartition("contest")
        .sortWithinPartitions("contest")
    )
    return partitioned.mapInPandas(
        _match_groups,
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()),
    )


def _match_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (
        row for batch in batches for row in batch.itertuples(index=False, name=None)
    )
    matches = (
        (group_id, *match, completed_rounds + round_number)
        for (group_id, completed_rounds), entries in groupby(
            rows, key=lambda row: row[:2]
        )
        for *match, round_number in run_matching_rounds(
            QueueEntry(*row[2:]) for row in entries
        )
    )
    for chunk in batched(matches, 10_000):
        yield pd.DataFrame(chunk, columns=list(_RESULT_TYPES))
