"""Match each bank transfer to a subset of the open lines of the customer or batch it references.

The subset-sum search covers all of the payer's lines in the date window, however many there are. A large payer has more
subsets than possible totals, so most of its transfers match by chance. The result reports the number of matching subsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import zero_if_null
from tallymark.functions.subsets import cents
from tallymark.functions.text import null_if_empty
from tallymark.matching.links import LINE_ID
from tallymark.operators.joins import splittable_join, spreading_join
from tallymark.operators.rows import first_per_group
from tallymark.operators.staging import stage
from tallymark.recovery.lump_sums import by_payer
from tallymark.recovery.subset_sums import with_fitting_sets

TRANSFER_ID = "lump_sum_id"

_PAYER_KEY = ("payer_kind", "payer")
# Transfers with the same payer and date share a candidate pool.
_POOL_KEY = (*_PAYER_KEY, "received_date")


def match_transfers(
    open_lines: DataFrame, transfers: DataFrame, window_days: int
) -> DataFrame:
    """Return each transfer with its ``finding``: one row per matched line, or a single row if unmatched.

    Candidates are undated lines and lines up to ``window_days`` older than the transfer. The matching subset with the
    fewest lines is selected, with ties broken by date proximity. No line is used twice: it goes to the transfer with
    the fewest ``fitting_sets``, then to the earliest. ``open_lines`` must include ``customer_number``.
    """
    customer = null_if_empty(F.trim("customer_number"))
    payer_kind = F.when(F.isnotnull("payment_batch_id"), "PAYMENT_BATCH").when(
        customer.isNotNull(), "CUSTOMER"
    )
    with_payer = transfers.withColumns(
        {"payer_kind": payer_kind, "payer": F.coalesce("payment_batch_id", customer)}
    )
    payments = with_payer.select(
        TRANSFER_ID, *_POOL_KEY, "amount", cents("amount").alias("cents")
    )
    pools = _build_candidate_pools(open_lines, payments, window_days)
    pool_sizes = pools.select(
        *_POOL_KEY, F.size("lines").cast("bigint").alias("lines_in_reach")
    )
    with_pool_size = splittable_join(
        payments, pool_sizes, _POOL_KEY, "left", scatter_nulls_by=TRANSFER_ID
    ).fillna({"lines_in_reach": 0})

    target_amounts = (
        payments.where("amount != 0")
        .groupBy(*_POOL_KEY)
        .agg(F.collect_set("cents").alias("dues"))
    )
    matching_subsets = stage(
        with_fitting_sets(splittable_join(pools, target_amounts, _POOL_KEY)),
        "fitting-sets",
    )
    search_results = splittable_join(
        with_pool_size,
        matching_subsets,
        [*_POOL_KEY, "cents"],
        "left",
        scatter_nulls_by=TRANSFER_ID,
    )
    search_results = stage(
        search_results.withColumnRenamed("sets", "fitting_sets"), "searched-transfers"
    )

    finding = (
        F.when(
            F.isnull("payer")
            | F.isnull("received_date")
            | (zero_if_null("amount") == 0),
            "INCOMPLETE",
        )
        .when(F.col("lines_in_reach") == 0, "NO_OPEN_LINES")
        .when(F.isnull("best"), "NO_FITTING_SET")
        .when(F.isnull(LINE_ID), "LINES_TAKEN")
        .when(F.col("fitting_sets") == 1, "EXPLAINED")
        .otherwise("AMBIGUOUS")
    )
    return splittable_join(
        search_results, _select_disjoint_matches(search_results), [TRANSFER_ID], "left"
    ).select(
        TRANSFER_ID,
        *_POOL_KEY,
        "amount",
        finding.alias("finding"),
        "lines_in_reach",
        F.lit(True).alias("is_exhaustive"),
        zero_if_null("fitting_sets").alias("fitting_sets"),
        LINE_ID,
        "line_total",
    )


def _build_candidate_pools(
    open_lines: DataFrame, payments: DataFrame, window_days: int
) -> DataFrame:
    """Collect the candidate ``lines`` for each payer and date, most recent first. Undated lines sort last."""
    payer_lines = stage(
        by_payer(open_lines).select(
            *_PAYER_KEY, LINE_ID, "transaction_date", "line_total"
        ),
        "owed",
    )
    window_dates = F.sequence(F.date_sub("received_date", window_days), "received_date")
    pool_days = payments.select(*_POOL_KEY).dropna().distinct()
    pool_days = pool_days.withColumn(
        "day", F.explode(F.array_append(window_dates.cast("array<string>"), "undated"))
    )
    lines = payer_lines.withColumn(
        "day", F.coalesce(F.col("transaction_date").cast("string"), F.lit("undated"))
    )
    age = F.coalesce(
        F.datediff("received_date", "transaction_date"), F.lit(window_days + 1)
    )
    candidates = spreading_join(lines, pool_days, [*_PAYER_KEY, "day"]).withColumns(
        {"age": age, "cents": cents("line_total")}
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("age", LINE_ID, "line_total", "cents"))
    )
    return stage(
        candidates.groupBy(*_POOL_KEY).agg(sorted_lines.alias("lines")), "pools"
    )


def _select_disjoint_matches(search_results: DataFrame) -> DataFrame:
    priority_cols = ["fitting_sets", "received_date", TRANSFER_ID]
    subset_lines = search_results.select(
        *priority_cols, F.size("best").alias("size"), F.inline("best")
    )
    assigned_lines = stage(
        first_per_group(subset_lines, [LINE_ID], priority_cols), "paid-lines"
    )
    complete_subsets = (
        assigned_lines.groupBy(TRANSFER_ID, "size").count().where("count = size")
    )
    return splittable_join(
        assigned_lines, complete_subsets, [TRANSFER_ID], "left_semi"
    ).select(TRANSFER_ID, LINE_ID, "line_total")
