"""Batch-level management views over the dashboard seed tables.

They are written in Spark SQL because they are also published as catalog views, which store the query
text. Table placeholders in braces refer to a seed table or another view.
"""

from collections.abc import Mapping
from datetime import date
from string import Formatter

from pyspark.sql import DataFrame

from tallymark.functions.aging import aging_bucket_sql
from tallymark.functions.labels import REVIEW_QUEUE

_BATCH_METRICS_SQL = """
    count(DISTINCT payment_batch_id) AS payment_batches,
    sum(payment_batch_total) AS payment_batch_total,
    sum(matched_amount) AS matched_amount,
    sum(open_amount) AS open_amount
"""

VIEWS = {
    "payment_batch_summary": f"""
        SELECT payment_batch_id, transaction_date, market_code, channel_type,
            any_value(payment_batch_total) AS payment_batch_total,
            sum(if(linked_to = '{REVIEW_QUEUE}', 0, linked_amount)) AS matched_amount,
            sum(if(linked_to = '{REVIEW_QUEUE}', linked_amount, 0)) AS open_amount
        FROM {{batch_seed}} GROUP BY ALL
    """,
    "reconciliation_daily_kpis": f"""
        SELECT transaction_date, {_BATCH_METRICS_SQL} FROM {{payment_batch_summary}} GROUP BY ALL
    """,
    "channel_health": f"""
        SELECT channel_type, {_BATCH_METRICS_SQL} FROM {{payment_batch_summary}} GROUP BY ALL
    """,
    "aging_exposure": f"""
        SELECT {aging_bucket_sql("datediff(DATE '{as_of}', transaction_date)")} AS aging_bucket,
            market_code, channel_type, count(*) AS payment_batches, sum(open_amount) AS open_amount
        FROM {{payment_batch_summary}} WHERE open_amount != 0 GROUP BY ALL
    """,
    "exception_backlog": f"""
        SELECT linked_to, market_code, channel_type, count(*) AS rows_in_queue, sum(linked_amount) AS queue_amount
        FROM {{batch_seed}} WHERE linked_to = '{REVIEW_QUEUE}' GROUP BY ALL
    """,
    "receipt_exception_summary": """
        SELECT transaction_date, market_code, channel_type, receipt_exception_type, count(*) AS receipt_lines,
            sum(gross_amount)::decimal(38, 2) AS gross_amount, sum(net_amount)::decimal(38, 2) AS net_amount
        FROM {exception_seed} GROUP BY ALL
    """,
}


def view(
    name: str, seeds: Mapping[str, DataFrame], as_of: date | None = None
) -> DataFrame:
    """Build one of ``VIEWS``, recursively resolving its source to ``batch_seed`` or ``exception_seed``."""
    query = VIEWS[name].replace("{as_of}", str(as_of))
    source_name = next(field for _, field, _, _ in Formatter().parse(query) if field)
    source_df = (
        view(source_name, seeds, as_of) if source_name in VIEWS else seeds[source_name]
    )
    return source_df.sparkSession.sql(query, **{source_name: source_df})
