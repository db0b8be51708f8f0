"""Entry points for the streaming queries over a data folder.

Pass the ``location`` of a previous run to resume from its checkpoint; otherwise the stream starts fresh
in a scratch folder. Without a trigger ``interval``, it processes all available data and then stops.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators.staging import new_scratch_path
from tallymark.streaming.exact_matches import ExactMatchStream
from tallymark.streaming.gateway_resolution import GatewayResolutionStream
from tallymark.streaming.receipt_exceptions import ReceiptExceptionStream
from tallymark.streaming.reservation_balances import ReservationBalanceStream


def stream_receipt_exceptions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update daily totals of chargebacks, rejections and cancellation-fee receipts as exports arrive."""
    return ReceiptExceptionStream(
        spark, data_dir, location or new_scratch_path(spark, "stream")
    ).run(interval)


def stream_gateway_resolution(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Resolve online receipt lines to reservations as mappings arrive, and report each line's resolution delay."""
    return GatewayResolutionStream(
        spark, data_dir, location or new_scratch_path(spark, "stream")
    ).run(interval)


def stream_exact_matches(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update exact matches incrementally. A better candidate that arrives late replaces or retracts a match."""
    return ExactMatchStream(
        spark, data_dir, location or new_scratch_path(spark, "stream")
    ).run(interval)


def stream_reservation_balances(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update balances as exports arrive, and return reservations whose expected and received amounts differ."""
    return ReservationBalanceStream(
        spark, data_dir, location or new_scratch_path(spark, "stream")
    ).run(interval)
