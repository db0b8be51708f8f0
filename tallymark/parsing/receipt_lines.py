"""Parse receipt lines: extract references, resolve gateway tokens to reservations and classify exceptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.text import normalise_code, extract_or_null, null_if_empty
from tallymark.operators.joins import splittable_join
from tallymark.operators.key_filters import drop_sparse_duplicates
from tallymark.parsing import gateway, patterns
from tallymark.sources.schemas import RECEIPT_LINE
from tallymark.vocabulary import Channel, ExceptionType, ProviderStatus

_KEY = ("receipt_line_id",)
_TRIMMED_COLUMNS = (
    "contract_type",
    "card_brand",
    "transaction_status",
    "transaction_type",
    "source_capture_method",
    "your_reference",
    "terminal_id",
)

# Columns not used in matching. They are dropped to reduce shuffle size and joined back for outputs that need them.
DETAIL_COLUMNS = (
    "transaction_time",
    "contract_type",
    "card_brand",
    "transaction_type",
    "source_capture_method",
    "your_reference",
    "net_amount",
    "terminal_id",
)

RESOLUTION_INPUTS = (
    "receipt_line_id",
    "market_code",
    "channel_type",
    "gateway_token",
    "direct_reservation_ref",
    "invoice_ref",
    "acquirer_reference",
    "chargeback_target_ref",
)

PARSED_COLUMNS = (
    *RECEIPT_LINE.names,
    "gateway_token",
    "direct_reservation_ref",
    "invoice_ref",
    "chargeback_target_ref",
    "reservation_ref",
    "receipt_exception_type",
    "reference_resolution_method",
)


def is_online() -> Column:
    return F.col("channel_type") == Channel.ONLINE


def is_accepted() -> Column:
    return F.col("transaction_status") == ProviderStatus.ACCEPTED


def is_rejected() -> Column:
    return F.col("transaction_status") == ProviderStatus.REJECTED


def is_chargeback() -> Column:
    return F.col("receipt_exception_type") == ExceptionType.CHARGEBACK


def parsed_reservation_ref() -> Column:
    return F.coalesce("direct_reservation_ref", "chargeback_target_ref")


def normalise(raw_df: DataFrame) -> DataFrame:
    """Apply row-level parsing, preserving duplicates and extra columns. Supports streaming DataFrames.

    References are extracted before trimming because a token is only valid at the very start of the raw text.
    """
    explicit_acquirer_ref = null_if_empty(F.trim("acquirer_reference"))
    extracted_df = raw_df.withColumns(
        {
            "acquirer_reference": F.coalesce(
                explicit_acquirer_ref,
                extract_or_null("your_reference", patterns.ACQUIRER),
            ),
            "gateway_token": extract_or_null("your_reference", patterns.GATEWAY_TOKEN),
            "direct_reservation_ref": extract_or_null(
                "your_reference", patterns.RECEIPT_RESERVATION
            ),
            "invoice_ref": extract_or_null("your_reference", patterns.INVOICE),
            "chargeback_target_ref": F.when(
                _has_chargeback_type(),
                extract_or_null("your_reference", patterns.CHARGEBACK_TARGET),
            ),
        }
    )
    normalised_codes = {
        name: normalise_code(name) for name in ("market_code", "channel_type")
    }
    return extracted_df.withColumns(
        {**normalised_codes, **{name: F.trim(name) for name in _TRIMMED_COLUMNS}}
    )


def classify(lines_df: DataFrame) -> DataFrame:
    """Add ``receipt_exception_type`` to normalised lines."""
    transaction_type = F.upper("transaction_type")
    mentions_fee = F.upper("your_reference").rlike("(?s)CANCELLATION.FEE")
    is_refund = transaction_type.contains("REFUND") | (F.col("gross_amount") < 0)
    exception_type = (
        F.when(_has_chargeback_type(), ExceptionType.CHARGEBACK)
        .when(transaction_type.rlike("(?s)REFUND.*FEE"), ExceptionType.REFUND_WITH_FEE)
        .when(is_rejected(), ExceptionType.REJECTED_CARD)
        .when(
            mentions_fee,
            F.when(is_refund, ExceptionType.REFUND_WITH_FEE).otherwise(
                ExceptionType.CANCELLATION_FEE
            ),
        )
        .otherwise(ExceptionType.STANDARD)
    )
    return lines_df.withColumn("receipt_exception_type", exception_type)


def resolve_reservations(lines_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Add ``reservation_ref`` and ``reference_resolution_method``. Requires the ``RESOLUTION_INPUTS`` columns.

    Online lines are resolved only through the gateway mapping and fan out to one row per mapped
    reservation. All other lines use the reservation parsed from their own text.
    """
    return _join_token_mappings(lines_df, gateway.get_token_mappings(mapping_df))


def _join_token_mappings(
    lines_df: DataFrame, token_mappings_df: DataFrame
) -> DataFrame:
    online_df = splittable_join(
        lines_df.where(is_online()).withColumn("online_token", F.col("gateway_token")),
        token_mappings_df.withColumnRenamed("gateway_token", "online_token"),
        ["online_token", "market_code"],
        "left",
        scatter_nulls_by="receipt_line_id",
    )
    mapped_df = online_df.unionByName(
        lines_df.where(~is_online().eqNullSafe(True)), allowMissingColumns=True
    )
    reservation_ref = F.when(is_online(), F.col("merchant_reference")).otherwise(
        parsed_reservation_ref()
    )
    resolution_method = (
        F.when(F.isnotnull("merchant_reference"), "GATEWAY_MAPPING")
        .when(F.isnotnull("acquirer_reference"), "ACQUIRER_REFERENCE")
        .when(F.isnotnull("direct_reservation_ref"), "DIRECT_RESERVATION")
        .when(F.isnotnull("invoice_ref"), "DIRECT_INVOICE")
        .when(F.isnotnull("chargeback_target_ref"), "CHARGEBACK_REFERENCE")
        .otherwise("UNRESOLVED")
    )
    resolved_df = mapped_df.withColumns(
        {
            "reservation_ref": reservation_ref,
            "reference_resolution_method": resolution_method,
        }
    )
    return resolved_df.drop("online_token", "merchant_reference")


def references(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and normalise receipt lines, extracting their references without a gateway lookup."""
    return normalise(drop_sparse_duplicates(raw_df.drop("export_date"), _KEY))


def parse(raw_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return one row per receipt line and reservation, with all ``PARSED_COLUMNS``."""
    return resolve_reservations(classify(references(raw_df)), mapping_df).select(
        *PARSED_COLUMNS
    )


def stated_facts(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated lines with only the columns needed for resolution and matching, plus ``extra_columns``."""
    columns_to_drop = {"export_date", *DETAIL_COLUMNS} - set(extra_columns)
    return drop_sparse_duplicates(
        classify(normalise(raw_df)).drop(*columns_to_drop), _KEY
    )


def resolve_for_matching(unresolved_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Resolve the output of ``stated_facts`` to one row per receipt line and reservation."""
    return resolve_reservations(unresolved_df, mapping_df).drop(
        "direct_reservation_ref"
    )


def build_matching_history(raw_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return all historical ``resolve_for_matching`` rows, each valid from ``export_date`` to ``until`` (exclusive)."""
    unresolved_df = stated_facts(raw_df.dropna(subset="export_date"), "export_date")
    resolved_df = _join_token_mappings(
        unresolved_df, gateway.get_token_mapping_history(mapping_df)
    )
    history_df = resolved_df.withColumn(
        "export_date", F.greatest("export_date", "mapping_export_date")
    )
    has_valid_interval = F.isnull("until") | (F.col("export_date") < F.col("until"))
    return history_df.where(has_valid_interval).drop(
        "direct_reservation_ref", "mapping_export_date"
    )


def details(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return a deduplicated lookup of the given detail columns, keyed by receipt line id."""
    return drop_sparse_duplicates(normalise(raw_df).select(*_KEY, *columns), _KEY)


def _has_chargeback_type() -> Column:
    return F.upper("transaction_type").contains("CHARGEBACK")
