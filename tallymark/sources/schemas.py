"""Explicit schemas for all source tables. References are declared as strings to preserve leading zeros."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INTEGER = IntegerType()
LONG = LongType()
AMOUNT = DecimalType(18, 2)


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _with_export_date(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("export_date", DATE)])


PAYMENT_BATCH_LINE = build_schema(
    payment_batch_line_id=TEXT,
    payment_batch_id=TEXT,
    transaction_date=DATE,
    market_code=TEXT,
    channel_type=TEXT,
    customer_name=TEXT,
    customer_number=TEXT,
    item_description=TEXT,
    line_total=AMOUNT,
)

RECEIPT_LINE = build_schema(
    receipt_line_id=TEXT,
    receipt_ref=TEXT,
    transaction_date=DATE,
    transaction_time=TEXT,
    market_code=TEXT,
    channel_type=TEXT,
    contract_type=TEXT,
    card_brand=TEXT,
    transaction_status=TEXT,
    transaction_type=TEXT,
    source_capture_method=TEXT,
    your_reference=TEXT,
    acquirer_reference=TEXT,
    gross_amount=AMOUNT,
    net_amount=AMOUNT,
    terminal_id=TEXT,
)

GATEWAY_MAPPING_ENTRY = build_schema(
    gateway_token=TEXT,
    merchant_reference=TEXT,
    transaction_date=DATE,
    amount=AMOUNT,
    market_code=TEXT,
    source_channel=TEXT,
)

TABLES = {
    "raw_payment_batches": _with_export_date(PAYMENT_BATCH_LINE),
    "raw_receipts": _with_export_date(RECEIPT_LINE),
    "raw_gateway_reference_mapping": _with_export_date(GATEWAY_MAPPING_ENTRY),
    "market_rules": build_schema(market_code=TEXT, cancellation_fee_amount=AMOUNT),
    "channel_rules": build_schema(channel_type=TEXT, date_window_days=INTEGER),
    "receipt_file_lines": build_schema(
        record_id=LONG,
        file_name=TEXT,
        line_number=INTEGER,
        landed_at=TIMESTAMP,
        line_text=TEXT,
    ),
    "mapping_updates": build_schema(
        update_id=LONG,
        gateway_token=TEXT,
        market_code=TEXT,
        merchant_reference=TEXT,
        reason=TEXT,
        reviewer=TEXT,
        approval_date=DATE,
    ),
    "review_notes": build_schema(
        note_id=LONG,
        payment_batch_line_id=TEXT,
        noted_at=TIMESTAMP,
        reviewer=TEXT,
        owner_team=TEXT,
        note_text=TEXT,
        decision=TEXT,
    ),
    "operational_adjustments": build_schema(
        adjustment_id=LONG,
        payment_batch_line_id=TEXT,
        adjustment_type=TEXT,
        amount=AMOUNT,
        effective_date=DATE,
        approved_by=TEXT,
    ),
    "lump_sum_receipts": build_schema(
        lump_sum_id=LONG,
        received_date=DATE,
        customer_number=TEXT,
        payment_batch_id=TEXT,
        amount=AMOUNT,
        remittance_text=TEXT,
    ),
}
