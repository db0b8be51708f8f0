"""Builders for small test datasets. All names, references and amounts in the tests are synthetic."""

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallymark.sources.rules import STANDARD_RULES, Rules
from tallymark.sources.schemas import TABLES

ONLINE, IN_PERSON = "E_COMMERCE", "CARD_PRESENT"


def day(number: int | None) -> date | None:
    """Return the date ``number`` days after the default cut-off, 2026-05-31."""
    return None if number is None else date(2026, 5, 31) + timedelta(days=number)


def make_timestamp(day_offset: int, hour: int = 9) -> datetime:
    return datetime(2026, 5, 31, hour) + timedelta(days=day_offset)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def res(number: int) -> str:
    return f"RES {number:010d}"


def make_invoice_ref(number: int) -> str:
    return f"INV {number:012d}"


def make_token(number: int) -> str:
    return f"TOKEN{number:04d}"


def line(
    line_id,
    text,
    amount=100,
    on=0,
    channel=IN_PERSON,
    batch="B1",
    market="GB",
    exported=0,
    **columns,
) -> dict:
    return {
        "payment_batch_line_id": line_id,
        "payment_batch_id": batch,
        "transaction_date": day(on),
        "market_code": market,
        "channel_type": channel,
        "item_description": text,
        "line_total": money(amount),
        "export_date": day(exported),
        **columns,
    }


def receipt(
    line_id,
    text,
    amount=100,
    on=0,
    channel=IN_PERSON,
    ref="S1",
    market="GB",
    status="Accepted",
    exported=0,
    **columns,
) -> dict:
    return {
        "receipt_line_id": line_id,
        "receipt_ref": ref,
        "transaction_date": day(on),
        "transaction_time": "12:00:00",
        "market_code": market,
        "channel_type": channel,
        "transaction_status": status,
        "transaction_type": "Payment",
        "your_reference": text,
        "gross_amount": money(amount),
        "net_amount": money(amount),
        "export_date": day(exported),
        **columns,
    }


def entry(
    gateway_token, reservation: int | None, market="GB", exported=0, **columns
) -> dict:
    return {
        "gateway_token": gateway_token,
        "merchant_reference": None if reservation is None else f"{reservation:010d}",
        "market_code": market,
        "source_channel": ONLINE,
        "export_date": day(exported),
        **columns,
    }


def make_transfer(number: int, amount, customer=None, batch=None, on=0) -> dict:
    return {
        "lump_sum_id": number,
        "received_date": day(on),
        "customer_number": customer,
        "payment_batch_id": batch,
        "amount": money(amount),
    }


@dataclass
class Tables:
    lines: list[dict] = field(default_factory=list)
    receipts: list[dict] = field(default_factory=list)
    mapping: list[dict] = field(default_factory=list)
    notes: list[dict] = field(default_factory=list)
    updates: list[dict] = field(default_factory=list)
    file_lines: list[dict] = field(default_factory=list)
    adjustments: list[dict] = field(default_factory=list)
    transfers: list[dict] = field(default_factory=list)
    rules: Rules = field(default_factory=lambda: STANDARD_RULES)

    def write(self, data_dir: Path) -> str:
        """Write all tables to a new data directory and return its path."""
        rule_tables = {
            "market_rules": self.rules.cancellation_fees,
            "channel_rules": self.rules.date_windows,
        }
        for name, rule in rule_tables.items():
            add_file(
                data_dir,
                name,
                [dict(zip(TABLES[name].names, item)) for item in rule.items()],
            )
        add_file(data_dir, "review_notes", self.notes)
        add_file(data_dir, "mapping_updates", self.updates)
        add_file(data_dir, "receipt_file_lines", self.file_lines)
        add_file(data_dir, "operational_adjustments", self.adjustments)
        add_file(data_dir, "lump_sum_receipts", self.transfers)
        return self.deliver(data_dir)

    def deliver(self, data_dir: Path) -> str:
        """Append one Parquet file to each of the three raw export tables."""
        add_file(data_dir, "raw_payment_batches", self.lines)
        add_file(data_dir, "raw_receipts", self.receipts)
        add_file(data_dir, "raw_gateway_reference_mapping", self.mapping)
        return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows), table_dir / f"{uuid4().hex}.parquet"
    )


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))
