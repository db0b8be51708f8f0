"""Random synthetic tables with far more data quality issues than real exports.

References, amounts and dates are drawn from small pools, so nearly every record has competing match
candidates, and nullable columns often contain nulls. Some strings are deliberately malformed.
"""

import csv
import io
from random import Random

from tallymark.sources.schemas import RECEIPT_LINE
from tests.support.tables import (
    IN_PERSON,
    ONLINE,
    Tables,
    day,
    entry,
    line,
    make_timestamp,
    money,
    receipt,
    res,
    make_token,
)

AMOUNTS = (
    100,
    100,
    100,
    100.03,
    55,
    145,
    45,
    45,
    -100,
    -100,
    -55,
    -55,
    200,
    0,
    999.99,
    1000,
    2500,
    -1204.5,
)
EDGE_CASE_TEXTS = (
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "  padded  ",
    "",
    "延長 ✔",
    "#1\t",
)
TRANSACTION_TYPES = ("Payment",) * 8 + (
    "Refund",
    "refund less fee",
    " First chargeback ",
    "CHARGEBACK",
)
# Lines and receipts that match only in total, which random generation is unlikely to produce.
SPLIT_PAYMENTS = (([90], [30, 60]), ([30, 60, None], [90]), ([10, 80], [30, 60]))


def generate_random_tables(
    seed: int, size: int = 400, reference_count: int = 14, days: int = 8
) -> Tables:
    generator = _RandomRowGenerator(seed, reference_count, days)
    lines = [generator.line(index) for index in range(size)]
    receipts = [generator.receipt(index) for index in range(size)]
    for booking, (line_amounts, receipt_amounts) in enumerate(SPLIT_PAYMENTS, 7000):
        lines += [
            line(f"{booking}-{part}", res(booking), amount)
            for part, amount in enumerate(line_amounts)
        ]
        receipts += [
            receipt(f"{booking}-{part}", res(booking), amount)
            for part, amount in enumerate(receipt_amounts)
        ]
    mapping = [generator.entry() for _ in range(4 * reference_count)]
    return Tables(
        *(generator.with_copies(rows) for rows in (lines, receipts, mapping)),
        notes=[generator.note(index, lines) for index in range(size)],
        updates=[generator.update(index) for index in range(reference_count)],
        file_lines=[generator.file_line(index, receipts) for index in range(size // 4)],
        adjustments=generator.with_copies(
            [generator.adjustment(index, lines) for index in range(size)]
        ),
    )


class _RandomRowGenerator(Random):
    def __init__(self, seed: int, reference_count: int, days: int):
        super().__init__(seed)
        self.references = reference_count
        self.days = days

    def often(self, *values, null=0.06):
        return None if self.random() < null else self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def identifier(self, index: int) -> str:
        return f"{self.choice(['a', 'Z', 'é', '～', '😀'])}{index}"

    def number(self) -> int:
        return self.randrange(self.references)

    def market(self) -> str | None:
        return self.often("GB", "GB", "GB", "GB", " gb ", "FR", "GB\t")

    def shared_columns(self) -> dict:
        day_offset = self.often(*range(-self.days + 2, 2), -40)
        return {
            "amount": self.often(*AMOUNTS),
            "on": day_offset,
            "channel": self.often(
                ONLINE, ONLINE, "e_commerce ", IN_PERSON, IN_PERSON, "PHONE_ORDER"
            ),
            "market": self.market(),
            "exported": self.choice([day_offset or 0, day_offset or 0, 1, 28, 29, 30]),
        }

    def stated_references(self) -> str:
        reservation = f"{self.number():010d}"
        parts = [
            self.often(
                f"RES {reservation}",
                f"RES:{reservation}7",
                f"res {reservation}",
                null=0.2,
            ),
            self.often(f"INV{self.number():012d}", null=0.5),
            self.often(f"RA: {self.number():06d}", null=0.7),
            self.often("Cancellation-fee", *EDGE_CASE_TEXTS, null=0.6),
        ]
        return " ".join(part for part in parts if part is not None)

    def line(self, index: int) -> dict:
        return line(
            self.identifier(index),
            self.often(self.stated_references()),
            batch=self.often(
                "B1", "B1", "B1", "B2", f"B{index // 4}", "S1", "CHECK", "a,b", ""
            ),
            customer_name=self.often(*EDGE_CASE_TEXTS),
            customer_number=self.often(f"K{self.number()}", " "),
            **self.shared_columns(),
        )

    def receipt(self, index: int) -> dict:
        token_prefix = self.choice(
            [f"{make_token(self.number())} "] * 4
            + [f" {make_token(self.number())} ", ""]
        )
        return receipt(
            self.identifier(index),
            self.often(token_prefix + self.stated_references()),
            ref=self.often("S1", "S1", f"S{index // 3}", f"S{index // 3}", "MATCH", ""),
            status=self.often(
                *["Accepted"] * 6, "Rejected", " Rejected ", "REJECTED", "Pending"
            ),
            transaction_type=self.often(*TRANSACTION_TYPES),
            transaction_time=self.often("00:00:00", "09:30:00", "23:59:59", null=0.2),
            acquirer_reference=self.often(
                f" {self.number():06d} ", f"RA{self.number():06d}", " ", null=0.6
            ),
            net_amount=money(self.often(*AMOUNTS)),
            terminal_id=self.often(*EDGE_CASE_TEXTS),
            **self.shared_columns(),
        )

    def entry(self) -> dict:
        number = self.number()
        shared = self.shared_columns()
        reservation = self.often(number, number, number, self.number())
        columns = {
            "transaction_date": day(shared["on"]),
            "amount": money(shared["amount"]),
        }
        return entry(
            self.often(make_token(number)),
            reservation,
            shared["market"],
            shared["exported"],
            **columns,
        )

    def note(self, note_id: int, lines: list[dict]) -> dict:
        return {
            "note_id": note_id,
            "payment_batch_line_id": self.often(
                self.choice(lines)["payment_batch_line_id"]
            ),
            "noted_at": make_timestamp(self.randrange(-1, 3), 0),
            "reviewer": self.often("analyst_a", "analyst_b"),
            "owner_team": self.often("FINANCE", "DATA"),
            "decision": self.often(
                "WRITE_OFF", "AWAIT_RECEIPT", "REVERSE_LINE", null=0.3
            ),
        }

    def adjustment(self, adjustment_id: int, lines: list[dict]) -> dict:
        return {
            "adjustment_id": adjustment_id,
            "payment_batch_line_id": self.often(
                self.choice(lines[:80])["payment_batch_line_id"]
            ),
            "adjustment_type": self.often(
                "WRITE_OFF", "WRITE_OFF", " reversal ", "CORRECTION", "GOODWILL"
            ),
            "amount": money(self.often(-100, -55, -45, -10, 0, 10, 55, 100)),
            "effective_date": day(self.often(0, 1, 30, 31)),
            "approved_by": self.often("finance", "finance", "finance", " "),
        }

    def update(self, update_id: int) -> dict:
        return {
            "update_id": update_id,
            "gateway_token": self.often(
                make_token(self.number()),
                make_token(self.number() // 3),
                make_token(9999),
            ),
            "market_code": self.market(),
            "merchant_reference": self.often(f"{self.number():010d}"),
            "reason": self.often("moved", "typo", "\t", "  "),
            "reviewer": self.often("analyst_a"),
            "approval_date": day(self.often(0, 1)),
        }

    def file_line(self, index: int, receipts: list[dict]) -> dict:
        existing = self.choice(receipts[:40])
        record = self.choice(
            [
                existing,
                {**existing, "card_brand": "other"},
                self.receipt(index + len(receipts)),
            ]
        )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            record.get(name) for name in RECEIPT_LINE.names
        )
        valid = buffer.getvalue()
        malformed = (
            valid[:-9],
            f"{valid},",
            f'"{valid}',
            valid.replace("-05-", "-13-"),
            valid.replace(".", ".0"),
        )
        return {
            "record_id": index,
            "file_name": f"file{index // 20}.csv",
            "line_number": index % 20 + 1,
            "landed_at": make_timestamp(self.randrange(2)),
            "line_text": self.often(*[valid] * 12, *malformed),
        }
