"""Regex patterns for extracting payment references from free text. Group 1 captures the reference."""

RESERVATION = r"RES[: ]*([0-9]{10})"
INVOICE = r"INV[: ]*([0-9]{12})"
ACQUIRER = r"RA[: ]*([0-9]{6,20})"
RECEIPT_RESERVATION = r"RES[: ]*([0-9]+)"
GATEWAY_TOKEN = r"^([A-Z0-9]{8,20})"
CHARGEBACK_TARGET = r"([0-9]{10})"

RESERVATION_DIGITS = 10
INVOICE_DIGITS = 12
