"""Enumerated codes shared by sources, results and reports."""


class Channel:
    ONLINE = "E_COMMERCE"
    CARD_PRESENT = "CARD_PRESENT"


class ProviderStatus:
    """Transaction status reported by the provider. Any other spelling counts as neither accepted nor rejected."""

    ACCEPTED = "Accepted"
    REJECTED = "Rejected"


class ExceptionType:
    CHARGEBACK = "CHARGEBACK"
    REFUND_WITH_FEE = "REFUND_WITH_CANCELLATION_FEE"
    REJECTED_CARD = "REJECTED_CARD_TRANSACTION"
    CANCELLATION_FEE = "CANCELLATION_FEE"
    STANDARD = "STANDARD_PAYMENT"


class MatchRule:
    INVOICE = "INVOICE"
    RESERVATION = "RESERVATION"
    ACQUIRER = "ACQUIRER_REFERENCE"
    GATEWAY = "GATEWAY_TOKEN_RESOLUTION"
    CANCELLATION_FEE = "CANCELLATION_FEE"
    AMOUNT_VARIANCE = "AMOUNT_VARIANCE"

    PRIORITIES = {
        INVOICE: 1,
        RESERVATION: 2,
        ACQUIRER: 3,
        GATEWAY: 4,
        CANCELLATION_FEE: 10,
        AMOUNT_VARIANCE: 20,
    }


class Status:
    """Reconciliation status of a payment-batch line."""

    MATCH = "MATCH"
    REJECTED = "REJECTED"
    CANCELLATION_FEE = "CANCELLATION_FEE"
    AMOUNT_VARIANCE = "AMOUNT_VARIANCE"
    CHECK = "CHECK"
    MISSING_REFERENCE = "MISSING_REFERENCE"

    LINKED = (MATCH, REJECTED, CANCELLATION_FEE, AMOUNT_VARIANCE)
    OPEN = (CHECK, MISSING_REFERENCE)
    ALL = LINKED + OPEN


class Queue:
    READY = "READY"
    REJECTED = "REJECTED"
    REVIEW = "REVIEW"
    CHECK = "CHECK_QUEUE"
    DATA_QUALITY = "DATA_QUALITY_QUEUE"


class BatchOutcome:
    CHECK = "CHECK"
    REJECTED = "REJECTED"
    MATCHED = "MATCHED_TO_RECEIPTS"


class ReceiptOutcome:
    CHARGEBACK = "CHARGEBACK"
    REJECTED = "REJECTED_RECEIPT"
    UNLINKED = "UNLINKED_RECEIPT"
    LINKED = "LINKED_TO_PAYMENT_BATCHES"


class UnlinkedTarget:
    """Reporting category for the amount of a receipt line that is not linked to a payment batch."""

    CHARGEBACK = "CHARGEBACK"
    REJECTED = "REJECTED"
    UNLINKED = "UNLINKED"
