"""Display labels for internal codes. Unmapped values pass through unchanged."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymark.functions.text import LIST_SEPARATOR, translate

# Labels shown in dashboards and the analyst workspace.
STATUS_LABELS = {
    "MATCH": "Matched",
    "CHECK": "Review",
    "MISSING_REFERENCE": "Review",
    "REJECTED": "Rejected transaction",
    "REJECTED_CARD_TRANSACTION": "Rejected transaction",
    "CHARGEBACK": "Chargeback",
    "UNLINKED": "Unlinked receipt",
}
REVIEW_QUEUE = "Review queue"
TARGET_LABELS = {
    "CHECK": REVIEW_QUEUE,
    "MISSING_REFERENCE": REVIEW_QUEUE,
    "REJECTED": "Rejected transaction",
    "CHARGEBACK": "Chargeback",
    "UNLINKED": "Unlinked receipt",
}
OUTCOME_LABELS = {
    "MATCHED_TO_RECEIPTS": "Matched to receipts",
    "CHECK": "Review",
    "REJECTED": "Rejected transaction",
    "LINKED_TO_PAYMENT_BATCHES": "Linked to payment batches",
    "REJECTED_RECEIPT": "Rejected transaction",
    "CHARGEBACK": "Chargeback",
    "UNLINKED_RECEIPT": "Unlinked receipt",
}
CHANNEL_LABELS = {"E_COMMERCE": "E-commerce", "CARD_PRESENT": "Card Present"}


def label(column: Column | str, labels: Mapping[str, str]) -> Column:
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(translate(value, labels), value)


def label_status_list(column: str) -> Column:
    """Map each status in a comma-separated list to its label, preserving order and duplicates."""
    labels = F.transform(
        F.split(column, ","), lambda status: label(F.trim(status), STATUS_LABELS)
    )
    return F.array_join(labels, LIST_SEPARATOR)
