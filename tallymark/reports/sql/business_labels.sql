-- One row with the wording that reports show for each kind of code.
SELECT
    MAP {
        'MATCH': 'Matched', 'CHECK': 'Review', 'MISSING_REFERENCE': 'Review', 'REJECTED': 'Rejected transaction',
        'REJECTED_CARD_TRANSACTION': 'Rejected transaction', 'CHARGEBACK': 'Chargeback', 'UNLINKED': 'Unlinked receipt'
    } AS status_label,
    MAP {
        'CHECK': 'Review queue', 'MISSING_REFERENCE': 'Review queue', 'REJECTED': 'Rejected transaction',
        'CHARGEBACK': 'Chargeback', 'UNLINKED': 'Unlinked receipt'
    } AS target_label,
    MAP {
        'MATCHED_TO_RECEIPTS': 'Matched to receipts', 'CHECK': 'Review', 'REJECTED': 'Rejected transaction',
        'LINKED_TO_PAYMENT_BATCHES': 'Linked to payment batches', 'REJECTED_RECEIPT': 'Rejected transaction',
        'CHARGEBACK': 'Chargeback', 'UNLINKED_RECEIPT': 'Unlinked receipt'
    } AS outcome_label,
    MAP {'E_COMMERCE': 'E-commerce', 'CARD_PRESENT': 'Card Present'} AS channel_label
