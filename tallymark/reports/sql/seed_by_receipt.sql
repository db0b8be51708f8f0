SELECT part.receipt_ref, part.transaction_date, part.market_code, part.channel_type, receipt_total, linked_to,
    line_count,
    linked_amount, line_statuses
FROM labelled_splits part JOIN reconciliation_by_receipt whole
    ON [part.receipt_ref, part.market_code, part.channel_type]
    IS NOT DISTINCT FROM [whole.receipt_ref, whole.market_code, whole.channel_type]
WHERE side = 'RECEIPT'
