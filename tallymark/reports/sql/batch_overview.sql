SELECT payment_batch_id, transaction_date, ifnull(channel_label[channel_type], channel_type) AS channel,
    payment_batch_total, linked_receipt_total AS linked_amount, open_line_total AS review_amount,
    outcome_label[reconciliation_outcome] AS overall_outcome
FROM reconciliation_by_payment_batch JOIN business_labels ON true
