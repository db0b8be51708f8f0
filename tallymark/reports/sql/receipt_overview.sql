SELECT receipt_ref, transaction_date, ifnull(channel_label[channel_type], channel_type) AS channel, receipt_total,
    outcome_label[reconciliation_outcome] AS overall_outcome
FROM reconciliation_by_receipt JOIN business_labels ON true
