SELECT part.receipt_ref, part.transaction_date, part.channel, receipt_total, target, linked_amount, line_count,
    line_statuses, overall_outcome
FROM labelled_splits part JOIN receipt_overview whole ON object_id IS NOT DISTINCT FROM whole.receipt_ref
WHERE side = 'RECEIPT'
