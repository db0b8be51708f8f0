SELECT part.payment_batch_id, part.transaction_date, part.channel, part.payment_batch_total, target, part.linked_amount,
    line_count, line_statuses, overall_outcome
FROM labelled_splits part JOIN batch_overview whole ON object_id IS NOT DISTINCT FROM whole.payment_batch_id
WHERE side = 'PAYMENT_BATCH'
