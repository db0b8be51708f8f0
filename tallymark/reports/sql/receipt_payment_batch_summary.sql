SELECT receipt_ref, market_code, channel_type, min(transaction_date) AS transaction_date, payment_batch_id,
    count(DISTINCT receipt_line_id) AS line_count, sum(linked_amount) AS linked_amount,
    listagg(DISTINCT linked_statuses, ', ' ORDER BY linked_statuses) AS line_statuses
FROM receipt_payment_batch_targets GROUP BY ALL
UNION ALL
SELECT receipt_ref, market_code, channel_type, min(transaction_date), target, count(), sum(gross_amount), target
FROM (
    SELECT *, if(receipt_exception_type = 'CHARGEBACK', 'CHARGEBACK',
        if(transaction_status = 'Rejected', 'REJECTED', 'UNLINKED')) AS target
    FROM unlinked_receipt_lines
) GROUP BY ALL
