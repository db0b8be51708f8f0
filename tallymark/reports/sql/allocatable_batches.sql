SELECT payment_batch_id, min(transaction_date) AS transaction_date, count() AS line_count,
    sum(line_total) AS payment_batch_total, count(DISTINCT receipt_ref) AS receipt_count
FROM reconciled_payment_batch_lines WHERE payment_batch_id IS NOT NULL
GROUP BY payment_batch_id HAVING bool_and(workflow_queue = 'READY')
