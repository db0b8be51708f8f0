SELECT 'PAYMENT_BATCH' AS source, match_status AS status, count() AS row_count, count(receipt_line_id) AS linked_count,
    ifnull(sum(line_total), 0) AS amount
FROM reconciled_payment_batch_lines GROUP BY ALL
UNION ALL
SELECT 'RECEIPT', receipt_exception_type, count(), count(linked_statuses), ifnull(sum(gross_amount), 0)
FROM reconciled_receipt_lines GROUP BY ALL
