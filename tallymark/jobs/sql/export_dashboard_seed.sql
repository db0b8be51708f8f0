SELECT export_name, label, count() AS row_count, ifnull(sum(linked_amount), 0) AS amount,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (
    SELECT 'reconciliation_by_payment_batch' AS export_name, line_statuses AS label, linked_amount, transaction_date
    FROM seed_by_payment_batch
    UNION ALL SELECT 'reconciliation_by_receipt', line_statuses, linked_amount, transaction_date FROM seed_by_receipt
    UNION ALL SELECT 'receipt_exception_classification', receipt_exception_type, gross_amount, transaction_date
    FROM seed_receipt_exceptions
) GROUP BY ALL
