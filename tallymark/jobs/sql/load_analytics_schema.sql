SELECT object_name, if(starts_with(object_name, 'bi_'), 'VIEW', 'TABLE') AS object_type, row_count,
    ifnull(amount, 0) AS control_total
FROM (
    SELECT 'payment_batches' AS object_name, count() AS row_count, sum(line_total) AS amount
    FROM parsed_payment_batch_lines
    UNION ALL SELECT 'receipts', count(), sum(gross_amount) FROM receipt_line_references
    UNION ALL SELECT 'gateway_reference_mapping', count(), sum(amount) FROM raw_gateway_reference_mapping
    UNION ALL SELECT 'reconciliation_by_payment_batch', count(), sum(linked_amount) FROM seed_by_payment_batch
    UNION ALL SELECT 'reconciliation_by_receipt', count(), sum(linked_amount) FROM seed_by_receipt
    UNION ALL SELECT 'receipt_exception_classification', count(), sum(gross_amount) FROM seed_receipt_exceptions
    UNION ALL SELECT 'bi_payment_batch_summary', count(), sum(open_amount) FROM mgmt_payment_batch_summary
    UNION ALL SELECT 'bi_reconciliation_daily_kpis', count(), sum(matched_amount) FROM mgmt_daily_kpis
    UNION ALL SELECT 'bi_aging_exposure', count(), sum(open_amount) FROM mgmt_aging_exposure
    UNION ALL SELECT 'bi_exception_backlog', count(), sum(queue_amount) FROM mgmt_exception_backlog
    UNION ALL SELECT 'bi_receipt_exception_summary', count(), sum(gross_amount) FROM mgmt_receipt_exception_summary
    UNION ALL SELECT 'bi_channel_health', count(), sum(matched_amount) FROM mgmt_channel_health
)
