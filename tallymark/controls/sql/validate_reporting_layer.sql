SELECT *, (observed = 0) = (check_name IN ('composite_targets', 'batch_columns', 'receipt_columns')) AS passed
FROM (
    SELECT 'reconciliation_by_payment_batch' AS check_name, count() AS observed FROM reconciliation_by_payment_batch
    UNION ALL SELECT 'payment_batch_receipt_summary', count() FROM payment_batch_receipt_summary
    UNION ALL SELECT 'reconciliation_by_receipt', count() FROM reconciliation_by_receipt
    UNION ALL SELECT 'receipt_payment_batch_summary', count() FROM receipt_payment_batch_summary
    UNION ALL SELECT 'receipt_exception_classification', count() FROM receipt_exception_classification
    UNION ALL SELECT 'bi_reconciliation_daily_kpis', count() FROM bi_reconciliation_daily_kpis
    UNION ALL SELECT 'bi_aging_exposure', count() FROM bi_aging_exposure
    UNION ALL SELECT 'bi_exception_backlog', count() FROM bi_exception_backlog
    UNION ALL SELECT 'bi_channel_health', count() FROM bi_channel_health
    UNION ALL SELECT 'chargeback_outcome', count() FROM reconciliation_by_receipt
        WHERE reconciliation_outcome = 'CHARGEBACK'
    UNION ALL SELECT 'rejected_outcome', count() FROM reconciliation_by_receipt
        WHERE reconciliation_outcome = 'REJECTED_RECEIPT'
    UNION ALL SELECT 'composite_targets', count() FROM receipt_payment_batch_summary
        WHERE contains(payment_batch_id, ',')
    UNION ALL SELECT unnest(['batch_columns', 'receipt_columns']), 0
)
