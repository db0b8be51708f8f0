WITH occurring AS (
    SELECT 'channel_' || channel_type AS check_name FROM raw_receipts
    UNION ALL SELECT 'mapping_rows' FROM raw_gateway_reference_mapping
    UNION ALL SELECT 'batch_' || reconciliation_outcome FROM reconciliation_by_payment_batch
    UNION ALL SELECT 'multi_receipt_batches' FROM reconciliation_by_payment_batch WHERE linked_receipt_count >= 2
    UNION ALL SELECT 'receipt_' || reconciliation_outcome FROM reconciliation_by_receipt
    UNION ALL SELECT 'exception_' || receipt_exception_type FROM receipt_exception_classification
),
receipts AS (SELECT receipt_ref, count(DISTINCT [channel_type]) AS channels FROM raw_receipts GROUP BY ALL)
SELECT wanted.check_name, count(occurring.check_name) AS observed, observed > 0 AS passed
FROM unnest([
    'mapping_rows', 'channel_E_COMMERCE', 'channel_CARD_PRESENT', 'batch_CHECK', 'batch_MATCHED_TO_RECEIPTS',
    'batch_REJECTED', 'multi_receipt_batches', 'receipt_LINKED_TO_PAYMENT_BATCHES', 'receipt_CHARGEBACK',
    'receipt_REJECTED_RECEIPT', 'exception_CHARGEBACK', 'exception_REJECTED_CARD_TRANSACTION'
]) wanted (check_name)
LEFT JOIN occurring ON occurring.check_name = wanted.check_name GROUP BY wanted.check_name
UNION ALL SELECT 'batch_count', count(DISTINCT [payment_batch_id]) AS n, n BETWEEN 6 AND 10 FROM raw_payment_batches
UNION ALL SELECT 'receipt_count', count() AS n, n BETWEEN 8 AND 12 FROM receipts
UNION ALL SELECT 'batch_rows', count() AS n, n BETWEEN 80 AND 150 FROM raw_payment_batches
UNION ALL SELECT 'receipt_rows', count() AS n, n BETWEEN 80 AND 160 FROM raw_receipts
UNION ALL SELECT 'mixed_channel_receipts', count() AS n, n = 0 FROM receipts WHERE channels > 1
