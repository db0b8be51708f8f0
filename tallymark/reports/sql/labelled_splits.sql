-- The splits of batches and of receipts, with every label that a report shows for them.
SELECT * REPLACE (
        array_to_string([ifnull(status_label[entry], entry) FOR entry IN split(line_statuses, ', ')], ', ')
            AS line_statuses
    ),
    ifnull(target_label[target_code], target_code) AS linked_to,
    ifnull(status_label[target_code], target_code) AS target,
    ifnull(channel_label[channel_type], channel_type) AS channel
FROM (
    SELECT *, 'PAYMENT_BATCH' AS side, payment_batch_id AS object_id, reconciliation_target AS target_code
    FROM payment_batch_receipt_summary
    UNION ALL BY NAME
    SELECT *, 'RECEIPT' AS side, receipt_ref AS object_id, payment_batch_id AS target_code
    FROM receipt_payment_batch_summary
) JOIN business_labels ON true
