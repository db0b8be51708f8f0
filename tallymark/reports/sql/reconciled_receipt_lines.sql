SELECT receipt.* EXCLUDE (
        gateway_token, direct_reservation_ref, invoice_ref, chargeback_target_ref,
        receipt_exception_type, reference_resolution_method
    ),
    invoice_ref, receipt_exception_type, reference_resolution_method,
    ifnull(lines, 0) AS linked_payment_batch_line_count, ifnull(amount, 0) AS linked_payment_batch_total,
    statuses AS linked_statuses, batches AS linked_payment_batches
FROM parsed_receipt_lines receipt
LEFT JOIN (
    SELECT receipt_line_id, count(DISTINCT payment_batch_line_id) AS lines, sum(line_total) AS amount,
        listagg(DISTINCT match_status, ', ' ORDER BY match_status) AS statuses,
        listagg(DISTINCT payment_batch_id, ', ' ORDER BY payment_batch_id) AS batches
    FROM reconciled_payment_batch_lines GROUP BY ALL
) USING (receipt_line_id)
