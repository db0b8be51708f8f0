SELECT receipt_ref,
    row_number() OVER (PARTITION BY receipt_ref ORDER BY transaction_date, receipt_line_id, reservation_ref)
        AS line_number,
    receipt_line_id, transaction_date, transaction_status, transaction_type,
    coalesce(status_label[linked_payment_batches], nullif(linked_payment_batches, ''), 'Unlinked receipt') AS target,
    gross_amount,
    array_to_string([ifnull(status_label[entry], entry) FOR entry IN split(linked_statuses, ', ')], ', ')
        AS linked_statuses,
    ifnull(status_label[receipt_exception_type], receipt_exception_type) AS receipt_exception_type,
    your_reference, invoice_ref, reservation_ref
FROM reconciled_receipt_lines JOIN business_labels ON true
