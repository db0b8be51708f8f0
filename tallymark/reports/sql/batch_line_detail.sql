SELECT payment_batch_id,
    row_number() OVER (PARTITION BY payment_batch_id ORDER BY transaction_date, payment_batch_line_id, receipt_line_id)
        AS line_number,
    payment_batch_line_id, transaction_date,
    ifnull(status_label[reconciliation_target], reconciliation_target) AS target,
    line_total, ifnull(status_label[match_status], match_status) AS status, invoice_ref, reservation_ref, match_rule,
    item_description
FROM reconciled_payment_batch_lines JOIN business_labels ON true
