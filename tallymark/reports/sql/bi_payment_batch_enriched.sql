SELECT payment_batch_line_id, payment_batch_id, transaction_date, market_code, channel_type, customer_name,
    customer_number, item_description, line_total, primary_reference, receipt_ref, match_rule, match_status,
    workflow_queue,
    greatest(DATE '2026-06-30' - transaction_date, 0) AS days_open,
    if(days_open > 60, '60+ days', if(days_open > 30, '31-60 days', if(days_open > 7, '8-30 days', '0-7 days')))
        AS aging_bucket,
    if(workflow_queue = 'READY', line_total, 0) AS auto_reconciled_amount,
    if(workflow_queue IN ('READY', 'REVIEW'), 0, line_total) AS review_amount
FROM reconciled_payment_batch_lines
