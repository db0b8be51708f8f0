SELECT payment_batch_line_id, earlier.payment_batch_id, earlier.transaction_date, earlier.market_code,
    earlier.line_total, earlier.match_status AS status_before, later.match_status AS status_after,
    earlier.receipt_line_id AS receipt_line_before, later.receipt_line_id AS receipt_line_after
FROM (
    WITH raw_payment_batches AS (FROM main.raw_payment_batches WHERE export_date <= '2026-05-31'),
    raw_receipts AS (FROM main.raw_receipts WHERE export_date <= '2026-05-31'),
    raw_gateway_reference_mapping AS (FROM main.raw_gateway_reference_mapping WHERE export_date <= '2026-05-31')
    FROM {{line_outcomes}}
) earlier
JOIN line_outcomes later USING (payment_batch_line_id)
WHERE status_before != status_after OR receipt_line_before IS DISTINCT FROM receipt_line_after
