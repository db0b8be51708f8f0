SELECT DISTINCT payment_batch_line_id, receipt_line_id, link.payment_batch_id, link.receipt_ref, link.market_code,
    link.line_total, link.transaction_status, match_rule,
    greatest(line.export_date, receipt.export_date) AS evidence_date
FROM exact_matches link
JOIN raw_payment_batches line USING (payment_batch_line_id)
JOIN raw_receipts receipt USING (receipt_line_id)
