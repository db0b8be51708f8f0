WITH open_line AS (SELECT * FROM parsed_payment_batch_lines ANTI JOIN exact_matches USING (payment_batch_line_id))
SELECT refund.payment_batch_line_id AS refund_line_id, fee.payment_batch_line_id AS fee_line_id, payment_batch_id,
    refund.transaction_date AS payment_batch_date, market_code, reservation_ref, refund.line_total AS refund_amount,
    fee.line_total AS fee_amount, gross_amount AS expected_receipt_amount, receipt_line_id, receipt_ref,
    receipt.transaction_date AS receipt_date, transaction_status, receipt_exception_type, reference_resolution_method
FROM open_line refund
JOIN open_line fee USING (market_code, payment_batch_id, reservation_ref)
JOIN market_rules USING (market_code)
JOIN parsed_receipt_lines receipt USING (market_code, reservation_ref)
WHERE refund.line_total < 0 AND fee.line_total = cancellation_fee_amount
    AND gross_amount = refund.line_total + fee.line_total
    AND receipt.channel_type = 'E_COMMERCE' AND transaction_status != 'Rejected'
