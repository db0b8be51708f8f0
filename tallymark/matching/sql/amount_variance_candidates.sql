SELECT DISTINCT pair.*, 'AMOUNT_VARIANCE' AS match_rule, 20 AS match_priority,
    (receipt.gross_amount - line.line_total)::DECIMAL(18, 2) AS variance_amount
FROM related_pairs
ANTI JOIN exact_matches exact ON exact.payment_batch_line_id = line.payment_batch_line_id
ANTI JOIN (SELECT unnest([refund_line_id, fee_line_id]) AS id FROM cancellation_fee_pairs) leg
    ON leg.id = line.payment_batch_line_id
LEFT JOIN market_rules market ON market.market_code = line.market_code
WHERE in_window AND NOT same_amount AND sign(line.line_total) = sign(receipt.gross_amount)
    AND receipt.transaction_status != 'Rejected'
    AND (same_reservation OR same_acquirer OR (same_invoice AND line.channel_type != 'E_COMMERCE'))
    AND (line.reservation_ref IS NULL OR line.line_total IS DISTINCT FROM cancellation_fee_amount)
