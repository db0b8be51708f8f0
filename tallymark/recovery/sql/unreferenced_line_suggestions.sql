SELECT payment_batch_line_id, payment_batch_id, market_code, line_total, ifnull(candidates, 0) AS candidate_count,
    closest AS suggested_receipt_line_id, day_gap
FROM reconciled_payment_batch_lines
LEFT JOIN (
    SELECT line.payment_batch_line_id, count(DISTINCT receipt.receipt_line_id) AS candidates,
        first(receipt.receipt_line_id ORDER BY day_gap, receipt.receipt_line_id) AS closest, min(day_gap) AS day_gap
    FROM open_payment_pairs
    WHERE line.channel_type = receipt.channel_type AND receipt.receipt_exception_type != 'CHARGEBACK' GROUP BY ALL
) USING (payment_batch_line_id)
WHERE match_status = 'MISSING_REFERENCE'
