SELECT market_code, reservation_ref, line_count, receipt_line_count, total_amount,
    if(line_count = 1, 'SPLIT', if(receipt_line_count = 1, 'GROUPED', 'MANY_TO_MANY')) AS shape
FROM (
    SELECT market_code, reservation_ref, count(line_total) AS line_count, sum(line_total) AS total_amount
    FROM reconciled_payment_batch_lines WHERE match_status IN ('CHECK', 'AMOUNT_VARIANCE') GROUP BY ALL
)
JOIN (
    SELECT market_code, reservation_ref, count(gross_amount) AS receipt_line_count, sum(gross_amount) AS total_amount
    FROM parsed_receipt_lines
    ANTI JOIN exact_matches USING (receipt_line_id)
    ANTI JOIN cancellation_fee_pairs USING (receipt_line_id)
    WHERE transaction_status = 'Accepted' AND receipt_exception_type != 'CHARGEBACK' GROUP BY ALL
) USING (market_code, reservation_ref, total_amount)
WHERE line_count + receipt_line_count >= 3
