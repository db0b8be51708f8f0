SELECT * EXCLUDE (reservations), CASE
        WHEN pair_count = 1 THEN 'CONFIRMED'
        WHEN pair_count > 1 THEN 'AMBIGUOUS'
        WHEN retained_fee IS NULL THEN 'NO_FEE_RULE'
        WHEN reservations = 0 THEN 'NO_RESERVATION'
        ELSE 'NOT_CONFIRMED'
    END AS finding
FROM (
    SELECT receipt_line_id, receipt_ref, market_code, gross_amount, cancellation_fee_amount AS retained_fee,
        try_cast(gross_amount - cancellation_fee_amount AS DECIMAL(18, 2)) AS implied_refund,
        ifnull(pairs, 0) AS pair_count, count(reservation_ref) AS reservations
    FROM parsed_receipt_lines
    LEFT JOIN market_rules USING (market_code)
    LEFT JOIN (SELECT receipt_line_id, count() AS pairs FROM cancellation_fee_pairs GROUP BY ALL)
        USING (receipt_line_id)
    WHERE receipt_exception_type = 'REFUND_WITH_CANCELLATION_FEE' GROUP BY ALL
)
