SELECT payment_batch_line_id, receipt_line_id, link.market_code, line_total, receipt_amount, variance_amount,
    if(abs(receipt_amount) > abs(line_total), 'OVER', 'UNDER') AS direction,
    CASE
        WHEN line_total = net_amount THEN 'PROVIDER_CHARGE'
        WHEN abs(variance_amount) = cancellation_fee_amount THEN 'CANCELLATION_FEE'
        WHEN abs(variance_amount) <= 0.05 THEN 'ROUNDING'
        ELSE 'UNEXPLAINED'
    END AS explanation,
    explanation = 'UNEXPLAINED' AS escalate
FROM amount_variance_matches link
LEFT JOIN market_rules USING (market_code)
JOIN receipt_line_references USING (receipt_line_id)
