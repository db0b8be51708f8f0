SELECT market_code, gateway_token, count() AS receipt_line_count, ifnull(sum(gross_amount), 0) AS gross_amount,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date, count() >= 2 AS escalate
FROM parsed_receipt_lines
WHERE channel_type = 'E_COMMERCE' AND gateway_token IS NOT NULL AND reservation_ref IS NULL
    AND receipt_exception_type != 'CHARGEBACK'
GROUP BY ALL
