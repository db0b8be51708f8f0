SELECT *, CASE
        WHEN reference_count > 1 THEN 'CONFLICT'
        WHEN nearest_day_gap IS NULL OR nearest_day_gap > 3 THEN 'STALE'
        WHEN NOT amount_agrees THEN 'AMOUNT_DIFFERS'
    END AS finding
FROM (
    SELECT receipt_line_id, gateway_token, market_code, gross_amount,
        count(DISTINCT merchant_reference) AS reference_count,
        min(abs(line.transaction_date - entry.transaction_date))::INTEGER AS nearest_day_gap,
        bool_or(amount = gross_amount) IS TRUE AS amount_agrees
    FROM receipt_line_references line JOIN usable_gateway_entries entry USING (gateway_token, market_code)
    WHERE channel_type = 'E_COMMERCE' GROUP BY ALL
)
WHERE finding IS NOT NULL
