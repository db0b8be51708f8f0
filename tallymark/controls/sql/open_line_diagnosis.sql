SELECT payment_batch_line_id, payment_batch_id, market_code, channel_type, line_total,
    ifnull(related, 0) AS related_receipt_lines,
    CASE
        WHEN market_code IS NULL OR transaction_date IS NULL OR line_total IS NULL OR date_window_days IS NULL
            THEN 'INCOMPLETE_LINE'
        WHEN payment_batch_line_id IN (SELECT payment_batch_line_id FROM exact_match_candidates)
            THEN 'RECEIPT_CONTESTED'
        WHEN any_same_amount THEN 'DATE_OR_CHANNEL'
        WHEN related > 0 THEN 'AMOUNT_DIFFERENCE'
        WHEN channel_type = 'E_COMMERCE' AND reservation_ref IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM raw_gateway_reference_mapping entry
            WHERE upper(trim(entry.market_code, ' ')) = item.market_code AND merchant_reference = reservation_ref
        ) THEN 'MISSING_MAPPING'
        ELSE 'NO_RECEIPT'
    END AS cause
FROM reconciled_payment_batch_lines item
LEFT JOIN channel_rules USING (channel_type)
LEFT JOIN (
    SELECT line.payment_batch_line_id, count(DISTINCT receipt.receipt_line_id) AS related,
        bool_or(same_amount) AS any_same_amount
    FROM related_pairs GROUP BY ALL
) USING (payment_batch_line_id)
WHERE match_status = 'CHECK'
