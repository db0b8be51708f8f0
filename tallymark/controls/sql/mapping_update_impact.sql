SELECT payment_batch_line_id, fed.payment_batch_id, fed.market_code, fed.reservation_ref, fed.line_total,
    fed.match_status AS status_before, corrected.match_status AS status_after, status_after = 'MATCH' AS became_ready
FROM line_outcomes fed
JOIN (WITH raw_gateway_reference_mapping AS (FROM apply_mapping_updates) FROM {{line_outcomes}}) corrected
    USING (payment_batch_line_id)
WHERE status_before != status_after
