SELECT payment_batch_line_id, payment_batch_id, market_code, match_status, line_total, days_open,
    (abs(line_total) > 1000) IS TRUE AS is_material, days_open > 60 AS is_aged, (line_total < 0) IS TRUE AS is_refund
FROM bi_payment_batch_enriched
WHERE match_status IN ('CHECK', 'MISSING_REFERENCE') AND (is_material OR is_aged OR is_refund)
