SELECT payment_batch_line_id, payment_batch_id, market_code, match_status, line_total, days_open, aging_bucket,
    rank() OVER (PARTITION BY market_code ORDER BY days_open DESC, abs(line_total) DESC, payment_batch_line_id)
        AS queue_position,
    ifnull(note_count, 0) AS note_count, note_id AS last_note_id, owner_team, decision
FROM bi_payment_batch_enriched LEFT JOIN latest_review_notes USING (payment_batch_line_id)
WHERE match_status IN ('CHECK', 'MISSING_REFERENCE')
