SELECT * EXCLUDE (gap),
    rank() OVER (PARTITION BY payment_batch_line_id ORDER BY match_priority, gap, receipt_line_id)
        AS payment_batch_rank,
    rank() OVER (PARTITION BY receipt_line_id ORDER BY match_priority, gap, payment_batch_line_id) AS receipt_rank
FROM (SELECT *, abs(receipt_date - payment_batch_date) AS gap FROM exact_match_candidates)
