SELECT * EXCLUDE (size, gap),
    rank() OVER (PARTITION BY payment_batch_line_id ORDER BY size, gap, receipt_line_id) AS payment_batch_rank,
    rank() OVER (PARTITION BY receipt_line_id ORDER BY size, gap, payment_batch_line_id) AS receipt_rank
FROM (
    SELECT *, abs(variance_amount) AS size, abs(receipt_date - payment_batch_date) AS gap
    FROM amount_variance_candidates
)
