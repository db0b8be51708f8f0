SELECT DISTINCT ON (payment_batch_line_id) *, count() OVER (PARTITION BY payment_batch_line_id) AS note_count
FROM review_notes ORDER BY noted_at DESC, note_id DESC
