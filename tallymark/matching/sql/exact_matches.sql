(
    SELECT DISTINCT ON (payment_batch_line_id) * FROM exact_match_candidates
    ORDER BY match_priority, abs(receipt_date - payment_batch_date), receipt_line_id
) INTERSECT (
    SELECT DISTINCT ON (receipt_line_id) * FROM exact_match_candidates
    ORDER BY match_priority, abs(receipt_date - payment_batch_date), payment_batch_line_id
)
