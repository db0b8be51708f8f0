(
    SELECT DISTINCT ON (payment_batch_line_id) * FROM amount_variance_candidates
    ORDER BY abs(variance_amount), abs(receipt_date - payment_batch_date), receipt_line_id
) INTERSECT (
    SELECT DISTINCT ON (receipt_line_id) * FROM amount_variance_candidates
    ORDER BY abs(variance_amount), abs(receipt_date - payment_batch_date), payment_batch_line_id
)
