-- Every reconciled line once, with its smallest receipt line id.
SELECT DISTINCT ON (payment_batch_line_id) * FROM reconciled_payment_batch_lines ORDER BY receipt_line_id
