SELECT market_code, primary_reference, count(DISTINCT payment_batch_id) AS batch_count, count() AS line_count,
    ifnull(sum(line_total), 0) AS open_amount, min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM reconciled_payment_batch_lines WHERE match_status = 'CHECK' GROUP BY ALL HAVING batch_count >= 2
