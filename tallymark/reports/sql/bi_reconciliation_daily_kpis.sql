SELECT transaction_date, count() AS payment_batch_line_count, sum(line_total) AS payment_batch_total,
    sum(COLUMNS(['auto_reconciled_amount', 'review_amount'])),
    countif(match_status = 'MATCH')::BIGINT AS match_line_count,
    countif(match_status = 'CHECK')::BIGINT AS check_line_count,
    countif(match_status = 'REJECTED')::BIGINT AS rejected_line_count
FROM bi_payment_batch_enriched GROUP BY ALL
