SELECT match_status, workflow_queue, market_code, channel_type, count() AS payment_batch_line_count,
    sum(line_total) AS payment_batch_amount, sum(review_amount) AS review_amount
FROM bi_payment_batch_enriched WHERE workflow_queue != 'READY' GROUP BY ALL
