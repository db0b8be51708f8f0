SELECT aging_bucket, match_status, workflow_queue, count() AS payment_batch_line_count,
    sum(review_amount) AS review_amount
FROM bi_payment_batch_enriched WHERE workflow_queue != 'READY' GROUP BY ALL
