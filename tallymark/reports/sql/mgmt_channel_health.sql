SELECT channel_type, count(DISTINCT payment_batch_id) AS payment_batches, sum(COLUMNS('_total$|_amount$'))
FROM mgmt_payment_batch_summary GROUP BY ALL
