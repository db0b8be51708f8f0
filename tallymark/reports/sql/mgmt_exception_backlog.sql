SELECT linked_to, market_code, channel_type, count() AS rows_in_queue, sum(linked_amount) AS queue_amount
FROM seed_by_payment_batch WHERE linked_to = 'Review queue' GROUP BY ALL
