SELECT payment_batch_id, transaction_date, market_code, channel_type, payment_batch_total,
    sum(if(linked_to = 'Review queue', 0, linked_amount)) AS matched_amount,
    sum(if(linked_to = 'Review queue', linked_amount, 0)) AS open_amount
FROM seed_by_payment_batch GROUP BY ALL
