SELECT if(age > 60, '60+ days', if(age > 30, '31-60 days', if(age > 7, '8-30 days', '0-7 days'))) AS aging_bucket,
    market_code, channel_type, count() AS payment_batches, sum(open_amount) AS open_amount
FROM (SELECT *, DATE '2026-06-30' - transaction_date AS age FROM mgmt_payment_batch_summary)
WHERE open_amount != 0 GROUP BY ALL
