SELECT payment_batch_id, transaction_date, market_code, channel_type, payment_batch_total, linked_to, line_count,
    linked_amount, line_statuses
FROM labelled_splits WHERE side = 'PAYMENT_BATCH'
