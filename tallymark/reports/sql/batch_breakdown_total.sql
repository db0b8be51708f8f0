SELECT * EXCLUDE (side) RENAME (object_id AS payment_batch_id) FROM breakdowns WHERE side = 'PAYMENT_BATCH'
